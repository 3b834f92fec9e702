"""Wrappers inferred by alignment, and the articles that they give.  All pages here are made up."""

import pytest

from loanflow.llm import page_text, wrappers


def _texts(spark, pages):
    rows = [(i, f"http://{host}/x", page) for i, (host, page) in enumerate(pages)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(pages) and all(r.n_chars == len(r.text) for r in found)
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def _wrapper(*pages):
    return wrappers.merged(wrappers.page_part(page_text.tokens_of(page_text.pieces_of(page))) for page in pages)


def test_alignment_infers_slots_options_and_repeats():
    pages = ["<div id=top>Same</div><section><p>One</p></section>",
             "<div id=top>Same</div><div id=more>Extra</div><section><p>Two</p><div class=box>1</div><p>more</p><div class=box>2</div></section>"]
    made = wrappers.expression(_wrapper(*pages))
    assert made == '<page>(<div top>(") <div more>(")? <section>(*+ <div box>("+)+?))'
    assert wrappers.expression(wrappers.loads(wrappers.dumps(_wrapper(*pages)))) == made


def test_wrappers_stay_small_when_names_never_recur():
    def page(i):
        a, b = (chr(97 + i % 26) + chr(97 + i // 26 % 26) + end for end in "xy")
        return f"<div id={a}><p>Text {i}</p></div><div id={b}><p>More {i}</p></div>"
    whole = _wrapper(*map(page, range(600)))
    assert whole.pages == 600 and len(whole.inner) <= wrappers.WIDEST


def test_shared_headings_and_telling_names_inside_an_article_stay(spark):
    recipe = ("<html><body><div class=top>Site</div><div class='recipe'><h1>Cake {0}</h1><h2>Ingredients</h2><ul><li>{0} eggs</li></ul>"
              "<div><h2>Method</h2></div><p>Stir it for {0} minutes</p><div class='search-results'>Found {0} times</div>"
              "<section id='related-work'><p>Others of {0}</p></section><div class='related-posts'>More cakes</div></div></body></html>")
    assert _texts(spark, [("h", recipe.format(i)) for i in range(6)]) == [
        f"Cake {i} Ingredients {i} eggs Method Stir it for {i} minutes Found {i} times Others of {i}" for i in range(6)]


def test_notices_of_the_template_go_and_headlines_stay(spark):
    page = ("<body><div class=story><h1>Title {0}</h1><div class=text><p>Long text about the matter number {0}</p>"
            "<div class=box>Call us today</div><p>and how it went on after that {0}</p></div></div><div class=end>{0}</div>")
    assert _texts(spark, [("h", page.format(i)) for i in range(5)]) == [
        f"Title {i} Long text about the matter number {i} and how it went on after that {i}" for i in range(5)]


def test_copies_don_t_turn_an_article_into_template(spark):
    page = "<body><article><p>The same long text on each of the pages here</p><p>Version {0}</p></article>"
    assert _texts(spark, [("h", page.format(i // 3)) for i in range(12)]) == [
        f"The same long text on each of the pages here Version {i // 3}" for i in range(12)]


@pytest.mark.parametrize("page, text", [
    ("<article><p class=\"x\"\">Body text</p></article>", "Body text"),
    ("<article><p title=\"a > b\">Body <a href='x?a=1&b=\"2\"'>text</a></article>", "Body text"),
    ("<article><p title='>Body text</p></article>", "Body text"),
    ("<div>" * 3000 + "Deep" + "</div>" * 3000, "Deep"),
    ("1 < 2 and <", "1 < 2 and <"), ("", ""), (None, ""), ("<nav>Menu</nav>", "")])
def test_odd_markup(spark, page, text):
    assert _texts(spark, [("h", page)]) == [text]
