"""Main text of web pages, through wrappers inferred for each host.

A host's pages come from templates.  Their token streams are aligned with each
other into a wrapper (see ``wrappers``), which tells the texts that vary from
the template's own.  Aligning a page with the wrapper gives its article, without
parts that are marked as menus, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Workspace, slices
from .wrappers import Part, article_places, dumps, loads, merged, page_part

#: Levels of elements that wrappers tell apart.
DEEPEST = 64
#: Shares of a host's pages that meet its wrapper in tasks of their own, and groups in which its partial wrappers merge first.
SHARES = 32
MERGES = 64
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?/][^>]*>|[^<]+|<", re.DOTALL | re.IGNORECASE)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
                    "sub sup time tt u var wbr".split())
#: Elements that are part of a text.
_TEXT_TAGS = frozenset("p li ul ol dl dt dd h1 h2 h3 h4 h5 h6 table thead tbody tr td th blockquote pre".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements, and words in their class, id or role, that are no part of an article.
_ASIDE_TAGS = frozenset("head nav footer aside button select menu".split())
_ASIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                         "cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo related "
                         "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside those in one name, as in "comment-list"; "search-results" says something else.
_PLAIN_WORDS = frozenset("area article articles bar block body bottom box button buttons container content custom desktop fixed form "
                         "global google group header icons inner inline item items left link links list main media menu mobile outer "
                         "page panel post posts primary reader right secondary section site slot sticky stories text thread title top "
                         "unit user wrap wrapper".split())
_TELLING_WORDS = _ASIDE_WORDS | _PLAIN_WORDS


@dataclass
class Piece:
    """A run of text with the elements around it and their numbers, outermost first.

    ``marked`` has the number, depth and tag of each one whose marks may set it
    aside; ``landmark`` is the depth of the innermost unmarked headline, article
    or main element, or -1.
    """

    path: tuple[str, ...]
    text: str
    aside: bool
    marked: tuple[tuple[int, int, str], ...] = ()
    landmark: int = -1
    numbers: tuple[int, ...] = ()


def _signature(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """The tag with its class, id and role; whether the tag, and whether a mark, says that it is no part of an article."""
    marks = " ".join(a or b or c for a, b, c in _MARKS.findall(attributes)) if "=" in attributes else ""
    names = [re.findall(r"[a-z]{2,}", name) for name in marks.lower().split()]
    telling = any(not _ASIDE_WORDS.isdisjoint(words) and _TELLING_WORDS.issuperset(words) for words in names)
    marked = tag not in ("html", "body") and (tag in ("form", "dialog") or telling)
    return " ".join([tag, *(word for words in names for word in words)]), tag in _ASIDE_TAGS, marked


def _settle(pieces: list[Piece]) -> list[Piece]:
    """Sets pieces aside by the marks around them, but for marks on an element that holds the article itself.

    Such an element has more text than all that is left outside it, and the
    page's headline or article element if there is one.
    """
    free = sum(len(p.text) for p in pieces if not p.aside and not p.marked)
    held: Counter[tuple[int, int, str]] = Counter()
    for p in pieces:
        if not p.aside:
            for element in p.marked:
                held[element] += len(p.text)
    around: set[tuple[int, int, str]] = set()
    for element in sorted((e for e, n in held.items() if n > free), reverse=True):
        number, depth, tag = element
        inner = [p for p in pieces if not p.aside and element in p.marked
                 and all(e in around for e in p.marked if e[0] > number)]
        above = {e for e in inner[0].marked if e[0] < number} if inner else set()
        outer = [p for p in pieces if not p.aside and element not in p.marked and above.issuperset(p.marked)]
        leads = tag in ("article", "main") or any(p.landmark > depth for p in inner) or all(p.landmark < 0 for p in outer)
        if leads and sum(len(p.text) for p in inner) > sum(len(p.text) for p in outer):
            around.add(element)
    for p in pieces:
        p.aside = p.aside or not around.issuperset(p.marked)
    return pieces


def pieces_of(page: str) -> list[Piece]:
    """The page's blocks of text in order, with those outside the article by their tags or marks set aside."""
    return _settle(list(_blocks(page)))


def _blocks(page: str) -> Iterator[Piece]:
    """The page's blocks of text in order, white space unified and references decoded.

    Elements left open end with the one around them.
    """
    stack: list[tuple[str, str, bool, bool, int]] = []
    opened = 0
    buffer: list[str] = []

    def block() -> Iterator[Piece]:
        text = " ".join(html.unescape("".join(buffer)).split())
        buffer.clear()
        if text:
            yield Piece(tuple(e[1] for e in stack), text, any(e[2] for e in stack),
                        tuple((e[4], depth, e[0]) for depth, e in enumerate(stack) if e[3]),
                        max((d for d, e in enumerate(stack) if e[0] in ("h1", "article", "main") and not e[3]), default=-1),
                        tuple(e[4] for e in stack))

    for token in _TOKEN.finditer(page):
        tag = token[3]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                buffer.append(token[0])
            continue
        tag = tag.lower()
        if tag in _INLINE:
            continue
        yield from block()
        if token[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
        elif tag not in _VOID and not token[4].endswith("/"):
            if stack and stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or tag == "li" and stack and stack[-1][0] == "li":
                stack.pop()
            opened += 1
            stack.append((tag, *_signature(tag, token[4]), opened))
    yield from block()


def _number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 4


def tokens_of(pieces: list[Piece]) -> list[str]:
    """The token stream of a page's texts, as ``wrappers.page_part`` reads it.

    Elements that are part of a text, and those below the deepest level, aren't
    told apart.
    """
    found: list[str] = []
    before: tuple[int, ...] = ()
    for piece in pieces:
        tags = [name.split(" ", 1)[0] for name in piece.path]
        depth = min(next((i for i, tag in enumerate(tags) if tag in _TEXT_TAGS), len(tags)), DEEPEST)
        own = piece.numbers[:depth]
        same = next((i for i, (x, y) in enumerate(zip(before, own)) if x != y), min(len(before), depth))
        found += [">"] * (len(before) - same)
        found += ["<" + name for name in piece.path[same:depth]]
        kind = "=" if _HEADINGS.isdisjoint(tags) else "#"
        found.append(f"{kind}{_number(piece.text)} {len(piece.text)}")
        before = own
    return found


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's token stream, a number for all its text, and its texts."""
    for part in slices(batches):
        kept = [[p for p in pieces_of(page) if not p.aside] for page in part.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*part.columns[:3], pa.array([_number("\n".join(p.text for p in own)) for own in kept], pa.int64()),
             pa.array(["\n".join(tokens_of(own)) for own in kept], pa.string()),
             pa.array([[p.text for p in own] for own in kept], pa.list_(pa.string()))],
            ["page_id", "url", "host", "whole", "tokens", "texts"])


def _part_of(tokens: str) -> Part:
    return page_part(tokens.split("\n") if tokens else [])


def _infer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each stretch of pages of one host."""
    level = TaskContext.get().partitionId() % MERGES
    open_host, wrapper = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([open_host]), pa.array([level], pa.int32()), pa.array([dumps(wrapper)])],
                                          ["host", "level", "wrapper"])

    for batch in batches:
        for host, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            page = _part_of(tokens)
            if host == open_host:
                wrapper = merged([wrapper, page])
            else:
                if wrapper is not None:
                    yield row()
                open_host, wrapper = host, page
    if wrapper is not None:
        yield row()


def _merge(frame: pd.DataFrame) -> pd.DataFrame:
    return frame.head(1).assign(wrapper=dumps(merged(map(loads, sorted(frame.wrapper)))))


def wrappers_of(parsed: DataFrame) -> DataFrame:
    """``(host, wrapper)`` from all pages.

    Pages with all text alike count once, so copies of an article don't make it
    part of the template.  Each task aligns its own share of a host's pages, so
    only wrappers meet by host, and those of a large host in two steps.
    """
    schema = "host string, level int, wrapper string"
    pages = parsed.groupBy("host", "whole").agg(F.min("tokens").alias("tokens"))
    parts = pages.sortWithinPartitions("host", "whole").select("host", "tokens").mapInArrow(_infer, schema)
    return parts.groupBy("host", "level").applyInPandas(_merge, schema).groupBy("host").applyInPandas(_merge, schema) \
        .select("host", "wrapper")


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each page's article, by aligning the page with its host's wrapper."""
    wrapper_of = lru_cache(64)(loads)
    for part in slices(batches):
        found = []
        for tokens, texts, wrapper in zip(*(part.column(i).to_pylist() for i in (2, 3, 4))):
            places = article_places(_part_of(tokens), wrapper_of(wrapper)) if texts else []
            found.append(" ".join(texts[i] for i in places))
        yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(found, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` is empty if the page is null or has no article.  Pages without a
    url are taken as one host.  Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    with Workspace(pages.sparkSession, "pages") as space:
        parsed = space.save(rows.mapInArrow(
            _parsed, "page_id long, url string, host string, whole long, tokens string, texts array<string>"), "parsed", keep=True)
        wrappers = space.save(wrappers_of(parsed), "wrappers", keep=True)
    # Each wrapper goes to every share of its host's pages, so a large host isn't joined in one task.
    shares = wrappers.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return parsed.withColumn("share", F.pmod("whole", F.lit(SHARES)).cast("int")).join(shares, ["host", "share"]) \
        .select("page_id", "url", "tokens", "texts", "wrapper") \
        .mapInArrow(_extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of all pages."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
