"""Wrappers of a site's pages: regular expressions without unions, inferred by aligning token streams.

A page's token stream has the start and end of each element that holds blocks of
text, and a number for each text.  Aligning a page with a wrapper resolves what
differs: a text that isn't the same becomes a slot, an element that only some
pages have becomes optional, and what recurs among siblings becomes a repeated
group.  Wrappers align with each other in the same way, so each task can infer
one from its own pages before they are merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from difflib import SequenceMatcher

#: Pages that must share a text before it counts as the template's: two may just quote each other.
LEAST_PAGES = 3
#: Texts at either end of a run that may be a template's notice.
EDGE = 16
#: Siblings that a wrapper tells apart by class and id; where there are more, it goes by their tags alone.
WIDEST = 48
_BITS = 2**61 - 1


@dataclass
class Part:
    """An element of a wrapper, or a run of text if ``name`` is empty.

    ``text`` is a number for all text in it, or None for a slot.  ``length``
    sums its characters over all ``pages`` that have it.  ``first`` and ``last``
    are the numbers and lengths of texts, other than headings, at a run's ends
    that all pages share.  ``at`` has the places of a run's texts on a page.
    """

    name: str
    inner: list[Part] = field(default_factory=list)
    text: int | None = 0
    length: int = 0
    pages: int = 1
    titled: bool = False
    prose: bool = False
    repeated: bool = False
    first: list[list[int]] = field(default_factory=list)
    last: list[list[int]] = field(default_factory=list)
    at: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.name.split(" ", 1)[0]

    def packed(self) -> list:
        return [self.name, [p.packed() for p in self.inner], self.text, self.length, self.pages, self.titled, self.prose,
                self.repeated, self.first, self.last]


def dumps(part: Part) -> str:
    return json.dumps(part.packed(), separators=(",", ":"))


def loads(text: str) -> Part:
    def part(name, inner, *rest) -> Part:
        return Part(name, [part(*p) for p in inner], *rest)
    return part(*json.loads(text))


def _repeat(one: Part, more: Part) -> None:
    """Adds another occurrence on the same page."""
    one.text = (one.text * 1_000_003 + more.text + 1) % _BITS
    one.length += more.length
    one.titled |= more.titled
    one.prose |= more.prose
    one.last = more.last
    one.at += more.at
    one.inner = _grouped([*one.inner, *more.inner], _repeat)


def _shared(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    n = next((i for i, (x, y) in enumerate(zip(a, b)) if x[0] != y[0]), min(len(a), len(b)))
    return a[:n]


def _combine(one: Part, other: Part) -> None:
    """Generalises a part to what other pages have there."""
    if one.text != other.text:
        one.text = None
    one.length += other.length
    one.pages += other.pages
    one.titled |= other.titled
    one.prose |= other.prose
    one.repeated |= other.repeated
    one.first, one.last = _shared(one.first, other.first), _shared(one.last, other.last)
    one.inner = aligned(one.inner, other.inner)


def _grouped(parts: list[Part], join) -> list[Part]:
    """Siblings with each name once: all from its first to its last occurrence become a repeated group."""
    found: dict[str, Part] = {}
    for part in parts:
        if part.name in found:
            join(found[part.name], part)
            names = list(found)
            for name in names[names.index(part.name):]:
                found[name].repeated = True
        else:
            found[part.name] = part
    return list(found.values())


def aligned(a: list[Part], b: list[Part]) -> list[Part]:
    """One sequence of siblings for two: equal names are combined in order, the others stay as optional parts."""
    names = [p.name for p in a], [p.name for p in b]
    if names[0] == names[1]:
        steps = [("equal", 0, len(a), 0, len(b))]
    else:
        steps = SequenceMatcher(None, *names, autojunk=False).get_opcodes()
    merged = []
    for step, a0, a1, b0, b1 in steps:
        if step == "equal":
            for one, other in zip(a[a0:a1], b[b0:b1]):
                _combine(one, other)
            merged += a[a0:a1]
        else:
            merged += a[a0:a1] + b[b0:b1]
    merged = _grouped(merged, _combine)
    if len(merged) > WIDEST:
        for part in merged:
            part.name = part.tag
        merged = _grouped(merged, _combine)
    return merged


def page_part(tokens: Iterable[str]) -> Part:
    """A page's own wrapper from its token stream.

    ``<name`` and ``>`` start and end an element; ``=number length`` is a text
    and ``#number length`` a heading.
    """
    root = Part("page")
    stack, place = [root], 0

    def close() -> None:
        done = stack.pop()
        done.inner = _grouped(done.inner, _repeat)
        for p in done.inner:
            done.text = (done.text * 1_000_003 + p.text + 1) % _BITS
            done.length += p.length
            done.titled |= p.titled
            done.prose |= p.prose

    for token in tokens:
        if token[0] == "<":
            part = Part(token[1:])
            stack[-1].inner.append(part)
            stack.append(part)
        elif token == ">":
            close()
        else:
            number, length = map(int, token[1:].split())
            inner = stack[-1].inner
            if not inner or inner[-1].name:
                inner.append(Part(""))
            run, heading = inner[-1], token[0] == "#"
            run.text = (run.text * 1_000_003 + number + 1) % _BITS
            run.length += length
            run.at.append(place)
            run.last = [] if heading else [[number, length], *run.last[:EDGE - 1]]
            if not heading and not run.titled and len(run.at) <= EDGE:
                run.first.append([number, length])
            run.titled |= heading
            run.prose |= not heading
            place += 1
    while stack:
        close()
    return root


def merged(wrappers: Iterable[Part]) -> Part:
    """One wrapper for all."""
    wrappers = iter(wrappers)
    whole = next(wrappers)
    for other in wrappers:
        _combine(whole, other)
    return whole


def expression(part: Part) -> str:
    """The wrapper as a regular expression over tokens; ``*`` is a text slot, ``"`` a text that all pages share."""
    inner = " ".join(
        expression(p) + ("+" if p.repeated else "") + ("?" if p.pages < part.pages else "") for p in part.inner)
    return f"<{part.name}>({inner})" if part.name else "*" if part.text is None else '"'


def _is_template(part: Part, around: Part) -> bool:
    """Whether an element has the same text on most of the pages, and only a small share of the text around it."""
    return bool(part.name) and part.text is not None and part.prose and part.pages >= LEAST_PAGES \
        and 2 * part.pages > around.pages and 2 * part.length * around.pages < around.length * part.pages


def _twins(page: Part, wrapper: Part) -> list[tuple[Part, Part]]:
    """The page's parts with the wrapper's parts that they align with."""
    known = {p.name: p for p in wrapper.inner}
    return [(p, known.get(p.name) or known.get(p.tag) or p) for p in page.inner]


def article_places(page: Part, wrapper: Part) -> list[int]:
    """Places of the texts in a page's article, in order.

    The article is the innermost element that holds most of the text that
    varies from page to page, together with its headline.  Elements in it whose
    text is the template's are left out, and so are the template's texts before
    its first and after its last own text.
    """
    while page.tag != "article":
        twins = _twins(page, wrapper)
        weights = [0 if _is_template(w, wrapper) or not w.name and w.text is not None and w.pages >= LEAST_PAGES
                   else w.length / w.pages for _, w in twins]
        if not twins or max(weights) < 0.8 * sum(weights) or not sum(weights):
            break
        best = weights.index(max(weights))
        headline = any(w.titled and not w.name and weights[i] for i, (_, w) in enumerate(twins) if i != best)
        if headline or not twins[best][1].name or twins[best][1].repeated:
            break
        page, wrapper = twins[best]
    outside = page.tag in ("page", "html", "body")
    kept: list[int] = []
    ends: list[tuple[Part, Part]] = []

    def collect(own: Part, known: Part) -> None:
        for p, w in _twins(own, known):
            if not p.name:
                kept.extend(p.at)
                ends.append((p, w))
            elif not _is_template(w, known) and not (outside and p.tag == "header"):
                collect(p, w)

    collect(page, wrapper)
    kept.sort()
    dropped: set[int] = set()
    for p, w in ends:
        edge = sum(length for _, length in w.first + w.last)
        if w.pages >= LEAST_PAGES and w.text is None and 2 * edge * w.pages < w.length:
            if p.at[0] == kept[0]:
                dropped.update(p.at[:len(w.first)])
            if p.at[-1] == kept[-1] and w.last:
                dropped.update(p.at[-len(w.last):])
    return [i for i in kept if i not in dropped]
