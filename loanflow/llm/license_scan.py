"""Licence texts in documents, found with a generalised suffix automaton.

The automaton holds every stretch of words of the known licence notices.  A
document's words are run through it one after another, which gives, at each
word, the longest stretch ending there that some notice has too: the matching
statistics.  Long matches that follow each other in the document and in one
notice are chained, over gaps for names and years, and a chain that covers most
of the notice is reported as a span.  Short phrases that name a licence are
kept in the same automaton and reported wherever they stand.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import slices, text_bytes
from .importance import WORD_BYTES
from .license_texts import NOTICES, PHRASES

#: Words that a match needs to be chained.
LONG_MATCH = 4
#: Words of the document that may lie between two matches of a chain.
WIDEST_GAP = 12
#: Share of a notice's words that a chain has to cover.
COVERED = 0.8
#: Bytes of a text whose words are Python objects at a time.
BLOCK = 1 << 20
SPANS_SCHEMA = ("doc_id long, n_words long, phrases array<struct<start:long,label:string>>, "
                "spans array<struct<start:long,end:long,label:string,share:double>>, best double")


class Span(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) that cover a ``share`` of a notice."""

    start: int
    end: int
    label: str
    share: float


class _Chain(NamedTuple):
    """A chain of matches up to the words ``end`` of the document and ``upto`` of the notice."""

    start: int
    end: int
    upto: int
    words: int


class NoticeAutomaton:
    """A suffix automaton of several word sequences, each state with the places where its words end."""

    def __init__(self, notices: Sequence[tuple[str, str]], phrases: dict[str, str]):
        self.numbers: dict[bytes, int] = {}
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        self.labels = [label for label, _ in notices] + list(phrases.values())
        self.sizes: list[int] = []
        ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, text in enumerate([text for _, text in notices] + list(phrases)):
            words = text.encode().translate(WORD_BYTES).split()
            state = 0
            for at, word in enumerate(words, 1):
                state = self._extend(state, self.numbers.setdefault(word, len(self.numbers) + 1))
                ends[state].append((i, at))
            self.sizes.append(len(words))
        # What ends at a state also ends at those that its suffixes lead to.
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__, reverse=True):
            ends[self._link[state]].extend(ends[state])
        # Where the notices have a state's words, and the phrases that are suffixes of them.
        self.places = {s: [e for e in found if e[0] < len(notices)] for s, found in ends.items() if s}
        self.phrases: dict[int, list[int]] = {}
        whole = {s: [i for i, at in found if i >= len(notices) and at == self.sizes[i] <= self._length[s]]
                 for s, found in ends.items()}
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            own = [i for i in whole.get(state, []) if self.sizes[i] > self._length[self._link[state]]]
            if own or self._link[state] in self.phrases:
                self.phrases[state] = own + self.phrases.get(self._link[state], [])

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence at ``last`` with one more word."""
        if word in self._next[last]:
            known = self._next[last][word]
            return known if self._length[known] == self._length[last] + 1 else self._split(last, word, known)
        state = self._add({}, self._length[last] + 1, 0)
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = state
            last = self._link[last]
        if last >= 0:
            known = self._next[last][word]
            self._link[state] = known if self._length[known] == self._length[last] + 1 else self._split(last, word, known)
        return state

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(link)
        return len(self._next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Gives the shorter sequences of the state ``known`` a state of their own."""
        state = self._add(dict(self._next[known]), self._length[last] + 1, self._link[known])
        self._link[known] = state
        while last >= 0 and self._next[last].get(word) == known:
            self._next[last][word] = state
            last = self._link[last]
        return state

    def statistics(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word: the longest match that ends with it, as its state and its length."""
        state = length = 0
        for word in words:
            following = self._next[state]
            while state and word not in following:
                state = self._link[state]
                length = self._length[state]
                following = self._next[state]
            if word in following:
                state = following[word]
                length += 1
            yield state, length

    def word_numbers(self, text: bytes) -> np.ndarray:
        """The text's words as numbers, 0 for those that no notice has."""
        clean, at, found = text.translate(WORD_BYTES), 0, [np.zeros(0, np.int32)]
        while at < len(clean):
            end = clean.find(b" ", at + BLOCK)
            end = len(clean) if end < 0 else end
            words = clean[at:end].split()
            found.append(np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words)))
            at = end
        return np.concatenate(found)

    def scan(self, numbers: np.ndarray) -> tuple[list[tuple[int, str]], list[Span], float]:
        """The phrases and notices in a document, and the largest share of a notice that a chain covers."""
        phrases: list[tuple[int, str]] = []
        matches: list[tuple[int, int, int]] = []
        edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers > 0, [0]]))).tolist()
        for first, last in zip(edges[::2], edges[1::2]):
            if last - first == 1:  # no phrase or long match has one word
                continue
            before = (0, 0)
            for end, (state, length) in enumerate(self.statistics(numbers[first:last].tolist()), first + 1):
                for i in self.phrases.get(state, ()):
                    if self.sizes[i] <= length:
                        phrases.append((end - self.sizes[i], self.labels[i]))
                if length <= before[1] >= LONG_MATCH:  # the match before could not go on
                    matches.append((end - 1, *before))
                before = (state, length)
            if before[1] >= LONG_MATCH:
                matches.append((last, *before))
        return sorted(phrases), *self._spans(matches)

    def _spans(self, matches: list[tuple[int, int, int]]) -> tuple[list[Span], float]:
        chains: dict[int, deque[_Chain]] = defaultdict(deque)
        found, best = [], 0.0
        for end, state, length in matches:
            start = end - length
            for notice, upto in self.places[state]:
                open_chains = chains[notice]
                while open_chains and open_chains[0].end < start - WIDEST_GAP:
                    open_chains.popleft()
                chain = _Chain(start, end, upto, length)
                for c in open_chains:
                    # Words that both matches claim, in the document or in the notice, count once.
                    words = c.words + length - max(0, c.end - start, c.upto - upto + length)
                    if c.end < end and c.upto < upto and words > chain.words:
                        chain = _Chain(c.start, end, upto, words)
                open_chains.append(chain)
                share = chain.words / self.sizes[notice]
                best = max(best, share)
                if share >= COVERED:
                    found.append((chain.words, Span(chain.start, end, self.labels[notice], share)))
        kept: list[tuple[int, Span]] = []
        for words, span in sorted(found, key=lambda f: (f[1].start, f[1].end)):
            if not kept or span.start >= kept[-1][1].end:
                kept.append((words, span))
            elif (words, span.share) > (kept[-1][0], kept[-1][1].share):
                kept[-1] = (words, span)
        return [span for _, span in kept], best


def license_spans(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``(doc_id, n_words, phrases, spans, best)`` for each row of ``docs`` (``doc_id``, ``text``).

    ``phrases`` are structs ``(start, label)``, one for each place of a phrase of at
    least two words; ``spans`` are ``(start, end, label, share)``, in words, end
    exclusive, where at least ``COVERED`` of a notice stands; of overlapping spans
    the one with more of its notice's words stays.  ``best`` is the largest share of a
    notice found, reported or not.  A null text has no words; repeated rows each have
    their own result; other columns are ignored.  The automaton goes to every task; its
    size depends on the notices alone.
    """
    automaton = NoticeAutomaton(notices, phrases)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc, text in zip(part.column(0).to_pylist(), text_bytes(part.column(1))):
                numbers = automaton.word_numbers(text)
                named, spans, best = automaton.scan(numbers)
                rows.append({"doc_id": doc, "n_words": len(numbers), "best": best, "spans": [s._asdict() for s in spans],
                             "phrases": [{"start": start, "label": label} for start, label in named]})
            yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SPANS_SCHEMA)


_ARROW_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("share", pa.float64())]))),
    ("best", pa.float64())])


def license_summary(found: DataFrame) -> DataFrame:
    """One row per row of ``license_spans``: its phrases' number, places and labels, all labels, and a
    score, which is 1 if a phrase names a licence and else the largest share of a notice."""
    named, spanned = F.col("phrases.label"), F.col("spans.label")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, spanned)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.col("best")).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that all documents name or carry."""
    return license_summary(license_spans(spark.read.parquet(f"{folder}/documents.parquet")))
