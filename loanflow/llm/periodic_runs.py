"""Periodic runs: stretches of a text that say the same words over and over.

A run is a stretch of consecutive words in which words one period apart are
identical, that no neighbouring word extends, and that holds its period at
least four times.  Runs are found by internal pattern matching.  The text is cut into
blocks of 1, 2, 4, ... words.  For each block, a range-successor query over the
suffix array, kept in a wavelet matrix, gives the nearest places before and
after it where the block occurs again.  Inside a run, a block at least as long
as the period recurs in steps of exactly one period, so the distance to the
nearest place is a candidate, and its stretch is then extended word for word.

All steps work on whole arrays of words, those of many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, text_bytes

#: A run has at least so many words, and at least so many times its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that are looked at together; a longer text is looked at by itself.
WORDS_TOGETHER = 200_000
RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last places of the unbroken series of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def recurring_parts(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, ends)`` of the parts of the texts that can hold runs; most texts have none.

    After the first period of a run, each word was last said at most one period
    ago.  A run with a period over half of ``width`` and up to ``width`` thus has an
    unbroken series of such words, as long as the run without its first period.
    ``words`` are numbers, ``texts`` the rising numbers of the texts that they stand in.
    """
    order = np.argsort(texts * (int(words.max()) + 1) + words, kind="stable")
    same = (words[order][1:] == words[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    since = np.full(len(words), len(words) + 1, np.int64)
    since[order[1:][same]] = (order[1:] - order[:-1])[same]
    longest = int(np.bincount(texts).max())
    covered = np.zeros(len(words) + 1, np.int64)
    width = 1
    while LEAST_PERIODS * (width // 2 + 1) <= longest:
        shortest = width // 2 + 1
        first, last = _stretches(since <= width)
        long = last - first >= max(LEAST_WORDS - width, (LEAST_PERIODS - 1) * shortest)
        first = np.maximum(first[long] - width, np.searchsorted(texts, texts[first[long]]))
        np.add.at(covered, first, 1)
        np.add.at(covered, last[long], -1)
        width *= 2
    # Parts of neighbouring texts stay apart.
    part = np.where(np.cumsum(covered[:-1]) > 0, texts + 1, 0)
    first = np.flatnonzero((part > 0) & (part != np.concatenate([[0], part[:-1]])))
    last = np.flatnonzero((part > 0) & (part != np.concatenate([part[1:], [0]]))) + 1
    return first, last


class BlockIndex:
    """The suffix array of a word sequence, with the places of its power-of-two blocks.

    ``names[k][i]`` numbers the block of ``2**k`` words at ``i``: equal blocks have
    equal numbers, which are also where the suffixes that begin with the block
    start in the suffix array.
    """

    def __init__(self, words: np.ndarray):
        self.size = n = len(words)
        self.names: list[np.ndarray] = []
        key, width = words, 1
        while True:
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
            first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            name = np.empty(n, np.int64)
            name[order] = first
            self.names.append(name)
            if new.all():
                break
            after = np.zeros(n, np.int64)
            after[:n - width] = name[width:] + 1
            key = name * (n + 1) + after
            width *= 2
        self.suffixes = order
        self._build_wavelets()

    def _build_wavelets(self) -> None:
        """For each bit of the suffixes' places, from the highest: how many of the values so far have a 0 there."""
        self._zeros, values = [], self.suffixes
        for bit in reversed(range(max(self.size - 1, 1).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            self._zeros.append((bit, np.concatenate([[0], np.cumsum(~ones)])))
            values = np.concatenate([values[~ones], values[ones]])

    def _below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the suffixes ``low`` to ``high`` start before ``limit``."""
        found = np.zeros_like(low)
        for bit, zeros in self._zeros:
            a, b = zeros[low], zeros[high]
            one = (limit >> bit & 1).astype(bool)
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def _ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The start with the 0-based ``rank`` among those of the suffixes ``low`` to ``high``."""
        value = np.zeros_like(low)
        for bit, zeros in self._zeros:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value

    def nearest(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """``(place, step)``: each block of ``2**level`` words that occurs again at most its own
        length later or earlier, with the distance, and the earlier of the two places."""
        width, names = 1 << level, self.names[level]
        sizes = np.bincount(names, minlength=self.size)
        at = np.arange(0, self.size - width + 1, width)
        at = at[sizes[names[at]] > 1]
        low = names[at]
        high = low + sizes[low]
        before = self._below(low, high, at)
        later, earlier = before + 1 < high - low, before > 0
        after = self._ranked(low[later], high[later], before[later] + 1)
        prior = self._ranked(low[earlier], high[earlier], before[earlier] - 1)
        place = np.concatenate([at[later], prior])
        step = np.concatenate([after - at[later], at[earlier] - prior])
        return place[step <= width], step[step <= width]

    def agreement(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words are the same before the places ``a`` and ``b``, and from them on; ``a < b``."""
        left, right = a.copy(), a.copy()
        step = b - a
        for level in reversed(range(len(self.names))):
            width, name = 1 << level, self.names[level]
            # A longer block than all that occur twice never agrees, so one try for each width is enough.
            fits = right + step + width <= self.size
            same = fits & (name[np.where(fits, right, 0)] == name[np.where(fits, right + step, 1)])
            right = np.where(same, right + width, right)
            fits = left >= width
            same = fits & (name[np.where(fits, left - width, 0)] == name[np.where(fits, left + step - width, 1)])
            left = np.where(same, left - width, left)
        return a - left, right - a


def runs_of(words: np.ndarray) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs among ``words``, by start, then period."""
    if len(words) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    index = BlockIndex(words)
    found = [np.zeros((0, 3), np.int64)]
    for level in range(len(index.names)):
        place, step = index.nearest(level)
        before, after = index.agreement(place, place + step)
        length = before + after + step
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * step)
        found.append(np.stack([place - before, length, step], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # By start, length and period: a stretch's first row has its smallest period.
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs


def runs_of_texts(words: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, given by its words' numbers, the rows that ``runs_of`` gives, by start, then period."""
    lengths = np.array([len(w) for w in words], np.int64)
    none = np.zeros((0, 3), np.int64)
    if not lengths.sum():
        return [none] * len(words)
    joined, texts = np.concatenate(words), np.repeat(np.arange(len(words)), lengths)
    first, last = recurring_parts(joined, texts)
    if not len(first):
        return [none] * len(words)
    # The parts one after another, each with a number of its own behind it that no word has.
    sizes = last - first + 1
    begin = np.concatenate([[0], np.cumsum(sizes)])
    origin = np.arange(begin[-1]) + np.repeat(first - begin[:-1], sizes)
    parts = joined[np.minimum(origin, len(joined) - 1)]
    parts[begin[1:] - 1] = joined.max() + 1 + np.arange(len(first))
    runs = runs_of(parts)
    runs[:, 0] = origin[runs[:, 0]]
    own = texts[runs[:, 0]]
    runs[:, 0] -= (np.cumsum(lengths) - lengths)[own]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0], own))]
    return np.split(runs, np.searchsorted(np.sort(own), np.arange(1, len(words))))


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, each run cut down to its first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped[:-1]) == 0
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def _rows(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
    numbers: dict[bytes, int] = {}
    counter = count()
    coded = [np.fromiter(map(numbers.setdefault, t, counter), np.int64, len(t)) for t in texts]
    runs = runs_of_texts(coded)
    flat = np.concatenate(runs)
    structs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
         pa.ListArray.from_arrays(offsets, structs),
         pa.array([collapse(t, r) for t, r in zip(texts, runs)], pa.binary()).cast(pa.string())],
        ["doc_id", "n_words", "runs", "collapsed"])


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, total = [], [], 0
    for part in slices(batches):
        for doc, text in zip(part.column(0).to_pylist(), text_bytes(part.column(1))):
            ids.append(doc)
            texts.append(text.split())
            total += len(texts[-1])
            if total >= WORDS_TOGETHER:
                yield _rows(ids, texts)
                ids, texts, total = [], [], 0
    if ids:
        yield _rows(ids, texts)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for each row of ``docs`` (``doc_id``, ``text``).

    ``runs`` are structs ``(start, length, period)`` in words, by start, then
    period; ``collapsed`` is the text with single spaces and each run cut down to
    its first period.  Words are what ASCII white space divides.  A null text is
    empty and has no runs; repeated rows each have their own result; other
    columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_search, RUNS_SCHEMA)


def longest_run(runs: str = "runs") -> F.Column:
    """The run with the most words; of several the first, then that of the smallest period."""
    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"),
                       lambda best, r: F.when(best.isNull() | (r["length"] > best["length"]), r).otherwise(best))


def run_summary(found: DataFrame) -> DataFrame:
    """One row per row of ``periodic_runs``: the number of runs, the longest one, and digests of all
    runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    best = found.withColumn("best", longest_run())
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words")
