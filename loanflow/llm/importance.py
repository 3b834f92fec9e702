"""Drawing documents that resemble a target: importance resampling.

Every word run of a text falls into one of a fixed number of buckets.  A bucket's
gain says how much more common it is in the target than in the corpus, and a
document's weight is the sum of its buckets' gains, read from one array.  With
Gumbel noise added to the weights, the highest scores are a random draw without
replacement, in proportion to the documents' importance.

The lowest score that is drawn is found exactly, without sorting all scores.  In
each round every task gives the median of its remaining scores.  The median of
these medians, weighted by how many scores each stands for, is better and worse
than a quarter of what remains, so each round discards that quarter at least.
Only the winners are then sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordinals import with_ordinal
from .common import Workspace, slices, text_bytes

#: A-Z to a-z; digits, a-z and all bytes of characters beyond ASCII stay; the rest separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
BUCKETS = 10_000
#: Word runs whose buckets a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


class _Buckets(dict):
    """The bucket of each word run, worked out once."""

    def __init__(self, buckets: int):
        super().__init__()
        self._count = buckets

    def __missing__(self, run: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[run] = bucket = crc32(run) % self._count
        return bucket


def features(text: bytes, buckets: _Buckets, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each run of 1 to ``longest`` consecutive words."""
    words = text.translate(WORD_BYTES).split()
    found = [np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))]
    for size in range(2, min(longest, len(words)) + 1):
        runs = map(b" ".join, zip(*[words[i:] for i in range(size)]))
        found.append(np.fromiter(map(buckets.__getitem__, runs), np.int64, len(words) - size + 1))
    return len(words), np.concatenate(found)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all the texts fall into each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for part in slices(batches):
            for text in text_bytes(part.column(0)):
                total += np.bincount(features(text, known, longest)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in rows.collect():  # one row for each bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    size = len(corpus)
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of each row of ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(len(gains))
        for part in slices(batches):
            rows = []
            for text in text_bytes(part.column(1)):
                words, found = features(text, known, longest)
                rows.append((words, len(found), int(gains[found].sum())))
            yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c, pa.int64()) for c in zip(*rows)]],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Thousandths of a Gumbel draw, fixed by the seed and the id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(doc_id).cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


class Key(NamedTuple):
    """A document's place in the order: higher scores first, then smaller ids."""

    score: int
    doc_id: int

    def before(self) -> Column:
        """Rows that come before this key."""
        return (F.col("score") > self.score) | ((F.col("score") == self.score) & (F.col("doc_id") < self.doc_id))

    def after(self) -> Column:
        return (F.col("score") < self.score) | ((F.col("score") == self.score) & (F.col("doc_id") > self.doc_id))


def _split_at(pivot: Key | None):
    """A task's keys before, at and after the pivot: how many, and the median key of each side."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches]
        score, doc = np.concatenate([np.zeros((2, 0), np.int64), *parts], axis=1)
        side = np.ones(len(score), np.int64)
        if pivot:
            side = np.sign(pivot.score - score)
            side = np.where(side == 0, np.sign(doc - pivot.doc_id), side)
        rows = []
        for which in np.unique(side):
            own = np.flatnonzero(side == which)
            middle = own[np.lexsort((doc[own], -score[own]))[(len(own) - 1) // 2]]
            rows.append((which, len(own), score[middle], doc[middle]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["side", "n", "score", "doc_id"])
    return run


def weighted_median(medians: list[tuple[int, Key]]) -> Key:
    """The key at which half of the summed counts is reached."""
    half, seen = sum(n for n, _ in medians) / 2, 0
    for n, key in sorted(medians, key=lambda m: (-m[1].score, m[1].doc_id)):
        seen += n
        if seen >= half:
            return key
    raise ValueError("no keys")


def cutoff_key(keys: DataFrame, place: int) -> Key:
    """The key with the 1-based ``place`` among all ``keys`` (``score``, ``doc_id``).

    ``keys`` should lie sorted in files, so that a round reads only the parts that remain.
    The driver gets three rows from each task.
    """
    remaining, pivot = keys.select("score", "doc_id"), None
    low = high = None  # all that remains lies between these keys
    while True:
        part = remaining
        if low:
            part = part.where((F.col("score") <= low.score) & low.after())
        if high:
            part = part.where((F.col("score") >= high.score) & high.before())
        sides: dict[int, list[tuple[int, Key]]] = {-1: [], 0: [], 1: []}
        for r in part.mapInArrow(_split_at(pivot), "side long, n long, score long, doc_id long").collect():
            sides[r.side].append((r.n, Key(r.score, r.doc_id)))
        before, at = (sum(n for n, _ in sides[s]) for s in (-1, 0))
        if pivot and before < place <= before + at:
            return pivot
        if place <= before:
            high, pivot = pivot, weighted_median(sides[-1])
        else:
            place -= before + at
            low, pivot = pivot, weighted_median(sides[1])


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents, those like the ``target`` texts more likely.

    Gives ``(doc_id, n_features, weight, score, rank, n_words)`` for each row of
    ``docs`` (``doc_id``, ``text``); ``target`` has ``text``.  Drawn documents have
    ranks from 1, by falling score and rising id; the others have none.
    Documents with fewer than ``least_words`` words, and rows without an id, are
    neither drawn nor counted.  Null texts are empty, with weight 0.  Rows that
    repeat an id count each.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    with Workspace(docs.sparkSession, "importance") as space:
        scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
        # Sorted within files, so that the search for the cutoff skips what it has discarded.
        scored = space.save(scored.sortWithinPartitions(F.desc("score"), "doc_id"), "scores", keep=True)
    able = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    wanted = scored.where(able).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(columns)
    last = cutoff_key(scored.where(able), wanted)
    # Rows that repeat the last key may be more than are wanted.
    winners = with_ordinal(scored.where(able & ~last.after()), [F.desc("score"), F.col("doc_id")], "place")
    rank = F.when(F.col("place") < wanted, F.col("place") + 1)
    others = scored.where(~able | last.after()).withColumn("rank", F.lit(None).cast("long"))
    return winners.withColumn("rank", rank).select(columns).unionByName(others.select(columns))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
