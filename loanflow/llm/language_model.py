"""Perplexity from a class-based bigram model of the corpus.

Words belong to classes; a text's probability is the product of class
transitions and of each word's share of its class.  Exchange clustering moves
frequent words, and groups of rarer words with like endings, between classes as
long as that raises the likelihood of the corpus.  Then every other training word
moves to the class that suits its own neighbours best; endings alone decide only
for words that training never saw.  Counts and classes of the most frequent words
travel to the texts, and the texts' rarer words travel to theirs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import LOWER, Workspace, fold_of, mix, slices, text_bytes, word_hashes

#: Frequent words that are clustered by themselves, and groups of endings for all others.
OWN_UNITS = 512
ENDINGS = 255
CLASSES = 40
#: Classes with the end's own, the last.
SIDE = CLASSES + 1
#: Counts and classes of so many frequent words are sent to every task (24 bytes each).
SENT_WORDS = 100_000
END = np.uint64(1)
_U = np.uint64
_DOC_FOLDS = 7
_HELD_OUT = 2


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts in a row, an end after each; each one's ending group; texts' token counts."""
    words = [t.translate(LOWER).split() for t in texts]
    sizes = np.array([len(w) + 1 for w in words])
    flat = [w for own in words for w in own]
    tails = np.frombuffer(b"".join([w[-3:].rjust(3) for w in flat]), np.uint8).reshape(-1, 3).astype(np.uint64)
    groups = mix(tails[:, 0] + _U(256) * tails[:, 1] + _U(65536) * tails[:, 2]) % _U(ENDINGS) if flat else tails[:, 0]
    keys = np.full(sizes.sum(), END)
    ending = np.full(sizes.sum(), ENDINGS, np.int64)
    inside = np.ones(len(keys), bool)
    inside[np.cumsum(sizes) - 1] = False
    keys[inside] = word_hashes(flat)
    ending[inside] = groups
    return keys, ending, sizes


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for part in slices([batch]):
            keys, ending, _ = tokens(text_bytes(part.column(0)))
            values, first, n = np.unique(keys, return_index=True, return_counts=True)
            found.append((values, ending[first], n))
        if found:
            keys, ending, n = (np.concatenate(c) for c in zip(*found))
            values, first, at = np.unique(keys, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(ending[first].astype(np.int32)),
                 pa.array(np.bincount(at, n).astype(np.int64))], ["key", "ending", "n"])


def lookup(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def units_of(keys: np.ndarray, ending: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Each word's unit of clustering: itself if frequent, else the group of its ending; the end's comes last."""
    at = lookup(own, keys)
    return np.where(at >= 0, at, len(own) + ending)


def _pairs(own: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = len(own) + ENDINGS + 1
        total = np.zeros(units * units, np.int64)
        for part in slices(batches):
            keys, ending, _ = tokens(text_bytes(part.column(0)))
            unit = units_of(keys, ending, own)
            before = np.r_[units - 1, unit[:-1]]
            total += np.bincount(before * units + unit, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])
    return run


def cluster(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 8) -> np.ndarray:
    """Each unit's class, by exchange clustering of the units' bigram counts.

    A sweep takes every unit out of its class and puts it where the mutual
    information of neighbouring classes grows most.
    """
    units = len(pairs)
    weight = pairs.sum(axis=1)
    of = np.empty(units, np.int64)
    of[np.argsort(-weight, kind="stable")] = np.arange(units) % classes
    eye = np.eye(classes)
    right, left = pairs @ eye[of], pairs.T @ eye[of]  # unit to class, class to unit
    joint = eye[of].T @ right
    x = lambda v: v * np.log(np.maximum(v, 1))
    for _ in range(sweeps):
        moved = 0
        for u in np.argsort(-weight, kind="stable"):
            if not weight[u]:
                continue
            c, self_pair = of[u], pairs[u, u]
            out, into = right[u].copy(), left[u].copy()
            out[c] -= self_pair
            into[c] -= self_pair
            joint[c] -= out
            joint[:, c] -= into
            joint[c, c] -= self_pair
            sums, ins = joint.sum(axis=1), joint.sum(axis=0)
            gain = (x(joint + out) - x(joint)).sum(axis=1) + (x(joint + into[:, None]) - x(joint)).sum(axis=0)
            here = np.diag(joint)
            gain += x(here + out + into + self_pair) - x(here + out) - x(here + into) + x(here)
            gain -= x(sums + out.sum() + self_pair) - x(sums) + x(ins + into.sum() + self_pair) - x(ins)
            best = int(np.argmax(gain))
            if gain[best] <= gain[c] + 1e-6:
                best = c
            joint[best] += out
            joint[:, best] += into
            joint[best, best] += self_pair
            if best != c:
                moved += 1
                of[u] = best
                right[:, c] -= pairs[:, u]
                right[:, best] += pairs[:, u]
                left[:, c] -= pairs[u]
                left[:, best] += pairs[u]
        if not moved:
            break
    return of


def _neighbours(own: np.ndarray, classes: np.ndarray):
    """How often each word, other than the frequent ones, follows and precedes each class."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1024):
            keys, ending, _ = tokens(text_bytes(part.column(0)))
            unit = units_of(keys, ending, own)
            of = classes[unit]
            at = np.flatnonzero((unit >= len(own)) & (unit < len(classes) - 1))
            words, number = np.unique(keys[at], return_inverse=True)
            # A word is never the last token, and the first one follows an end.
            before = np.r_[CLASSES, of[:-1]][at]
            after = of[at + 1] + SIDE
            pairs, n = np.unique(np.r_[number * 2 * SIDE + before, number * 2 * SIDE + after], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[pairs // (2 * SIDE)].view(np.int64)), pa.array((pairs % (2 * SIDE)).astype(np.int32)), pa.array(n)],
                ["key", "side", "n"])
    return run


def exchange_weights(moves: np.ndarray) -> np.ndarray:
    """What each neighbour of a word, before and after it, adds to the log-likelihood of the word's being in each class."""
    before = np.log((moves + 0.5) / (moves.sum(axis=0) + 1))[:, :CLASSES]
    after = np.log((moves + 0.5) / (moves.sum(axis=1, keepdims=True) + 1)).T[:, :CLASSES]
    return np.concatenate([before, after])


def best_classes(counts: np.ndarray, now: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each word's best class by its neighbours' counts.

    A word keeps the class of its ending unless another one raises the
    likelihood by more than it costs to name a class.
    """
    gain = counts @ weights
    gain[np.arange(len(now)), now] += math.log(CLASSES)
    return gain.argmax(axis=1)


def _exchange(weights: np.ndarray, endings: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch.column(2)
            counts = np.zeros((batch.num_rows, 2 * SIDE))
            at = np.repeat(np.arange(batch.num_rows), pc.list_value_length(sides).to_numpy())
            packed = sides.flatten().to_numpy()
            counts[at, packed % (2 * SIDE)] = packed // (2 * SIDE)
            found = best_classes(counts, endings[batch.column(1).to_numpy()], weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts[:, :SIDE].sum(axis=1).astype(np.int64)), pa.array(found.astype(np.int32))],
                ["key", "n", "class"])
    return run


def _look_up(model: dict):
    """Each text's classes, one byte a token, and its words whose counts and classes weren't sent."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        row = TaskContext.get().partitionId() << 33
        for part in slices(batches):
            keys, ending, sizes = tokens(text_bytes(part.column(1)))
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            at = lookup(m["sent"], keys)
            known = at >= 0
            classes, share = m["endings"][ending], np.zeros(len(keys))
            classes[known] = m["classes"][at[known]]
            share[known] = np.log10(m["counts"][at[known]] + 1)
            sums = [np.add.reduceat(v, starts) for v in (known.astype(np.int64), share)]
            doc = np.repeat(np.arange(len(sizes)), sizes)
            ends = np.searchsorted(doc[~known], np.arange(len(sizes) + 1)).astype(np.int32)
            place = (np.arange(len(keys)) - starts[doc])[~known]
            rare = pa.StructArray.from_arrays([pa.array(keys[~known].view(np.int64)), pa.array(place)], ["key", "place"])
            cuts = np.r_[starts, len(keys)].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(sizes))), part.column(0), pa.array(sizes), *map(pa.array, sums),
                 _binary(classes, cuts), pa.ListArray.from_arrays(pa.array(ends), rare)],
                ["row", "doc_id", "n_tokens", "n_known", "share", "classes", "rare"])
            row += len(sizes)
    return run


def _binary(classes: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(classes.astype(np.uint8))])


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the classes of rare words, looked up since, in their places."""
    for part in slices(batches):
        texts = part.column(4).to_pylist()
        cuts = np.cumsum([0, *map(len, texts)]).astype(np.int32)
        classes = np.frombuffer(b"".join(texts), np.uint8).copy()
        found = part.column(5)
        sizes = pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False)
        packed = found.flatten().to_numpy()
        classes[np.repeat(cuts[:-1], sizes) + packed // SIDE] = packed % SIDE
        yield pa.RecordBatch.from_arrays([*part.columns[:4], _binary(classes, cuts)], ["doc_id", "n_tokens", "n_known", "share", "classes"])


def _moves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SIDE * SIDE, np.int64)
    for part in slices(batches):
        of = np.frombuffer(b"".join(part.column(0).to_pylist()), np.uint8).astype(np.int64)
        total += np.bincount(np.r_[CLASSES, of[:-1]] * SIDE + of, minlength=len(total))
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])


def _context(transition: np.ndarray, emission: np.ndarray):
    """Log10 probability of each text's classes, less the sizes of those that its words come from."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column(4).to_pylist()
            of = np.frombuffer(b"".join(texts), np.uint8)
            each = transition[np.r_[np.uint8(CLASSES), of[:-1]], of] - emission[of]
            starts = np.cumsum([0, *map(len, texts)])[:-1]
            yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(np.add.reduceat(each, starts))],
                                             ["doc_id", "n_tokens", "n_known", "share", "context"])
    return run


def _table(counted: pa.Table, width: int) -> np.ndarray:
    """A square table from its counted cells."""
    cells = np.zeros(width * width)
    cells[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return cells.reshape(width, width)


def perplexity_scores(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (``doc_id``, ``text``) under a word and a class model.

    Gives ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, perplexity``.  The models learn from the rows outside the held-out
    fold.  Tokens are the words, A-Z in lower case, and one end.  A null or
    empty text is only an end.  ``base_score`` is the add-one unigram model's;
    ``score`` the class model's, where a class also keeps one count for its
    unseen words.  Rows with a null doc_id are scored, not learned from.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    train = docs.where(fold_of("doc_id", _DOC_FOLDS) != _HELD_OUT).select("text")
    with Workspace(spark, "language-model") as space:
        counts = space.save(train.mapInArrow(_count, "key long, ending int, n long")
                            .groupBy("key").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "counts")
        # Bounded tables: the most frequent words, totals by ending, and pairs of units.
        top = counts.where(F.col("key") != int(END)).orderBy(F.desc("n"), "key").limit(OWN_UNITS).toArrow()
        order = np.argsort(top["key"].to_numpy().view(np.uint64))
        own, own_n = top["key"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order]
        by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
        n, vocabulary = (int(by_ending[c].to_numpy().sum()) for c in ("n", "words"))
        ends = int(by_ending["n"].to_numpy()[by_ending["ending"].to_numpy() == ENDINGS].sum())
        pairs = train.mapInArrow(_pairs(own), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        joint = _table(pairs, len(own) + ENDINGS + 1)
        classes = np.r_[cluster(joint[:-1, :-1]), CLASSES]  # the end is a class of its own
        member = np.eye(SIDE)[classes]
        endings = classes[len(own):]

        # All other words: their neighbours' classes, brought together by word.
        sides = train.mapInArrow(_neighbours(own, classes), "key long, side int, n long").repartition("key") \
            .groupBy("key", "side").agg(F.sum("n").alias("n")).groupBy("key") \
            .agg(F.collect_list(F.col("n") * (2 * SIDE) + F.col("side")).alias("sides"))
        words = space.save(counts.select("key", "ending").join(sides, "key").mapInArrow(
            _exchange(exchange_weights(member.T @ joint @ member), endings), "key long, n long, class int"), "words")
        rest = words.orderBy(F.desc("n"), "key").limit(SENT_WORDS).toArrow()
        sent = np.r_[own, rest["key"].to_numpy().view(np.uint64), np.full(int(ends > 0), END)]
        order = np.argsort(sent)
        model = spark.sparkContext.broadcast({
            "endings": endings, "sent": sent[order], "counts": np.r_[own_n, rest["n"].to_numpy(), [ends] * (ends > 0)][order],
            "classes": np.r_[classes[:len(own)], rest["class"].to_numpy(), [CLASSES] * (ends > 0)].astype(np.int64)[order]})

        looked_up = space.save(docs.mapInArrow(
            _look_up(model), "row long, doc_id long, n_tokens long, n_known long, share double, classes binary, "
                             "rare array<struct<key: long, place: long>>"), "looked-up")
        rare = looked_up.select("row", F.inline("rare")).join(words, "key").groupBy("row").agg(
            F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest"),
            F.collect_list(F.col("place") * SIDE + F.col("class")).alias("found"))
        texts = space.save(looked_up.join(rare, "row", "left").select(
            "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            (F.col("share") + F.coalesce("rest", F.lit(0.0))).alias("share"), "classes", "found").mapInArrow(
                _settle, "doc_id long, n_tokens long, n_known long, share double, classes binary"), "texts")

        moves = _table(texts.where(fold_of("doc_id", _DOC_FOLDS) != _HELD_OUT).select("classes").mapInArrow(
            _moves, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow(), SIDE)
        sizes = np.zeros(SIDE)
        for r in words.groupBy("class").agg(F.sum("n") + F.count(F.lit(1))).collect():
            sizes[r[0]] = r[1]
        sizes += np.bincount(classes[:len(own)], own_n + 1, SIDE)
        sizes[CLASSES] += ends + (ends > 0)
        transition = np.log10((moves + 1) / (moves.sum(axis=1, keepdims=True) + SIDE))
        result = texts.mapInArrow(_context(transition, np.log10(sizes + 1)),
                                  "doc_id long, n_tokens long, n_known long, share double, context double").select(
            "doc_id", (fold_of("doc_id", _DOC_FOLDS) == _HELD_OUT).alias("held_out"), "n_tokens", "n_known",
            F.lit(n).cast("long").alias("train_tokens"),
            (F.col("share") - F.col("n_tokens") * math.log10(n + vocabulary + 1)).alias("base_score"),
            (F.col("share") + F.col("context")).alias("score"))
        return space.save(result.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))),
                          "result", keep=True)


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return perplexity_scores(spark.read.parquet(f"{folder}/documents.parquet"))
