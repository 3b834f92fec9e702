"""Document quality: a linear classifier over Naive Bayes scaled n-gram indicators.

A document's n-grams are those of its words and of their forms: letter case, the
marks a word ends in, whether it repeats the word before.  Forms describe how a
text is written in any language, words what it is about.  Indicators, one for each n-gram and each level its
share of the text reaches, are scaled by the log ratio of their counts in the
two classes.  A linear model with hinge loss is then fitted by dual coordinate
descent, and its margin is mapped to a probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import LOWER, fold_of, mix, slices, text_bytes, word_hashes
from .labelled import FOLDS, class_weights, fit_once, labelled_sample, logistic, probability

BUCKETS = 1 << 16
#: Shares of a text's n-grams at which one more indicator is set.
LEVELS = np.array([0.0, 0.02, 0.1, 0.3])
_U = np.uint64
_LETTER = np.zeros(256, np.uint8)
_LETTER[[*range(97, 123), *range(128, 256)]] = 1
_LETTER[65:91] = 2
_LETTER[48:58] = 3


def word_forms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each word a number for its form, and one for the word itself with A-Z in lower case.

    The form is the first and second letter's kind, the last bytes if marks, and repetition.
    """
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    ends = np.frombuffer(b"".join([w[:1] + w[1:2].ljust(1) + w[-2:].rjust(2) for w in words]), np.uint8).reshape(-1, 4)
    first, second = _LETTER[ends[:, 0]], _LETTER[ends[:, 1]]
    marks = np.where(_LETTER[ends[:, 2:]] > 0, 0, ends[:, 2:]).astype(np.uint64)
    hashes = word_hashes(words)
    again = np.r_[False, hashes[1:] == hashes[:-1]]
    forms = first + _U(4) * second + _U(16) * again + _U(32) * marks[:, 0] + _U(8192) * marks[:, 1]
    return forms, word_hashes(text.translate(LOWER).split())


def features(text: bytes) -> np.ndarray:
    """Distinct indicator numbers of a whole text."""
    forms, words = word_forms(text)
    found = [np.array([mix(np.array([len(forms).bit_length()], np.uint64))[0] % _U(BUCKETS)])]
    for kind, units, n in [(0, forms, 1), (0, forms, 2), (0, forms, 3), (8, words, 1), (8, words, 2)]:
        if len(units) < n:
            continue
        gram = np.full(len(units) - n + 1, kind + n, np.uint64)
        for i in range(n):
            gram = mix(gram + units[i:i + len(gram)])
        values, counts = np.unique(gram, return_counts=True)
        reached = (counts / len(gram))[:, None] > LEVELS
        at, level = np.nonzero(reached)
        found.append(mix(values[at] + level.astype(np.uint64)) % _U(BUCKETS))
    return np.unique(np.concatenate(found)).astype(np.int64)


def log_count_ratio(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    counts = np.ones((2, BUCKETS))
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: np.ndarray,
              epochs: int = 12) -> np.ndarray:
    """Weights of the L1-loss linear model, by dual coordinate descent; the last weight is the bias."""
    weights = np.zeros(BUCKETS + 1)
    sign = np.where(labels == 1, 1.0, -1.0)
    alpha = np.zeros(len(rows))
    norms = [float(scale[r] @ scale[r]) + 1 for r in rows]
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            row = rows[i]
            margin = sign[i] * (weights[row] @ scale[row] + weights[-1])
            new = min(max(alpha[i] + (1 - margin) / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[row] += step * scale[row]
                weights[-1] += step
                alpha[i] = new
    return weights


def _fit(counts: dict[int, int]):
    def fit(labels: np.ndarray, texts: list[bytes]) -> bytes:
        rows = [features(t) for t in texts]
        if len(set(labels.tolist())) < 2:  # nothing to tell apart: every text gets the classes' share
            share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
            return pickle.dumps((np.zeros(BUCKETS), 0.0, np.array([0.0, np.log(share / (1 - share))])))
        cost = class_weights(labels, counts)
        # Margins for the probability come from documents that the weights were not fitted on.
        half = np.arange(len(rows)) % 2
        margins = np.zeros(len(rows))
        for part in (0, 1):
            seen = np.flatnonzero(half != part)
            scale = log_count_ratio([rows[i] for i in seen], labels[seen])
            w = fit_hinge([rows[i] for i in seen], labels[seen], scale, cost[seen])
            for i in np.flatnonzero(half == part):
                margins[i] = w[rows[i]] @ scale[rows[i]] + w[-1]
        scale = log_count_ratio(rows, labels)
        w = fit_hinge(rows, labels, scale, cost)
        return pickle.dumps((w[:-1] * scale, w[-1], logistic(margins[:, None], labels, cost)))
    return fit


def _score(model: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, line = pickle.loads(model)
        for part in slices(batches):
            margins = np.array([weights[features(t)].sum() + bias for t in text_bytes(part.column(1))])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(probability(margins[:, None], line))],
                                             ["doc_id", "score"])
    return run


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability that ``label`` is 1, learned from a bounded
    sample of ``labels`` outside the held-out fold.  Null and empty texts are
    scored as texts without words; without labels of both classes, every text
    gets the labels' share.  Other columns are ignored.
    """
    sample, counts = labelled_sample(docs, labels, label)
    model = fit_once(sample, _fit(counts))
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", (fold_of("doc_id", FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"))
