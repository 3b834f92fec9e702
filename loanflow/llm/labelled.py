"""Bounded samples of labelled documents, and turning a margin into a probability."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import fold_of

#: Labelled documents of each class that a classifier is fitted on, at most.
SAMPLE_PER_CLASS = 2000
FOLDS = 5


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS,
                    folds: int = FOLDS) -> tuple[DataFrame, dict[int, int]]:
    """``(label, text)`` of at most ``per_class`` documents a class, and each class's count.

    Fold 0 of ``folds`` is held out.  The documents taken are those with the
    smallest hash of their id, so every run takes the same.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")) \
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & (fold_of("doc_id", folds) != 0))
    counts = {r.label: r.n for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    taken = known.where("label = 0").orderBy(*order).limit(per_class).unionByName(
        known.where("label = 1").orderBy(*order).limit(per_class))
    # At most 2 * per_class ids, so the broadcast is bounded.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(taken), "doc_id")
    return texts.select("doc_id", "label", "text"), counts


def fit_once(sample: DataFrame, fit) -> bytes:
    """``fit(labels, texts)``, run in one task over a bounded sample; gives its bytes."""
    def run(batches):
        table = pa.Table.from_batches(batches, schema=pa.schema(
            [("doc_id", pa.int64()), ("label", pa.int32()), ("text", pa.string())])).sort_by("doc_id")
        texts = [t or b"" for t in table["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([fit(table["label"].to_numpy(), texts)], pa.binary())], ["model"])
    models = sample.repartition(1).mapInArrow(run, "model binary").collect()
    # Without a row there is no task that could fit.
    return bytes(models[0][0]) if models else fit(np.zeros(0, np.int32), [])


def logistic(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slopes and, last, the intercept of the weighted logistic fit of labels on columns of margins."""
    scale = np.r_[np.maximum(margins.std(axis=0), 1e-9), 1.0]
    x = np.c_[margins, np.ones(len(margins))] / scale
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (labels - p)) - 1e-2 * beta
        curvature = (x * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + 1e-2 * np.eye(len(beta))
        beta = beta + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return beta / scale


def class_weights(labels: np.ndarray, counts: dict[int, int]) -> np.ndarray:
    """Weights that give each class of the sample its share among all labelled documents."""
    taken = np.bincount(labels, minlength=2)
    each = np.array([counts.get(c, 0) / max(taken[c], 1) for c in (0, 1)])
    return each[labels] / max(each[labels].mean(), 1e-12)


def probability(margins: np.ndarray, line: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins @ line[:-1] + line[-1], -30, 30)))
