"""Near copies among embeddings: cross-polytope hashing with several probes.

A vector is rotated by random signs and fast Hadamard transforms; its hash is
the axis it then lies closest to, with the sign.  Several such hashes make a
bucket, several tables of buckets make misses rare, and each vector also enters
the buckets of its next closest axes.  Vectors that share a bucket are compared
in blocks, in double precision, so only true pairs link.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Workspace, key_groups, mix, slices
from .shingle_join import connect

#: Share of the pairs right at the threshold that may meet in no table, whatever the number of vectors.
MISSED = 1e-4
PROBES = 3
#: Vectors of one bucket that are compared with each other at a time.
BLOCK = 128


def unit_vectors(values: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in double precision at unit length, and which of them can link at all."""
    made = np.full((len(values), width), np.nan)
    for i, v in enumerate(values):
        if v:
            made[i, :len(v)] = [np.nan if x is None else x for x in v]
            made[i, len(v):] = 0
    norms = np.sqrt((made ** 2).sum(axis=1))
    good = np.isfinite(norms) & (norms > 0)
    return np.where(good[:, None], made / np.where(good, norms, 1)[:, None], 0), good


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and a Hadamard transform."""
    n = 1 << max(1, math.ceil(math.log2(max(x.shape[1], 2))))
    x = np.pad(x, ((0, 0), (0, n - x.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, n))
    for s in signs:
        x = x * s
        half = 1
        while half < n:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
            half *= 2
        x /= math.sqrt(n)
    return x


def buckets(x: np.ndarray, table: int, hashes: int) -> np.ndarray:
    """Each vector's own bucket in a table, then those where its least certain hashes take the second axis."""
    codes, second, doubt = [], [], []
    rows = np.arange(len(x))
    for h in range(hashes):
        y = rotate(x, 1000 * table + h)
        size = np.abs(y)
        order = np.argsort(-size, axis=1, kind="stable")[:, :2]
        best, next_best = order[:, 0], order[:, 1]
        codes.append(2 * best + (y[rows, best] > 0))
        second.append(2 * next_best + (y[rows, next_best] > 0))
        doubt.append(size[rows, best] - size[rows, next_best])
    codes, second = np.array(codes).T, np.array(second).T
    least = np.argsort(np.array(doubt).T, axis=1, kind="stable")
    found = []
    for p in range(min(PROBES, hashes + 1)):
        own = codes.copy()
        if p:
            own[rows, least[:, p - 1]] = second[rows, least[:, p - 1]]
        key = np.full(len(x), table + 1, np.uint64)
        for h in range(hashes):
            key = mix(key + own[:, h].astype(np.uint64))
        found.append(key)
    return np.array(found).T.view(np.int64)


def tables_for(hashes: int, width: int, cosine: float) -> int:
    """How many tables leave ``MISSED`` of the pairs at ``cosine`` apart.

    Longer buckets part more pairs, so they need more tables.  How often one
    table brings a pair together is counted on random pairs at that cosine.
    """
    order = np.random.default_rng(7)
    a, b = order.normal(size=(2, 4096, width))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b /= np.linalg.norm(b, axis=1)[:, None]
    cosine = min(max(cosine, 0.0), 1.0)
    b = cosine * a + math.sqrt(1 - cosine ** 2) * b
    met = [(buckets(a, t, hashes)[:, :, None] == buckets(b, t, hashes)[:, None, :]).any(axis=(1, 2)) for t in range(4)]
    share = min(max(float(np.mean(met)), 1e-4), 1 - MISSED)
    return math.ceil(math.log(MISSED) / math.log(1 - share))


def _index(hashes: int, width: int, tables: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2048):
            x, good = unit_vectors(part.column(1).to_pylist(), width)
            keys = np.concatenate([buckets(x, t, hashes) for t in range(tables)], axis=1)
            keys = [np.unique(k) if ok else [] for k, ok in zip(keys, good)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([v.tobytes() if ok else None for v, ok in zip(x, good)], pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["vec_id", "unit", "keys"])
    return run


def _heads(near: np.ndarray) -> np.ndarray:
    """The first member of each row's connected group."""
    label = np.arange(len(near))
    while True:
        spread = np.minimum(label, np.where(near, label[None, :], len(near)).min(axis=1))
        spread = spread[spread]
        if (spread == label).all():
            return label
        label = spread


def _compare(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_groups(batches, ["key", "block_a", "block_b"]):
            block, a, b = (rows[c].to_numpy() for c in ("block", "block_a", "block_b"))
            ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
            x = np.stack([np.frombuffer(v) for v in rows["unit"].to_pylist()])
            near = (x @ x.T >= least) & (block == a)[:, None] & (block == b)[None, :]
            near |= near.T
            np.fill_diagonal(near, False)
            if not near.any():
                continue
            # A pair may meet in several buckets: it counts in the first that both have.
            keys = rows["keys"].combine_chunks()
            flat, ends = keys.flatten().to_numpy(), np.r_[0, np.cumsum(keys.value_lengths().to_numpy())]
            here = rows["key"][0].as_py()
            earlier = np.zeros_like(near)
            linked = np.flatnonzero(near.any(axis=1))
            owner = np.repeat(np.arange(len(ids)), np.diff(ends))
            smaller = (flat < here) & np.isin(owner, linked)
            _, code = np.unique(flat[smaller], return_inverse=True)
            if len(code):
                has = np.zeros((len(ids), code.max() + 1), np.float32)
                has[owner[smaller], code] = 1
                earlier = has @ has.T > 0
            near &= ~earlier
            n = near @ copies
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[_heads(near)][at]), pa.array(n[at])],
                                             ["a", "b", "n"])
    return run


def near_vectors(rows: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``rows`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors found at ``cosine`` or more;
    ``component_id`` is the smallest vec_id reachable over links, and ``kept``
    marks the row that has it.  Null, zero, and incomplete or non-finite
    vectors link with nothing.  Shorter vectors are filled up with zeros.
    Other columns are ignored.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("width")).collect()[0]
    width = max(size.width or 1, 2)
    # As many hashes a bucket as leave about one unlike vector in it.
    hashes = max(1, math.ceil(math.log(max(size.n, 2)) / math.log(2 * width)))
    tables = tables_for(hashes, width, cosine)
    with Workspace(rows.sparkSession, "vectors") as space:
        index = space.save(rows.mapInArrow(_index(hashes, width, tables), "vec_id long, unit binary, keys array<long>"), "index")
        # Equal vectors are compared once and count as often as they occur.
        distinct = space.save(index.where("unit is not null and vec_id is not null").groupBy("unit").agg(
            F.min("vec_id").alias("head"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys")), "distinct")
        entries = distinct.select(F.explode("keys").alias("key"), F.col("head").alias("vec_id"))
        shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        blocks = F.ceil(F.col("n") / BLOCK).cast("int")
        placed = entries.join(shared, "key").withColumn("blocks", blocks).withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            "key", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"),
            "block", "vec_id")
        keys = ["key", "block_a", "block_b"]
        full = dealt.join(distinct.withColumnRenamed("head", "vec_id"), "vec_id") \
            .repartition(*keys).sortWithinPartitions(*keys)
        links = space.save(full.select(*keys, "block", "vec_id", "unit", "copies", "keys").mapInArrow(
            _compare(cosine), "a long, b long, n long"), "links")
        groups = connect(links.select("a", "b")).withColumnRenamed("node", "head")
        counts = links.groupBy(F.col("a").alias("head")).agg(F.sum("n").alias("n"))
        heads = distinct.select("unit", "head", "copies").join(groups, "head", "left").join(counts, "head", "left") \
            .select("unit", F.coalesce("component", "head").alias("component"),
                    (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"))
        result = index.select("vec_id", "unit").join(heads, "unit", "left").select(
            "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"))
        return space.save(result.withColumn("kept", F.expr("vec_id <=> component_id")), "result", keep=True)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
