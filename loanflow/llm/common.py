"""What the corpus operators share: working tables, Arrow slices, words and row groups."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

# A-Z to a-z; every other byte, and so every other character, stays.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_U = np.uint64


class Workspace:
    """Parquet tables below a new folder of the shared checkpoint directory.

    Tables written here outlive lost executors and cut the lineage.  On leaving
    the ``with`` block the tables made in it are deleted, but for those saved
    with ``keep=True``, which a returned DataFrame still reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        self._made: list[str] = []

    def save(self, df: DataFrame, name: str, keep: bool = False) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        if not keep:
            self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def drop(self, *names: str) -> None:
        """Deletes tables made here, and lets Spark remove the shuffle files that only they needed."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in [f"{self.root}/{name}" for name in names]:
            if path in self._made:
                self._made.remove(path)
                made = jvm.org.apache.hadoop.fs.Path(path)
                made.getFileSystem(conf).delete(made, True)
        # Spark removes a shuffle's files once the driver's JVM has collected the plan that wrote them.
        gc.collect()
        jvm.System.gc()

    def __exit__(self, *_) -> None:
        self.drop(*[path.removeprefix(f"{self.root}/") for path in self._made])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in short slices, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def key_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal integer ``keys``, over batches sorted by them."""
    open_parts: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((cols[:, 1:] != cols[:, :-1]).any(axis=0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for lo, hi in zip(bounds, bounds[1:]):
            key = tuple(cols[:, lo])
            if open_parts and key != last:
                yield pa.Table.from_batches(open_parts)
                open_parts = []
            open_parts.append(batch.slice(lo, hi - lo))
            last = key
    if open_parts:
        yield pa.Table.from_batches(open_parts)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> _U(32))) * _MIX
    x = (x ^ (x >> _U(29))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def fold_of(column: str, folds: int) -> Column:
    """The row's fold: CRC-32 of the id written as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds
