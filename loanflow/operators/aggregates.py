"""Grouped totals over loan records.

Sums are plain ``groupBy().agg()``: Spark pre-aggregates on the map side
(partial hash aggregate), so only one small row per key and task crosses the
shuffle, however hot a key is.  Ranking happens after aggregation, on results
whose size is the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import FLAGSHIP_PROGRAMS, METRIC_NAMES, PROGRAMS


def filter_non_blank(df: DataFrame, column: str) -> DataFrame:
    """Keeps rows whose ``column`` is neither NULL nor exactly ''; ' ' is kept."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != ""))


def row_total(cols: Sequence[str | Column]) -> Column:
    """Adds columns; one missing term makes the total missing."""
    total = None
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        total = c if total is None else total + c
    return total


def sum_by_state(df: DataFrame, key: str = "state_code", programs: Sequence[str] = FLAGSHIP_PROGRAMS,
                 metric: str = "loans_originated_amount") -> DataFrame:
    """``total_{program}`` sums of a measure per key; NULLs skipped, all-NULL gives NULL."""
    return df.groupBy(key).agg(*[
        F.sum(f"{p}_{metric}").cast("bigint").alias(f"total_{p}") for p in programs
    ])


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row of a small, already aggregated result.

    The ordering runs as one window over the whole result, so use it only
    after an aggregation whose key domain bounds the row count (such as
    states); ``ordinals.with_ordinal`` numbers unbounded row sets.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def programs_long(df: DataFrame, keep: Sequence[str | Column], metrics: Sequence[str] = METRIC_NAMES,
                  programs: Sequence[str] = PROGRAMS) -> DataFrame:
    """One row per input row and program, with the program's measures as columns.

    ``keep`` columns are carried along.  This is a narrow transformation
    (generate), so it adds no shuffle.
    """
    keep_cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    entries = F.array(*[
        F.struct(F.lit(p).alias("program"), *[F.col(f"{p}_{m}").alias(m) for m in metrics])
        for p in programs
    ])
    return df.select(*keep_cols, F.inline(entries))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    tie_key: str, rank_name: str = "rank", salt_buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based rank.

    A hot group is split first: rows are spread over ``salt_buckets``
    sub-groups by a hash of ``tie_key``, each keeps its own top ``k``, and
    only those candidates (at most ``k * salt_buckets`` per group) meet in
    the final window.  The answer is exact because every group's top ``k``
    survive their sub-group's cut.
    """
    salt = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w_sub = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(w_sub)).where(F.col("_r") <= k).drop("_r", "_salt")
    w = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def preview_rows(df: DataFrame, n: int = 10, order: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows for a look at the data; with ``order`` they are the
    first by that order (a top-n), without it any ``n`` rows."""
    return (df.orderBy(*order) if order else df).limit(n)
