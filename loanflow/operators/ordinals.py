"""Global row numbers and running totals without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order key and sorted within each
partition; each row gets its position inside its partition, and a tiny table
of per-partition totals (one row per partition, so its size is fixed by the
partition count, not the data) gives each partition its starting offset.
The numbered rows are materialized in the shared checkpoint folder first, so
that recomputing a lost partition cannot change any number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# monotonically_increasing_id keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_ordinal(df: DataFrame, order: Sequence[str | Column], name: str = "ordinal",
                 num_partitions: int | None = None) -> DataFrame:
    """Adds a dense 0-based ``name`` following ``order``, which must be a total order."""
    n = _partitions(df, num_partitions)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    pid = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    # One row per non-empty partition: bounded by n.
    sizes = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), pid == F.col("_pid"))
    return numbered.withColumn(name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))) \
        .drop("_mid", "_pid", "_offset")


def with_running_weight(df: DataFrame, group: Sequence[str], value: str, weight: str,
                        num_partitions: int | None = None) -> DataFrame:
    """Adds ``before`` and ``through``: summed ``weight`` of rows of the same group
    ordered before, and up to and including, each row by ``value``.

    ``(group, value)`` must be unique (for example a value histogram).  Rows
    are range-partitioned on ``(group, value)``; within a partition the running
    sum is a window over (partition, group), which never leaves the partition,
    and a per-(partition, group) table of totals gives the offsets.
    """
    n = _partitions(df, num_partitions)
    order = [*group, value]
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    local = Window.partitionBy("_pid", *group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumn("_local", F.sum(weight).over(local))
    # One row per (partition, group): bounded by partitions + groups.
    parts = ranged.groupBy("_pid", *group).agg(F.sum(weight).alias("_part"))
    prior = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", *group, F.coalesce(F.sum("_part").over(prior), F.lit(0)).alias("_offset"))
    joined = within.join(F.broadcast(offsets), ["_pid", *group])
    through = F.col("_offset") + F.col("_local")
    return joined.select(*df.columns, (through - F.col(weight)).alias("before"), through.alias("through"))


def with_prior_max(df: DataFrame, group: Sequence[str], order: str, value: str, name: str = "prior_max",
                   num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the largest ``value`` among rows of the same group with a
    smaller ``order`` (NULL for the first row of a group).

    ``(group, order)`` must be unique.  As in ``with_running_weight``, a group
    is spread over range partitions; each partition's maximum per group, a
    table bounded by partitions + groups, carries the running maximum across
    partition borders.
    """
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *group, order).withColumn("_pid", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    local = Window.partitionBy("_pid", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_local", F.max(value).over(local))
    parts = ranged.groupBy("_pid", *group).agg(F.max(value).alias("_part"))
    prior = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_pid", *group, F.max("_part").over(prior).alias("_carried"))
    joined = within.join(F.broadcast(carried), ["_pid", *group])
    return joined.select(*df.columns, F.greatest("_local", "_carried").alias(name))
