"""What changed between runs: the school snapshot, the metrics table, and schools' identities."""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions.cells import normalize_name, school_key
from ...operators.aggregates import row_total
from ...schema import FLAGSHIP_PROGRAMS, RECORD_FIELDS
from ...session import table_dir
from ...sinks.files import read_latest_version, write_new_version
from ...sources.tables import loan_records
from .records import FIELDS, merge_snapshot
from .totals import state_loan_totals, state_metrics

IDENTITY = ["school_name", "state_code", "zip5", "school_type"]
TOTALS = [f"total_{p}" for p in FLAGSHIP_PROGRAMS]


def _ingested_before(time: str) -> Column:
    return F.col("ingestion_timestamp").cast("timestamp_ntz") < F.lit(time).cast("timestamp_ntz")


def merge_and_compare(updates: DataFrame, root: str) -> DataFrame:
    """Merges records into the snapshot table at ``root`` and tells for each school what came of it.

    ``action`` is ``inserted``, ``updated`` or ``unchanged``; ``changed_fields`` names
    the fields of an updated school that differ from the row stored before, in record
    order.  The merge is stored as the table's new version, so merging the same rows
    again leaves every school unchanged.
    """
    spark = updates.sparkSession
    stored = read_latest_version(spark, root)
    rows = updates.select(*FIELDS, F.col("ingestion_timestamp").cast("timestamp_ntz").alias("ingestion_timestamp"))
    merged = spark.read.parquet(write_new_version(merge_snapshot(stored, rows), root))
    if stored is None:
        stored = merged.limit(0)
    compared = [f for f in RECORD_FIELDS if f != "ope_id"]
    old = stored.select("ope_id", F.struct(*compared).alias("old"))
    differing = F.filter(F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"old.{f}")), f) for f in compared]), lambda f: f.isNotNull())
    found = merged.join(old, "ope_id", "left")
    changed = F.when(F.col("old").isNull(), F.array().cast("array<string>")).otherwise(differing)
    action = F.when(F.col("old").isNull(), "inserted").when(F.size("changed_fields") > 0, "updated").otherwise("unchanged")
    return found.select("ope_id", "old", changed.alias("changed_fields")).select("ope_id", action.alias("action"), "changed_fields")


def merge_into_school_snapshot(spark: SparkSession, folder: str, since: str = "2025-01-01 00:00:00") -> DataFrame:
    """Stores the snapshot of the records ingested before ``since``, then merges all later ones into it."""
    lake = loan_records(spark, folder)
    root = table_dir(spark, f"merged-schools-{md5(folder.encode()).hexdigest()}")
    early = lake.where(_ingested_before(since)).select(*FIELDS, F.col("ingestion_timestamp").cast("timestamp_ntz"))
    write_new_version(merge_snapshot(None, early), root)
    return merge_and_compare(lake.where(~_ingested_before(since)), root)


def refresh_and_compare(lake: DataFrame, root: str) -> DataFrame:
    """Replaces the metrics table at ``root`` by the totals of ``lake`` and tells for each state what changed."""
    spark = lake.sparkSession
    stored = read_latest_version(spark, root)
    current = spark.read.parquet(write_new_version(state_metrics(lake), root))
    before = (stored if stored is not None else current.limit(0)).select("state_code", F.struct(*TOTALS).alias("old"))
    same = F.lit(True)
    for t in TOTALS:
        same = same & F.col(t).eqNullSafe(F.col(f"old.{t}"))
    status = F.when(F.col("old").isNull(), "new").when(same, "unchanged").otherwise("changed")
    total, previous = row_total(TOTALS), row_total([f"old.{t}" for t in TOTALS])
    return current.join(before, "state_code", "left").select(
        "state_code", *TOTALS, total.alias("total"), previous.alias("previous_total"), (total - previous).alias("change"),
        status.alias("status"))


def refresh_state_metrics(spark: SparkSession, folder: str, since: str = "2025-01-01 00:00:00") -> DataFrame:
    """Refreshes the metrics table from the records ingested before ``since``, then from all, and reports the difference."""
    lake = loan_records(spark, folder)
    root = table_dir(spark, f"state-metrics-{md5(folder.encode()).hexdigest()}")
    write_new_version(state_metrics(lake.where(_ingested_before(since))), root)
    return refresh_and_compare(lake, root)


def preview_rows(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """The first states of the ranked metrics, with their position."""
    first = state_loan_totals(spark, folder).where(F.col("rank") <= rows)
    return first.select(F.col("rank").alias("position"), "state_code", *TOTALS)


def identity_periods(lake: DataFrame) -> DataFrame:
    """Each school's identities, with the runs that they held for.

    Of a school's rows in a run the one ingested last counts.  A missing part takes the
    value that the school had before, or else the first one that it has later, so a gap is
    no change.  Consecutive runs with one identity make one row; ``valid_to`` is when
    the next identity starts.  A school's history has one row per run, however many
    records it has, since the rows of a run are reduced before they are dealt out by school.
    """
    parts = {"school_name": F.col("school_name"), "state_code": F.col("state_code"),
             "zip5": F.substring("zip_code", 1, 5), "school_type": F.col("school_type")}
    rows = lake.select(school_key("ope_id").alias("ope_id"), "processed_timestamp", "ingestion_timestamp",
                       *[F.nullif(normalize_name(c), F.lit("")).alias(name) for name, c in parts.items()]) \
        .where(F.col("ope_id").isNotNull() & F.col("processed_timestamp").isNotNull())
    last = rows.groupBy("ope_id", "processed_timestamp").agg(F.max(F.struct("ingestion_timestamp", *IDENTITY)).alias("row"))
    order = Window.partitionBy("ope_id").orderBy("processed_timestamp")
    before, after = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    filled = last.select("ope_id", F.col("processed_timestamp").alias("run"), F.struct(*[
        F.coalesce(F.last(f"row.{p}", ignorenulls=True).over(before), F.first(f"row.{p}", ignorenulls=True).over(after)).alias(p)
        for p in IDENTITY]).alias("identity"))
    by_run = Window.partitionBy("ope_id").orderBy("run")
    numbered = filled.withColumn("number", F.row_number().over(by_run)) \
        .withColumn("previous", F.lag("identity").over(by_run)).withColumn("all", F.count(F.lit(1)).over(Window.partitionBy("ope_id")))
    starts = numbered.where((F.col("number") == 1) | ~F.col("identity").eqNullSafe(F.col("previous")))
    until = F.coalesce(F.lead("number").over(by_run), F.col("all") + 1)
    return starts.select("ope_id", "identity.*", F.col("run").alias("valid_from"), F.lead("run").over(by_run).alias("valid_to"),
                         (until - F.col("number")).cast("bigint").alias("runs"))


def school_identity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Past names, states, zip codes and types of every school, with the time each held."""
    return identity_periods(loan_records(spark, folder))
