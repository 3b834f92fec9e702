"""Record-level lake maintenance: copies, de-duplication, snapshots, version diffs,
the serving-table reload and exact percentiles."""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.cells import school_key
from ...operators.ordinals import with_running_weight
from ...schema import RECORD_FIELDS
from ...session import table_dir, work_dir
from ...sinks.files import read_latest_version, write_new_version
from ...sinks.tables import replace_table
from ...sources.tables import loan_records
from .quality import non_footer_amounts

FIELDS = list(RECORD_FIELDS)


def _ntz(c: str) -> Column:
    return F.col(c).cast("timestamp_ntz")


def duplicate_records(lake: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in all 27 record fields (NULL equals NULL)."""
    groups = lake.groupBy(*FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("ingestion_timestamp").alias("distinct_ingestions"),
        F.min("ingestion_timestamp").alias("first_ingestion"),
        F.max("ingestion_timestamp").alias("last_ingestion"))
    return groups.where(F.col("copies") >= 2).select(
        *FIELDS, "copies", "distinct_ingestions", _ntz("first_ingestion").alias("first_ingestion"),
        _ntz("last_ingestion").alias("last_ingestion"))


def duplicate_lake_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that reached the lake more than once."""
    return duplicate_records(loan_records(spark, folder))


def dedupe_records(lake: DataFrame) -> DataFrame:
    """One row per distinct record with the earliest ingestion time of its copies.

    A plain grouping on the 27 fields: copies meet by hash, and the partial
    aggregate keeps one row per record and task before the shuffle.
    """
    return lake.groupBy(*FIELDS).agg(F.min("ingestion_timestamp").alias("ingestion_timestamp"))


def dedupe_lake_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrites the lake keeping the first-ingested copy of each record, as a new version."""
    version = work_dir(spark, "lake") + "/deduplicated"
    dedupe_records(loan_records(spark, folder)).write.mode("errorifexists").parquet(version)
    deduped = spark.read.parquet(version)
    return deduped.withColumn("ingestion_timestamp", _ntz("ingestion_timestamp"))


def latest_per_school(rows: DataFrame, tie_break: list[Column]) -> DataFrame:
    """One row per school (padded ope_id): the row that is greatest by ``tie_break``.

    ``max`` over a struct compares field by field with NULL smallest and is
    computed partially on the map side, so a school with a third of all rows
    still leaves each task as one candidate row.
    """
    keyed = rows.withColumn("_school", school_key("ope_id")).where(F.col("_school").isNotNull())
    payload = [c for c in rows.columns]
    best = keyed.groupBy("_school").agg(
        F.max(F.struct(*[t.alias(f"_k{i}") for i, t in enumerate(tie_break)],
                       *[F.col(c).alias(c) for c in payload])).alias("_best"))
    return best.select(F.col("_school").alias("ope_id"), *[F.col(f"_best.{c}").alias(c) for c in payload if c != "ope_id"])


def merge_snapshot(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a snapshot keyed by school (insert new schools,
    replace a school's row when the update wins).

    Latest processing wins, then latest ingestion, then the greatest record as
    text.  The snapshot keeps the id as it was sent in ``sent_ope_id``, so that
    merging the same rows again, in another order or in batches, compares the
    same text and gives the same table.
    """
    rows = updates.withColumn("sent_ope_id", F.col("ope_id"))
    if current is not None:
        rows = current.unionByName(rows)
    text = [F.col("sent_ope_id" if c == "ope_id" else c).cast("string") for c in FIELDS]
    return latest_per_school(rows, [F.col("processed_timestamp"), F.col("ingestion_timestamp"), *text])


def job_school_snapshot(lake: DataFrame, root: str) -> DataFrame:
    """Merges the lake into the snapshot table at ``root`` and returns its new version."""
    spark = lake.sparkSession
    updates = lake.select(*FIELDS, _ntz("ingestion_timestamp").alias("ingestion_timestamp"))
    path = write_new_version(merge_snapshot(read_latest_version(spark, root), updates), root)
    return spark.read.parquet(path).drop("sent_ope_id")


def upsert_school_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current-state table: one row per school, its latest record winning.

    Each lake folder has a snapshot table of its own, which later runs merge into.
    """
    return job_school_snapshot(loan_records(spark, folder),
                               table_dir(spark, f"schools-{md5(folder.encode()).hexdigest()}"))


def version_diff(v1: DataFrame, v2: DataFrame) -> DataFrame:
    """Records (27 fields) whose number of copies differs between two lake versions.

    Both versions are tagged and grouped in one aggregation, so the diff
    costs one shuffle and needs no join.
    """
    tagged = v1.select(*FIELDS, F.lit(1).alias("_v1"), F.lit(0).alias("_v2")) \
        .unionByName(v2.select(*FIELDS, F.lit(0).alias("_v1"), F.lit(1).alias("_v2")))
    counts = tagged.groupBy(*FIELDS).agg(F.sum("_v1").cast("bigint").alias("v1_copies"),
                                          F.sum("_v2").cast("bigint").alias("v2_copies"))
    return counts.where(F.col("v1_copies") != F.col("v2_copies"))


def lake_version_diff(spark: SparkSession, folder: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Diff of the lake before ``cutoff`` (as version 1) against the whole lake (version 2)."""
    lake = loan_records(spark, folder)
    v1 = lake.where(F.col("ingestion_timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    return version_diff(v1, lake)


def reload_serving_table(spark: SparkSession, folder: str, table: str = "loan_records_serving") -> DataFrame:
    """Drops and reloads the SQL serving table from the lake; returns its rows read back."""
    lake = loan_records(spark, folder).select(*FIELDS)
    replace_table(lake, table, work_dir(spark, "serving") + "/" + table)
    return spark.table(table)


def nearest_rank_percentiles(values: DataFrame, group: str, value: str,
                             percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest value with at least
    ceil(p/100 x n) values at or below it, per group.

    Values are counted into a ``(group, value)`` histogram, and running counts
    come from range partitioning, not from one window per group, so a group
    holding most values is still spread over many tasks.  Ranks use integer
    arithmetic, so no rounding can move them.
    """
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_w"))
    ranked = with_running_weight(hist, [group], value, "_w")
    sizes = hist.groupBy(group).agg(F.sum("_w").alias("n"))
    joined = ranked.join(sizes, group)
    picks = []
    for p in percents:
        target = F.floor((F.col("n") * p + 99) / 100)
        hit = (F.col("before") < target) & (target <= F.col("through"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(f"p{p}"))
    return joined.groupBy(group, "n").agg(*picks)


def loan_amount_percentiles_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of per-record originated dollars by program."""
    amounts = non_footer_amounts(loan_records(spark, folder)).where(F.col("amount") > 0)
    out = nearest_rank_percentiles(amounts, "program", "amount")
    return out.select("program", F.col("n").cast("bigint"), *[F.col(f"p{p}").cast("bigint") for p in (50, 90, 99)])
