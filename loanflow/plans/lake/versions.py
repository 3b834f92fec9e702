"""New versions of the whole lake: compacted by month, with repaired states, or under other column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.cells import school_key, state_key, strip_space, sum_or_zero, to_integer
from ...schema import LEGACY_KEYS, RECORD_FIELDS
from ...session import work_dir
from ...sources.tables import loan_records
from .totals import ORIGINATED

#: Rows of a file of the compacted lake: with 28 columns, a few hundred megabytes.
ROWS_PER_FILE = 4_000_000


def write_by_month(lake: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Writes ``lake`` with one folder per ingestion month, and returns it read back.

    A month is cut into as many pieces as it needs files, and each piece is written by one
    task, so a large month is spread over many tasks and a small one makes one file.  Rows are
    dealt out by their place in the input, so copies of a row don't gather in one piece.
    """
    month = F.date_format("ingestion_timestamp", "yyyy-MM")
    sizes = lake.groupBy(month.alias("month")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("files")).collect()
    files = {r.month or "": r.files for r in sizes}  # one entry for each month of the calendar
    if files:
        pieces = F.create_map(*[F.lit(x) for pair in files.items() for x in pair])[F.coalesce("ingestion_month", F.lit(""))]
        first = F.create_map(*[F.lit(x) for at, key in enumerate(files) for x in (key, sum(list(files.values())[:at]))])
        piece = first[F.coalesce("ingestion_month", F.lit(""))] + F.pmod(F.monotonically_increasing_id(), pieces)
        # The pieces are numbered without gaps, and dealt out by range, one to a task.
        lake = lake.withColumn("ingestion_month", month).withColumn("_piece", piece) \
            .repartitionByRange(sum(files.values()), "_piece").drop("_piece")
    else:
        lake = lake.withColumn("ingestion_month", month)
    lake.write.mode("errorifexists").partitionBy("ingestion_month").parquet(path)
    # With its type given, a month isn't taken for a date.
    return lake.sparkSession.read.schema(lake.schema).parquet(path)


def compact_lake_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrites the lake by ingestion month and reports each month of the new version."""
    compacted = write_by_month(loan_records(spark, folder), work_dir(spark, "lake") + "/by-month")
    return compacted.groupBy("ingestion_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ingestion_timestamp").cast("timestamp_ntz").alias("first_ingested"),
        F.max("ingestion_timestamp").cast("timestamp_ntz").alias("last_ingested"),
        F.sum(sum_or_zero(ORIGINATED)).alias("originated_amount"))


def with_repaired_states(lake: DataFrame) -> DataFrame:
    """All rows of ``lake`` with their state cleaned; a missing one is taken from the school's other rows.

    It is taken if all rows of the school that have a state agree on it; ``repaired`` tells where.
    Only the rows without a state are joined, with one row per school.
    """
    columns = [F.col(c) for c in lake.columns if c != "state_code"]
    school = school_key("ope_id")
    named = F.when(strip_space(school) != "", school)
    rows = lake.select(*columns, state_key("state_code").alias("state_code"))
    agreed = rows.where(F.col("state_code").isNotNull()).groupBy(named.alias("_school")).agg(
        F.min("state_code").alias("_state"), F.max("state_code").alias("_other")) \
        .where(F.col("_school").isNotNull() & (F.col("_state") == F.col("_other"))).drop("_other")
    missing = rows.where(F.col("state_code").isNull())
    repaired = missing.join(agreed, named == F.col("_school"), "left").select(
        *columns, F.col("_state").alias("state_code"), F.col("_state").isNotNull().alias("repaired"))
    kept = rows.where(F.col("state_code").isNotNull()).withColumn("repaired", F.lit(False))
    return kept.unionByName(repaired).select(*lake.columns, "repaired")


def repair_missing_states(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the lake with repaired states as a new version and reports its rows and dollars by state.

    The version keeps repaired rows in a folder of their own, so its files have the lake's columns alone.
    """
    path = work_dir(spark, "lake") + "/repaired"
    repaired = with_repaired_states(loan_records(spark, folder))
    repaired.write.mode("errorifexists").partitionBy("repaired").parquet(path)
    version = spark.read.schema(repaired.schema).parquet(path)

    def figures(rows: Column, kind: str) -> list[Column]:
        return [F.count(F.when(rows, 1)).alias(f"{kind}_rows"),
                F.sum(F.when(rows, sum_or_zero(ORIGINATED)).otherwise(0)).alias(f"{kind}_amount")]

    found = version.groupBy("state_code").agg(*figures(~F.col("repaired"), "reported"), *figures(F.col("repaired"), "repaired"))
    return found.select("state_code", "reported_rows", "repaired_rows", "reported_amount", "repaired_amount")


def with_legacy_names(lake: DataFrame) -> DataFrame:
    """The records under the serving table's first column names, with the school id as a number."""
    return lake.select(to_integer("ope_id", "bigint").alias(LEGACY_KEYS["ope_id"]), *[
        F.col(f).alias(LEGACY_KEYS.get(f, f)) for f in RECORD_FIELDS if f != "ope_id"])


def export_legacy_names(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the lake for consumers that know the first column names, and returns the table read back."""
    path = work_dir(spark, "export") + "/loan_records"
    with_legacy_names(loan_records(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
