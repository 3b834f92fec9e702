"""Workbook intake run by run: each file enters the clean table once.

A run writes its records first, as a folder of their own, and then its ledger: the
files that it took, each with its outcome and the folder of the records.  The
complete ledger is what commits the run.  If a run dies between the two writes, no
ledger names its records, so they are never read, and the next run takes the same
files again.  Runs on one table must follow one another.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import workbooks as wb
from ..schema import RECORD_FIELDS
from ..session import work_dir
from ..sinks.files import complete_versions, write_new_version
from ..sources.tables import label_vocabulary, sheet_rows, workbook_files
from .intake import cleaned_records

LEDGER_SCHEMA = "path string, status string, error string, run string, records string"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every file taken so far: its status, the run that took it, and the folder of that run's records."""
    runs = complete_versions(spark, f"{root}/ledger")
    return spark.read.schema(LEDGER_SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], LEDGER_SCHEMA)


def read_clean_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The records of all committed runs, with the ``run``; None before the first."""
    # One row for each run.
    runs = read_ledger(spark, root).select("run", "records").distinct().orderBy("run", "records").collect()
    tables = [spark.read.parquet(r.records).select(*RECORD_FIELDS, F.lit(r.run).alias("run")) for r in runs]
    return wb.union_by_name(tables) if tables else None


def take_in(files: DataFrame, grid: DataFrame, vocabulary: DataFrame, root: str, run: str,
            at: datetime | None = None) -> None:
    """Adds the records of those ``files`` that no run before took to the clean table at ``root``.

    A file that can't be read is noted in the ledger with its error, and not tried again.
    """
    spark = files.sparkSession
    new = wb.select_files(files).join(read_ledger(spark, root).select("path"), "path", "left_anti")
    if new.isEmpty():
        return
    rows = grid.join(new.select(F.col("path").alias("file")), "file", "left_semi")
    records = write_new_version(cleaned_records(spark, new, rows, vocabulary, at), f"{root}/records")
    outcome = wb.file_status(new, rows).select("path", "status", "error", F.lit(run).alias("run"),
                                               F.lit(records).alias("records"))
    write_new_version(outcome, f"{root}/ledger")


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per run: files taken, unreadable ones among them, and the rows that it added and left."""
    ledger = read_ledger(spark, root).groupBy("run").agg(
        F.count(F.lit(1)).alias("new_files"),
        F.count(F.when(F.col("status") != "ok", 1)).alias("unreadable_files"))
    table = read_clean_table(spark, root)
    if table is None:
        return ledger.select("run", "new_files", "unreadable_files", F.lit(0).cast("bigint").alias("records_added"),
                             F.lit(0).cast("bigint").alias("records_total"))
    added = table.groupBy("run").agg(F.count(F.lit(1)).alias("records_added"))
    runs = ledger.join(added, "run", "left").withColumn("records_added", F.coalesce("records_added", F.lit(0)))
    # One row for each run, so the running total may be ordered in one task.
    total = F.expr("sum(records_added) OVER (ORDER BY run ROWS UNBOUNDED PRECEDING)")
    return runs.select("run", "new_files", "unreadable_files", "records_added", total.alias("records_total"))


def incremental_workbook_intake(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Takes in the landed workbooks month by month, each month's files in a run of their own.

    With the ``root`` of a table that earlier calls filled, only files that they did not take are added.
    """
    root = root or work_dir(spark, "landings")
    files, grid, vocabulary = (read(spark, folder) for read in (workbook_files, sheet_rows, label_vocabulary))
    month = F.date_format("modified_at", "yyyy-MM")
    months = wb.select_files(files).select(month.alias("month")).distinct().orderBy("month").collect()
    for (label,) in months:
        take_in(files.where(month == label), grid, vocabulary, root, label)
    return run_report(spark, root).withColumnRenamed("run", "run_month")
