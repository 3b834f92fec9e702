"""Reading the project's Parquet tables from a folder.

Every table is one Parquet file or folder named ``{name}.parquet``.  Reads
are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def loan_records(spark: SparkSession, folder: str) -> DataFrame:
    """The typed lake: one row per ingested record."""
    return read_table(spark, folder, "loan_records")


def loan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as a table: one row per message."""
    return read_table(spark, folder, "loan_messages")


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder listing: one row per file."""
    return read_table(spark, folder, "workbook_files")


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded first sheets: one row per sheet row, or one error row per failed file."""
    return read_table(spark, folder, "sheet_rows")


def label_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Header label to column code (identity, program and metric labels)."""
    return read_table(spark, folder, "label_vocabulary")
