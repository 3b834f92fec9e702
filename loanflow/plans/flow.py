"""Publishing and the end-to-end flow from workbooks to state totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import normalize_text
from ..schema import LAKE_TABLE_SCHEMA, RECORD_FIELDS
from ..session import work_dir
from ..sinks.topic import job_publish_records
from ..sources.tables import label_vocabulary, sheet_rows, table_path, workbook_files
from ..sources.topic import topic_stream
from ..streaming.lake import LakeLayout, job_stream_to_lake
from .intake import job_clean_workbooks
from .lake.totals import job_state_metrics

# Publishing order of the lake as a hand-off: arrival, school, run, then every
# other field so that the order is total.
PUBLISH_ORDER = ["ingestion_timestamp", "ope_id", "processed_timestamp",
                 *[f for f in RECORD_FIELDS if f not in ("ope_id", "processed_timestamp")]]


def publish_loan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the records as keyless JSON messages of at most 100 records, in a stable order.

    The lake table stands in for the cleaned hand-off and is read with an
    explicit schema (no type inference, so ids keep their zeros).
    """
    handoff = spark.read.schema(LAKE_TABLE_SCHEMA).parquet(table_path(folder, "loan_records"))
    topic = work_dir(spark, "topic") + "/loan_volumes"
    return job_publish_records(handoff, topic, [F.col(c) for c in PUBLISH_ORDER])


def job_full_flow(spark: SparkSession, files: DataFrame, grid: DataFrame, vocabulary: DataFrame,
                  root: str) -> DataFrame:
    """Workbooks cleaned (CSV + manifest), published in messages of 100, streamed
    into lake version v1 until no backlog is left, then the state totals."""
    cleaned = job_clean_workbooks(spark, files, grid, vocabulary, f"{root}/cleaned")
    job_publish_records(cleaned, f"{root}/topic", [F.col(c) for c in RECORD_FIELDS])
    lake_path = job_stream_to_lake(topic_stream(spark, f"{root}/topic"), LakeLayout(root, "v1"))
    lake = spark.read.parquet(lake_path).withColumn("state_code", normalize_text("state_code"))
    return job_state_metrics(lake, f"{root}/metrics/state_totals")


def workbooks_to_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flow over the landing folder's workbooks, ending in ranked state totals."""
    return job_full_flow(spark, workbook_files(spark, folder), sheet_rows(spark, folder),
                         label_vocabulary(spark, folder), work_dir(spark, "flow"))
