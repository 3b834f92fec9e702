"""Streaming jobs over the topic, each run until it has caught up.

The topic table is streamed as files from the start; every job writes under
a fresh folder in the shared checkpoint root and returns what its sink holds
afterwards, read back as a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import RECORD_FIELDS
from ..session import work_dir
from ..sources.tables import table_path
from ..sources.topic import BATCH_BYTES, topic_stream
from ..streaming import batches, state
from ..streaming.lake import LakeLayout, job_stream_to_lake, run_until_caught_up, start_raw_archive


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    """The topic table as a stream, in micro-batches of bounded size; payloads stay in the tasks that read them."""
    return topic_stream(spark, table_path(folder, "loan_messages"), max_bytes_per_trigger=BATCH_BYTES)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """A lake version as a batch (the file sink's log decides which files count)."""
    return spark.read.parquet(path).select(*RECORD_FIELDS, "ingestion_timestamp")


def stream_messages_to_lake(spark: SparkSession, folder: str, version: str = "v1") -> DataFrame:
    """Streams the topic from its earliest offset into lake version ``version``."""
    layout = LakeLayout(work_dir(spark, "stream"), version)
    return read_lake(spark, job_stream_to_lake(_topic(spark, folder), layout))


def replay_topic_to_new_version(spark: SparkSession, folder: str) -> DataFrame:
    """Writes v1, then replays the whole topic into v2 with its own table and
    checkpoint; v1's files and rows are left as they were."""
    root = work_dir(spark, "stream")
    v1 = LakeLayout(root, "v1")
    job_stream_to_lake(_topic(spark, folder), v1)
    before = read_lake(spark, v1.output("lake")).count()
    v2 = read_lake(spark, job_stream_to_lake(_topic(spark, folder), LakeLayout(root, "v2")))
    if read_lake(spark, v1.output("lake")).count() != before:
        raise RuntimeError("replaying into a new version changed the old one")
    return v2


def archive_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every payload unparsed as text, streaming with a checkpoint."""
    layout = LakeLayout(work_dir(spark, "stream"))
    run_until_caught_up(start_raw_archive(_topic(spark, folder), layout))
    return spark.read.parquet(layout.output("raw"))


def preview_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Shows each micro-batch's payload text; returns every previewed row."""
    root = work_dir(spark, "preview")
    run_until_caught_up(batches.start_preview(_topic(spark, folder), f"{root}/log", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/log").select("partition", "offset", "json_value")


def _serving(spark: SparkSession, folder: str):
    root = work_dir(spark, "serving")
    table = f"serving_{root.rsplit('-', 1)[-1]}"
    run_until_caught_up(batches.start_serving_stream(
        _topic(spark, folder), table, f"{root}/table", f"{root}/log", f"{root}/checkpoint"))
    return table, f"{root}/log"


def stream_messages_to_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Streams parsed records into the SQL serving table, one append per micro-batch."""
    table, _ = _serving(spark, folder)
    return spark.table(table)


def count_micro_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The serving stream's batch log: id and row count of every non-empty batch."""
    _, log = _serving(spark, folder)
    return batches.read_log(spark, log).select(F.col("batch_id").cast("bigint"), "rows")


def stream_running_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """State totals kept current by a stateful stream instead of a daily recompute."""
    root = work_dir(spark, "running")
    run_until_caught_up(state.start_running_state_totals(_topic(spark, folder), f"{root}/totals",
                                                         f"{root}/checkpoint"))
    return state.read_running_totals(spark, f"{root}/totals")


def stream_hourly_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and records per hour of producer time, late messages included."""
    root = work_dir(spark, "hourly")
    run_until_caught_up(state.start_hourly_counts(_topic(spark, folder), f"{root}/counts", f"{root}/checkpoint"))
    return state.read_latest_batch(spark, f"{root}/counts")


def stream_dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record once, at its earliest copy, remembered across restarts."""
    root = work_dir(spark, "dedupe")
    run_until_caught_up(state.start_record_dedupe(_topic(spark, folder), f"{root}/updates", f"{root}/checkpoint"))
    return state.read_deduped(spark, f"{root}/updates")


def stream_school_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The school snapshot after upserting every micro-batch of the topic."""
    root = work_dir(spark, "snapshot")
    run_until_caught_up(state.start_snapshot_upsert(_topic(spark, folder), f"{root}/table", f"{root}/checkpoint"))
    return state.read_snapshot(spark, f"{root}/table")
