"""Streams from the topic into the versioned lake, the quarantine and the raw archive.

Each stream is a stateless append through Spark's file sink, which commits
every micro-batch exactly once (its ``_spark_metadata`` log lists the files
of committed batches).  One version label picks both the output folder and
the checkpoint, so a new label replays the topic into a fresh table while
older versions stay as they are; restarting with the same label resumes
after the last committed offsets.

Folder layout under a root (all siblings, none inside another)::

    lake/{version}/            typed records + ingestion_timestamp
    quarantine/{version}/      rejected messages with their reason
    raw/{version}/             every payload as text (json_value)
    checkpoints/{stream}/{version}/
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.payloads import decode_payload
from ..operators.messages import classify_messages, explode_records


@dataclass(frozen=True)
class LakeLayout:
    """Where one version of each stream writes, under a shared root."""

    root: str
    version: str = "v1"

    def output(self, stream: str) -> str:
        return f"{self.root}/{stream}/{self.version}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}/{self.version}"


def lake_records(messages: DataFrame) -> DataFrame:
    """Typed records of every valid message, stamped with their micro-batch's time."""
    records = explode_records(classify_messages(messages), keep=())
    return records.drop("position").withColumn("ingestion_timestamp", F.current_timestamp())


def quarantine_rows(messages: DataFrame) -> DataFrame:
    """Rejected messages: partition, offset, producer time, reason and raw text."""
    c = classify_messages(messages).where(F.col("status").isNotNull())
    return c.select("partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
                    F.col("status").alias("reason"), F.col("text").alias("raw"))


def raw_payloads(messages: DataFrame) -> DataFrame:
    """Every payload unparsed, as UTF-8 text."""
    return messages.select(decode_payload("value").alias("json_value"))


def _trigger(writer, available_now: bool, interval: str | None):
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True) if available_now else writer


def start_append(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True, interval: str | None = None,
                 partition_by: list[str] | None = None) -> StreamingQuery:
    """Appends a stream to Parquet files at ``path`` with exactly-once commits.

    ``partition_by`` lays the files out by column values (for example a
    processing day), so that readers filtering on them skip whole folders.
    """
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start(path)


def start_lake(messages: DataFrame, layout: LakeLayout, **trigger) -> StreamingQuery:
    """Typed records into ``lake/{version}``."""
    return start_append(lake_records(messages), layout.output("lake"), layout.checkpoint("lake"), **trigger)


def start_quarantine(messages: DataFrame, layout: LakeLayout, **trigger) -> StreamingQuery:
    """Rejected messages into ``quarantine/{version}``; intake never stops for them."""
    return start_append(quarantine_rows(messages), layout.output("quarantine"), layout.checkpoint("quarantine"),
                        **trigger)


def start_raw_archive(messages: DataFrame, layout: LakeLayout, **trigger) -> StreamingQuery:
    """Every payload as text into ``raw/{version}``, beside (not above) the lake."""
    return start_append(raw_payloads(messages), layout.output("raw"), layout.checkpoint("raw"), **trigger)


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Waits for ``availableNow`` queries to finish; raises the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def job_stream_to_lake(messages: DataFrame, layout: LakeLayout) -> str:
    """Takes in everything the topic holds now into the lake and quarantine of
    ``layout``'s version, resuming from its checkpoints; returns the lake path."""
    run_until_caught_up(start_lake(messages, layout), start_quarantine(messages, layout))
    return layout.output("lake")
