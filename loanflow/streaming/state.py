"""Stateful streams: running state totals, hourly counts, record de-duplication
and the school snapshot upsert.

State lives in Spark's state store under the query's checkpoint, so it
survives restarts.  Aggregations are partial on the map side before the
state store, so a hot key (a state with a third of all rows, one record
republished many times) reaches the store as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.aggregates import filter_non_blank, row_total
from ..operators.messages import classify_messages, explode_records
from ..plans.lake.records import latest_per_school
from ..schema import FLAGSHIP_PROGRAMS, RECORD_FIELDS


def _snapshot_writer(path: str):
    """``foreachBatch`` that stores each complete-mode result as the batch's own
    version (``batch_id={id}``); a replayed batch rewrites only its own version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The version written by the last micro-batch."""
    versions = spark.read.parquet(path)
    latest = versions.agg(F.max("batch_id")).collect()[0][0]
    return versions.where(F.col("batch_id") == latest).drop("batch_id")


def start_running_state_totals(messages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keeps the flagship state totals current as messages arrive.

    The state store holds one row per state value; each micro-batch writes
    the complete, bounded table of totals.
    """
    records = explode_records(classify_messages(messages), keep=())
    sums = filter_non_blank(records, "state_code").groupBy("state_code").agg(*[
        F.sum(f"{p}_loans_originated_amount").cast("bigint").alias(f"total_{p}") for p in FLAGSHIP_PROGRAMS])
    return sums.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_running_totals(spark: SparkSession, out: str) -> DataFrame:
    totals = read_latest_batch(spark, out)
    return totals.withColumn("total", row_total([f"total_{p}" for p in FLAGSHIP_PROGRAMS]))


def start_hourly_counts(messages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Messages and records per one-hour window of producer time.

    No watermark: a late message still lands in its own hour.  The state
    holds one row per hour that has messages, which grows with the time span
    covered (24 rows a day), not with the number of messages.
    """
    c = classify_messages(messages)
    counts = c.groupBy(F.window(F.col("timestamp"), "1 hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"))
    out_rows = counts.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                             F.col("window.end").cast("timestamp_ntz").alias("window_end"), "messages", "records")
    return out_rows.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _update_log_writer(path: str):
    """``foreachBatch`` that keeps each batch's updated keys under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def record_digest() -> Column:
    """32 bytes that are equal only for records equal in all fields, NULL equal to NULL."""
    texts = [F.col(c).cast("string") for c in RECORD_FIELDS]
    # Each text follows its length, so no two records give the same text.
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _earliest() -> list[Column]:
    """The smallest location of equal records, and the record itself."""
    return [F.min("_at").alias("_at"), F.first("_record").alias("_record")]


def start_record_dedupe(messages: DataFrame, updates: str, checkpoint: str) -> StreamingQuery:
    """Streams each distinct record once: the copy at the smallest (partition, offset, position).

    The state store is keyed by a digest of the record and keeps the smallest
    location seen; update mode emits a record only when it is new or a batch
    brings another copy.
    """
    records = explode_records(classify_messages(messages), keep=("partition", "offset")).select(
        record_digest().alias("_digest"), F.struct("partition", "offset", "position").alias("_at"),
        F.struct(*RECORD_FIELDS).alias("_record"))
    return records.groupBy("_digest").agg(*_earliest()) \
        .writeStream.outputMode("update").foreachBatch(_update_log_writer(updates)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_deduped(spark: SparkSession, updates: str) -> DataFrame:
    """The de-duplicated records: per record, its earliest copy across all updates."""
    best = spark.read.parquet(updates).groupBy("_digest").agg(*_earliest())
    return best.select("_at.*", "_record.*")


def snapshot_merger(root: str):
    """``foreachBatch`` that merges a batch into the keyed school snapshot.

    Version ``v={id}`` is the merge of version ``v={id-1}`` with the batch's
    winners, so replaying a batch rebuilds the same version from the same
    inputs and changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = winners(batch)
        # Without the version before, the stream must stop: a snapshot of this batch alone would lose schools.
        current = spark.read.parquet(f"{root}/v={batch_id - 1}") if batch_id > 0 else None
        merged = updates if current is None else latest_per_school(
            current.unionByName(updates), _snapshot_order())
        merged.write.mode("overwrite").parquet(f"{root}/v={batch_id}")

    return write


def _snapshot_order():
    return [F.col("processed_timestamp"), F.col("partition"), F.col("offset"), F.col("position")]


def winners(records: DataFrame) -> DataFrame:
    """Per school: the record with the latest processing time (NULL loses), then
    the largest (partition, offset, position)."""
    keep = ["partition", "offset", "position", *RECORD_FIELDS]
    return latest_per_school(records.select(*keep), _snapshot_order())


def start_snapshot_upsert(messages: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Upserts each micro-batch into the current-state table keyed by school."""
    records = explode_records(classify_messages(messages), keep=("partition", "offset"))
    return records.writeStream.foreachBatch(snapshot_merger(root)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot version (the one written by the last micro-batch)."""
    versions = spark.read.parquet(root)
    latest = versions.agg(F.max("v")).collect()[0][0]
    return versions.where(F.col("v") == latest).select(*RECORD_FIELDS)
