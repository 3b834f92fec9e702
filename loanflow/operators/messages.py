"""Message operators: classify payloads and explode them into typed records.

All of it is narrow (per-row expressions and ``posexplode``), so it runs the
same on a batch of the topic and on a stream, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import decode_payload, integer_values, legacy_flags, parse_payload, payload_status, typed_record


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds ``text`` (UTF-8 payload), ``parsed`` (raw records of a valid message),
    ``status`` (NULL when valid) and ``records`` (record count of a valid message)."""
    text = decode_payload("value")
    with_text = messages.withColumn("text", text).withColumn("parsed", parse_payload(F.col("text")))
    status = payload_status(F.col("value"), F.col("text"), F.col("parsed"))
    return with_text.withColumn("status", status) \
        .withColumn("records", F.when(F.col("status").isNull(), F.size("parsed")))


def explode_records(classified: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                    with_legacy: bool = False) -> DataFrame:
    """One row per record of each valid message: ``keep`` columns, ``position``
    (0-based index in the payload) and the 27 typed fields."""
    # Only valid messages have parsed records.  A filter before the explode, or the one that Spark
    # adds to a plain explode, would parse each payload once more.
    exploded = classified.select(*keep, F.posexplode_outer("parsed").alias("position", "_raw")) \
        .where(F.col("position").isNotNull())
    raw = exploded.withColumn("_integers", integer_values(F.col("_raw")))
    extra = [legacy_flags(F.col("_raw")).alias("legacy")] if with_legacy else []
    return raw.select(*keep, F.col("position").cast("int").alias("position"),
                      *typed_record(F.col("_raw"), F.col("_integers")), *extra)


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed records of every valid message, with where each came from."""
    return explode_records(classify_messages(messages), keep)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """One row per invalid message with its reason and raw text."""
    classified = classify_messages(messages)
    return classified.where(F.col("status").isNotNull()).select(
        "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.col("status").alias("reason"), F.col("text").alias("raw"))
