"""Records from messages that intake rejected, as far as their payload can be read.

A payload cut off in the middle, or an array with one element that is no record, would
otherwise cost up to 100 records.  Rejected messages are few, so only their payloads are
walked through element by element; the records found are typed by the rules of intake.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payloads import integer_values, parse_payload, typed_record
from ..operators.messages import classify_messages
from ..session import work_dir
from ..sinks.files import complete_versions, write_new_version
from ..sources.tables import loan_messages

_SPACE = re.compile(r"[ \t\n\r]*")


def _no_number(name: str) -> None:
    if name != "NaN":
        raise ValueError(f"{name} is no JSON")


_DECODER = json.JSONDecoder(parse_constant=_no_number)


def intact_objects(value: bytes) -> list[tuple[int, str]]:
    """``(position, text)`` of the objects in a JSON array, up to where it ends or can't be read on.

    The position counts all elements.  A value that doesn't start an array gives nothing.
    """
    try:
        text = value.decode()
    except UnicodeDecodeError as error:
        text = value[:error.start].decode()
    found: list[tuple[int, str]] = []
    at = _SPACE.match(text).end()
    if not text.startswith("[", at):
        return found
    position = 0
    try:
        while True:
            start = _SPACE.match(text, at + 1).end()
            element, end = _DECODER.raw_decode(text, start)
            if isinstance(element, dict):
                found.append((position, text[start:end]))
            at = _SPACE.match(text, end).end()
            if not text.startswith(",", at):
                return found
            position += 1
    except (ValueError, RecursionError):
        return found


def _elements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(partition, offset, position, text) for partition, offset, value in zip(*[c.to_pylist() for c in batch.columns])
                for position, text in intact_objects(value)]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int32(), pa.string()))],
            ["partition", "offset", "position", "text"])


def salvaged_records(messages: DataFrame) -> DataFrame:
    """One typed record, with its place, for each intact object in a rejected message's array."""
    rejected = classify_messages(messages).where(F.col("status").isin("not_json", "bad_shape"))
    elements = rejected.select("partition", "offset", "value").mapInArrow(
        _elements, "partition int, offset bigint, position int, text string")
    place = ["partition", "offset", "position"]
    raw = elements.select(*place, F.get(parse_payload(F.col("text")), F.lit(0)).alias("_raw")) \
        .withColumn("_integers", integer_values(F.col("_raw")))
    return raw.select(*place, *typed_record(F.col("_raw"), F.col("_integers")))


def add_salvaged(messages: DataFrame, root: str) -> DataFrame:
    """Adds to the lake part at ``root`` what earlier runs didn't recover, and returns all of it."""
    spark, found = messages.sparkSession, salvaged_records(messages)
    earlier = complete_versions(spark, root)
    if earlier:
        found = found.join(spark.read.parquet(*earlier).select("partition", "offset").distinct(), ["partition", "offset"], "left_anti")
    if not earlier or not found.isEmpty():
        write_new_version(found, root)
    return spark.read.parquet(*complete_versions(spark, root))


def salvage_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Recovers the intact records of rejected messages into the lake."""
    return add_salvaged(loan_messages(spark, folder), work_dir(spark, "lake") + "/salvaged")
