"""The loan record: field names, types and the vocabulary that builds them.

A record describes one school's student-loan volumes in one workbook: five
identity fields, five measures for each of four loan programs, and two audit
fields stamped by the cleaning run.  The lake adds ``ingestion_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Loan programs carried by the record, in stored column order.
PROGRAMS = ("subsidized", "unsubsidized", "parent_plus", "grad_plus")

# The three programs of the flagship state totals (grad_plus is left out).
FLAGSHIP_PROGRAMS = ("subsidized", "unsubsidized", "parent_plus")

# Measures per program, in stored order, with their stored types.
METRICS = (
    ("recipients", T.IntegerType()),
    ("loans_originated_count", T.IntegerType()),
    ("loans_originated_amount", T.LongType()),
    ("disbursements_count", T.IntegerType()),
    ("disbursements_amount", T.LongType()),
)
METRIC_NAMES = tuple(name for name, _ in METRICS)

IDENTITY_FIELDS = ("ope_id", "school_name", "state_code", "zip_code", "school_type")

# Older exports name the identity fields this way; they mean the same fields.
LEGACY_KEYS = {
    "ope_id": "nan_ope_id",
    "school_name": "nan_school",
    "state_code": "nan_state",
    "zip_code": "nan_zip_code",
    "school_type": "nan_school_type",
}


def measure_columns(programs=PROGRAMS) -> list[str]:
    """``{program}_{metric}`` for every program and metric, in stored order."""
    return [f"{p}_{m}" for p in programs for m in METRIC_NAMES]


MEASURES = tuple(measure_columns())


def measure_type(name: str) -> T.DataType:
    for metric, dtype in METRICS:
        if name.endswith("_" + metric):
            return dtype
    raise KeyError(name)


def record_schema(programs=PROGRAMS) -> T.StructType:
    """The 27-field record (without ingestion time)."""
    fields = [T.StructField(name, T.StringType()) for name in IDENTITY_FIELDS]
    for p in programs:
        for metric, dtype in METRICS:
            fields.append(T.StructField(f"{p}_{metric}", dtype))
    fields.append(T.StructField("processed_timestamp", T.TimestampNTZType()))
    fields.append(T.StructField("source_files_count", T.IntegerType()))
    return T.StructType(fields)


RECORD_SCHEMA = record_schema()
RECORD_FIELDS = tuple(RECORD_SCHEMA.fieldNames())

# The lake: the record plus the time it was written.
LAKE_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("ingestion_timestamp", T.TimestampType())])

# The lake as a stored table: times without a time zone, as written by the
# cleaning run and read back from Parquet.
LAKE_TABLE_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("ingestion_timestamp", T.TimestampNTZType())])

# The topic as a table: one row per message, as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
