"""Message payload rules: fixtures, and the topic jobs against a plain-Python statement."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanflow.functions.payloads import sent_timestamp
from loanflow.operators.messages import classify_messages, explode_records
from loanflow.schema import MESSAGE_SCHEMA, RECORD_FIELDS

from . import payload_rules


def _messages(spark, payloads):
    rows = [("loan_volumes", 0, i, None, 0, None, None if p is None else p.encode()) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA.simpleString().replace("timestamp:timestamp_ntz", "timestamp:timestamp_ntz"))
    return df.withColumn("timestamp", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))


def test_processing_times_are_read_whole(spark):
    """Times made up for the test: a second fraction, offsets, and texts that are no time."""
    cases = {"2024-01-01 00:00:00": "2024-01-01 00:00:00", "2025-08-08 16:33:29.780093.154852": "2025-08-08 16:33:29.780093",
             "2024-01-01T00:00:00+02:00": "2023-12-31 22:00:00", "2024-01-01 00:00:00.5-0130": "2024-01-01 01:30:00.5",
             "2024-01-01 00:00:00Z": "2024-01-01 00:00:00", "2024-01-01 00:00:00 oops": None, "2024-01-01 00:00:001": None,
             "2024-02-31 00:00:00": None, "2024-01-01 00:00:00\n": None, None: None}
    rows = spark.createDataFrame(list(cases.items()), "sent string, due string")
    wrong = rows.where(~sent_timestamp(F.col("sent")).eqNullSafe(F.col("due").cast("timestamp_ntz")))
    assert wrong.collect() == []


# Payloads made up for the test, one per rule.
FIXTURE_PAYLOADS = [
    '[{"state_code":"AL"},{"state_code":"MA"}]',
    '{"state_code":"AL"}',
    '[{"nan_ope_id":100200,"nan_state":"AL"}]',
    '[{"subsidized_recipients":12.0,"nan_state":NaN}]',
    '[{"nan_zip_code":357621234.0}]',
    '[{"state_code":"AL","direct_subsidized_recipients":3}]',
    '[{"processed_timestamp":"2024-01-01 00:00:00.123456"}]',
    '[]',
    'oops',
    '[{"state_code":"AL"},5]',
    None,
    '[{"subsidized_recipients":12.5,"ope_id":"ABC"}]',
    '[{"ope_id":"1000691","zip_code":"02115"}]',
    '[1,2]',
    '[{"a":1',
]


def test_fixture_payloads(spark):
    c = classify_messages(_messages(spark, FIXTURE_PAYLOADS))
    statuses = [r.status for r in c.orderBy("offset").collect()]
    assert statuses == [None] * 8 + ["not_json", "bad_shape", "null_value", None, None, "bad_shape", "not_json"]
    recs = {(r.offset, r.position): r for r in explode_records(c).collect()}
    assert len(recs) == 10
    assert recs[(0, 1)].state_code == "MA" and recs[(1, 0)].state_code == "AL"
    assert recs[(2, 0)].ope_id == "00100200" and recs[(2, 0)].state_code == "AL"
    assert recs[(3, 0)].subsidized_recipients == 12 and recs[(3, 0)].state_code is None
    assert recs[(4, 0)].zip_code == "357621234"
    assert recs[(6, 0)].processed_timestamp.microsecond == 123456
    assert recs[(11, 0)].subsidized_recipients is None and recs[(11, 0)].ope_id == "ABC"
    assert recs[(12, 0)].ope_id == "01000691" and recs[(12, 0)].zip_code == "02115"


def test_only_complete_json_is_valid(spark):
    # Payloads made up for the test: trailing text, two values, single quotes, then names and numbers kept as sent.
    bad = ['[{"ope_id":"1"}] trailing', '{"ope_id":"1"}{"ope_id":"2"}', "{'ope_id':'1'}"]
    c = classify_messages(_messages(spark, [*bad, '[{"school_name":"NaN","subsidized_recipients":12.0000001}]']))
    assert [r.status for r in c.orderBy("offset").collect()] == ["not_json"] * 3 + [None]
    record = explode_records(c).collect()[0]
    assert record.school_name == "NaN" and record.subsidized_recipients is None


def _expected(folder):
    t = pq.read_table(f"{folder}/loan_messages.parquet").to_pylist()
    records, rejects = [], []
    for m in t:
        reason, recs = payload_rules.status(m["value"])
        if reason:
            rejects.append((m["partition"], m["offset"], reason))
        for i, r in enumerate(recs):
            typed = payload_rules.typed(r)
            records.append((m["partition"], m["offset"], i, *[typed[f] for f in RECORD_FIELDS]))
    return t, records, rejects


def test_repeated_keys_small_fractions_and_infinite_numbers(spark):
    # Payloads made up for the test.
    payloads = ['[{"x":1,"x":2,"state_code":"AL","state_code":"MA"}]', '[{"subsidized_recipients":1e-7,"source_files_count":1.2e1}]',
                '[{"subsidized_recipients":Infinity}]', '[{"school_name":"see, Infinity"}]', '[{"a":1}],[{"a":2}]', '{"a":1},{"a":2}',
                '[{"a":1},null]', 'null', '[{"a":1}]]']
    c = classify_messages(_messages(spark, payloads))
    assert [r.status for r in c.orderBy("offset").collect()] == [
        None, None, "not_json", None, "not_json", "not_json", "bad_shape", "bad_shape", "not_json"]
    rows = {r.offset: r for r in explode_records(c).collect()}
    assert rows[0].state_code == "MA" and rows[3].school_name == "see, Infinity"
    assert rows[1].subsidized_recipients is None and rows[1].source_files_count == 12
