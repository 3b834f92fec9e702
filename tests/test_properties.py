"""Property tests: the cell rules in Spark agree with plain-Python statements on
generated text (digits, signs, money symbols, letters and whitespace of many kinds)."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanflow.functions.cells import normalize_text, pad_id, parse_number

from . import intake_rules

WHITESPACE = " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　"
CELL = st.text(alphabet=st.sampled_from("0123456789.-,$()<>eE abcXYZé" + WHITESPACE), max_size=14)


def _spark_values(spark, values, column):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", column).orderBy("i").collect()]


@settings(max_examples=6, deadline=None)
@given(st.lists(CELL, min_size=1, max_size=200))
def test_money_rule(spark, values):
    got = _spark_values(spark, values, parse_number(F.col("v")).alias("x"))
    expected = [intake_rules.number(v).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) for v in values]
    assert got == expected


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(CELL, st.integers(-10**9, 10**12).map(str),
                          st.integers(0, 10**9).map(lambda n: f"{n}.0")), min_size=1, max_size=200))
def test_id_padding(spark, values):
    got = _spark_values(spark, values, pad_id(F.col("v")).alias("x"))
    assert got == [intake_rules.pad_id(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), CELL), min_size=1, max_size=200))
def test_text_normalization(spark, values):
    got = _spark_values(spark, values, normalize_text(F.col("v")).alias("x"))
    assert got == [intake_rules.norm(v) for v in values]


NUMBER = st.one_of(st.none(), st.integers(-10**6, 10**9), st.integers(-10**6, 10**6).map(float),
                   st.integers(0, 10**6).map(lambda n: n + 0.5), st.just(float("nan")),
                   st.integers(0, 99999).map(str))
TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from("ab CDé\t"), max_size=6))
STAMP = st.one_of(st.none(), st.sampled_from(["2024-01-01 00:00:00.123456", "2025-08-08 16:33:29.780093.154852",
                                             "2024-02-03T04:05:06", "not a time"]))
RECORD = st.fixed_dictionaries({}, optional={
    "ope_id": NUMBER, "nan_ope_id": NUMBER, "school_name": TEXT, "nan_state": TEXT, "state_code": TEXT,
    "zip_code": NUMBER, "nan_zip_code": NUMBER, "subsidized_recipients": NUMBER,
    "grad_plus_loans_originated_amount": NUMBER, "processed_timestamp": STAMP, "source_files_count": NUMBER,
    "direct_subsidized_recipients": NUMBER})


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(RECORD, max_size=4), min_size=1, max_size=30))
def test_payload_parse_matches_plain_rules(spark, messages):
    """Messages made up by the generator: arrays of records with mixed value shapes."""
    import json

    from loanflow.operators.messages import classify_messages, explode_records
    from loanflow.schema import MESSAGE_SCHEMA, RECORD_FIELDS

    from . import payload_rules
    payloads = [json.dumps(m).encode() for m in messages]
    rows = [("t", 0, i, None, 0, None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = sorted(tuple(r) for r in explode_records(classify_messages(df)).collect())
    expected = []
    for i, p in enumerate(payloads):
        _, recs = payload_rules.status(p)
        for j, rec in enumerate(recs):
            typed = payload_rules.typed(rec)
            expected.append((0, i, j, *[typed[f] for f in RECORD_FIELDS]))
    assert got == sorted(expected)


def test_ids_that_are_no_plain_digits(spark):
    cases = {"0\x85": "00000000", "1e-7": "1e-7", "1.5e1": "00000015", "12.50": "12.50", "1200e-2": "00000012", "0e-9": "00000000",
             "-12.0": "-0000012", ".": ".", "12\n": "00000012", "123456789.0": "123456789", "": "", "+5": "00000005"}
    assert _spark_values(spark, list(cases), pad_id(F.col("v")).alias("x")) == list(cases.values())
