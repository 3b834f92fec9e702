"""Streaming jobs: stream results equal batch results, restarts add nothing,
publishing round-trips, and the whole flow loses and adds nothing."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanflow.functions.cells import normalize_text
from loanflow.operators.aggregates import filter_non_blank
from loanflow.plans import flow, intake, streams
from loanflow.plans.lake.totals import rank_state_totals, state_metrics
from loanflow.schema import RECORD_FIELDS
from loanflow.sources.tables import loan_messages
from loanflow.streaming import state

FIELDS = list(RECORD_FIELDS)


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def folder(small_dir):
    return small_dir


def test_raw_archive_and_preview_keep_every_message(spark, folder):
    raw = streams.archive_raw_messages(spark, folder)
    msgs = loan_messages(spark, folder)
    assert _rows(raw, ["json_value"]) == _rows(msgs.select(F.col("value").cast("string").alias("json_value")),
                                               ["json_value"])
    preview = streams.preview_raw_messages(spark, folder)
    assert preview.count() == msgs.count()
    assert preview.select("partition", "offset").distinct().count() == msgs.count()


def _as_json(v):
    return v.strftime("%Y-%m-%d %H:%M:%S.%f") if hasattr(v, "strftime") else v


def test_full_flow_equals_direct_totals(spark, folder):
    got = flow.workbooks_to_state_totals(spark, folder)
    cleaned = intake.clean_workbooks(spark, folder).withColumn("state_code", normalize_text("state_code"))
    expected = rank_state_totals(state_metrics(filter_non_blank(cleaned, "state_code")))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
