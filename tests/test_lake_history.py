"""Lake history and new lake versions: against DuckDB statements, and what a second run does."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loanflow.plans import sql_text
from loanflow.plans.lake import history, records, versions
from loanflow.schema import RECORD_FIELDS
from loanflow.sources.tables import loan_records

from .compare import assert_same
from .conftest import table_folders

JOBS = {
    "school_identity_history": history.school_identity_history,
    "merge_into_school_snapshot": history.merge_into_school_snapshot,
    "refresh_state_metrics": history.refresh_state_metrics,
    "preview_rows": history.preview_rows,
    "compact_lake_by_month": versions.compact_lake_by_month,
    "repair_missing_states": versions.repair_missing_states,
    "export_legacy_names": versions.export_legacy_names,
}


@pytest.mark.parametrize("folder", table_folders())
@pytest.mark.parametrize("name", list(JOBS))
def test_matches_duckdb(spark, folder, name):
    assert_same(JOBS[name](spark, folder), folder, sql_text("loanflow.plans.lake", name))


def test_gaps_are_no_change_and_repeats_count_once(spark):
    def at(day):
        return datetime(2024, 1, day)
    # Records made up for the test: a gap at the start, one in the middle, a late copy, and a change of name and back.
    rows = [("12", None, "al", at(1), at(1)), ("12", "A  b", "AL ", at(2), at(2)), ("00000012", None, None, at(3), at(3)),
            ("12", "C", "AL", at(4), at(4)), ("12", "C", "AL", at(4), at(4)), ("12", "B", "AL", at(4), at(3)), ("12", "a b", "AL", at(5), at(5)),
            ("13", None, None, at(1), at(1)), (None, "X", "AL", at(1), at(1)), ("14", "X", "AL", None, at(1))]
    lake = spark.createDataFrame(rows, "ope_id string, school_name string, state_code string, processed_timestamp timestamp_ntz, "
                                       "ingestion_timestamp timestamp_ntz") \
        .withColumns({"zip_code": F.lit("0210112"), "school_type": F.lit(" ")})
    got = [tuple(r) for r in history.identity_periods(lake).orderBy("ope_id", "valid_from").collect()]
    assert got == [("00000012", "A B", "AL", "02101", None, at(1), at(4), 3), ("00000012", "C", "AL", "02101", None, at(4), at(5), 1),
                   ("00000012", "A B", "AL", "02101", None, at(5), None, 1), ("00000013", None, None, "02101", None, at(1), None, 1)]


def test_merging_and_refreshing_again_change_nothing(spark, odd_dir, tmp_path):
    lake = loan_records(spark, odd_dir).withColumn("ingestion_timestamp", F.col("ingestion_timestamp").cast("timestamp_ntz"))
    first, second = lake.randomSplit([0.5, 0.5], seed=5)
    for part in (second, first):
        actions = {r.action for r in history.merge_and_compare(part, f"{tmp_path}/schools").select("action").distinct().collect()}
    assert "updated" in actions
    again = history.merge_and_compare(lake, f"{tmp_path}/schools")
    assert {r.action for r in again.collect()} == {"unchanged"}
    merged = records.read_latest_version(spark, f"{tmp_path}/schools").drop("sent_ope_id")
    whole = records.merge_snapshot(None, lake).drop("sent_ope_id").select(*merged.columns)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, whole.collect()))
    assert {r.status for r in history.refresh_and_compare(lake, f"{tmp_path}/metrics").collect()} == {"new"}
    assert {r.status for r in history.refresh_and_compare(lake, f"{tmp_path}/metrics").collect()} == {"unchanged"}


def test_compacted_months_hold_the_same_rows_in_files_of_the_given_size(spark, odd_dir, tmp_path):
    lake = loan_records(spark, odd_dir)
    compacted = versions.write_by_month(lake, f"{tmp_path}/v2", rows_per_file=300)
    assert lake.exceptAll(compacted.select(*lake.columns)).count() == 0 and compacted.count() == lake.count()
    months = compacted.groupBy("ingestion_month").count().collect()
    assert all(len(list((tmp_path / "v2" / f"ingestion_month={m}").glob("*.parquet"))) <= -(-n // 300) for m, n in months)
    assert any(n > 300 for _, n in months)
    assert versions.write_by_month(lake.limit(0), f"{tmp_path}/v3").count() == 0


def test_repaired_lake_needs_no_repair(spark, odd_dir):
    lake = loan_records(spark, odd_dir)
    repaired = versions.with_repaired_states(lake)
    assert repaired.where("repaired").count() > 0 and repaired.count() == lake.count()
    assert versions.with_repaired_states(repaired.drop("repaired")).where("repaired").count() == 0
    others = [c for c in RECORD_FIELDS if c != "state_code"]
    assert lake.select(*others).exceptAll(repaired.select(*others)).count() == 0
