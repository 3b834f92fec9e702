"""Lake quality and maintenance jobs against DuckDB statements of the same results."""

import pytest
from pyspark.sql import functions as F

from loanflow.plans import sql_text
from loanflow.plans.lake import quality, records, sketches, totals
from loanflow.sinks.tables import replace_table
from loanflow.sources.tables import loan_records

from .compare import assert_same
from .conftest import table_folders

JOBS = {
    "column_quality_profile": quality.column_quality_profile,
    "invalid_record_quarantine": quality.invalid_record_quarantine,
    "state_code_variants": quality.state_code_variants,
    "school_name_variants": quality.school_name_variants,
    "ingestion_lag_by_day": quality.ingestion_lag_by_day,
    "loan_amount_histogram": quality.loan_amount_histogram,
    "loan_amount_percentiles_by_program": records.loan_amount_percentiles_by_program,
    "duplicate_lake_records": records.duplicate_lake_records,
    "dedupe_lake_records": records.dedupe_lake_records,
    "upsert_school_snapshot": records.upsert_school_snapshot,
    "lake_version_diff": records.lake_version_diff,
    "reload_serving_table": records.reload_serving_table,
    "heavy_hitter_states": sketches.heavy_hitter_states,
}


@pytest.mark.parametrize("folder", table_folders())
@pytest.mark.parametrize("name", list(JOBS))
def test_matches_duckdb(spark, folder, name):
    assert_same(JOBS[name](spark, folder), folder, sql_text("loanflow.plans.lake", name))


def test_snapshot_merge_is_idempotent_and_order_free(spark, odd_dir):
    lake = loan_records(spark, odd_dir).withColumn("ingestion_timestamp", F.col("ingestion_timestamp").cast("timestamp_ntz"))
    once = records.merge_snapshot(None, lake)
    twice = records.merge_snapshot(once, lake)
    first, second = lake.randomSplit([0.5, 0.5], seed=7)
    batched = records.merge_snapshot(records.merge_snapshot(None, second), first)
    rows = sorted(map(tuple, once.collect()), key=repr)
    assert rows == sorted(map(tuple, twice.collect()), key=repr)
    assert rows == sorted(map(tuple, batched.collect()), key=repr)


def test_dedupe_keeps_every_record_once(spark, odd_dir):
    lake = loan_records(spark, odd_dir)
    out = records.dedupe_records(lake)
    fields = list(records.FIELDS)
    assert out.count() == lake.select(*fields).distinct().count()
    assert out.groupBy(*fields).count().where("count > 1").count() == 0


def test_snapshot_compares_ids_as_sent_in_any_batch_order(spark, odd_dir, tmp_path):
    lake = loan_records(spark, odd_dir).where("ope_id IS NOT NULL").limit(1)
    padded = lake.withColumn("ope_id", F.lit("00100200")).withColumn("school_name", F.lit("A"))
    short = lake.withColumn("ope_id", F.lit("100200")).withColumn("school_name", F.lit("B"))
    expected = [("00100200", "B")]
    for name, batches in {"once": [padded.unionByName(short)], "ab": [padded, short], "ba": [short, padded],
                          "again": [short, padded, short]}.items():
        for batch in batches:
            out = records.job_school_snapshot(batch, f"{tmp_path}/{name}")
        assert [tuple(r) for r in out.select("ope_id", "school_name").collect()] == expected


def test_failed_reload_leaves_the_serving_table(spark, tmp_path):
    replace_table(spark.range(3), "kept_serving", str(tmp_path))
    with pytest.raises(Exception):
        replace_table(spark.range(3).select(F.raise_error(F.lit("lost")).alias("id")), "kept_serving", str(tmp_path))
    assert spark.table("kept_serving").count() == 3


def test_preview_shows_the_first_ranks(spark, odd_dir):
    assert [r["rank"] for r in totals.preview_state_metrics(spark, odd_dir, 3).collect()] == [1, 2, 3]
