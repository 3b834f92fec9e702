"""Loan totals by state, program, school type and school.

Every job reads only the columns it needs from the lake (Parquet column
pruning) and aggregates with map-side partial sums, so the shuffle carries
one row per key and task.  Rankings run after aggregation on results whose
size is the number of states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions.cells import is_footer, normalize_text, school_key, state_key, sum_or_zero
from ...operators.aggregates import (filter_non_blank, preview_rows, programs_long, rank_rows, row_total, sum_by_state,
                                     top_k_per_group)
from ...schema import FLAGSHIP_PROGRAMS, METRIC_NAMES, PROGRAMS
from ...session import table_dir
from ...sinks.files import write_new_version
from ...sources.tables import loan_records

ORIGINATED = [f"{p}_loans_originated_amount" for p in PROGRAMS]
DISBURSED = [f"{p}_disbursements_amount" for p in PROGRAMS]


def state_metrics(lake: DataFrame, key: str = "state_code") -> DataFrame:
    """The stored metrics table: originated dollars of three programs per state.

    Rows with a NULL or '' state are dropped; other spellings count as they
    are.  Sums skip NULLs and a group of only NULLs gives NULL.
    """
    return sum_by_state(filter_non_blank(lake, key), key=key)


def rank_state_totals(metrics: DataFrame, key: str = "state_code") -> DataFrame:
    """Adds the three-program total (NULL if any term is) and its rank."""
    totals = metrics.withColumn("total", row_total([f"total_{p}" for p in FLAGSHIP_PROGRAMS]))
    return rank_rows(totals, [F.col("total").desc_nulls_last(), F.col(key).asc()]) \
        .select(key, *[f"total_{p}" for p in FLAGSHIP_PROGRAMS], "total", F.col("rank").cast("int"))


def job_state_metrics(lake: DataFrame, metrics_root: str) -> DataFrame:
    """The daily metrics job: recompute the state totals in full, store them as
    the metrics table's new current version, and return the ranked totals read
    back from it."""
    spark = lake.sparkSession
    path = write_new_version(state_metrics(lake), metrics_root)
    return rank_state_totals(spark.read.parquet(path))


def state_loan_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Originated dollars by state for three programs and their total, ranked."""
    return job_state_metrics(loan_records(spark, folder), table_dir(spark, "state_totals"))


def preview_state_metrics(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """A look at the metrics table after a run: the states with the largest totals."""
    return preview_rows(state_loan_totals(spark, folder), rows, ["rank"])


def state_totals_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The state totals split by the cleaning run (processed_timestamp) that made the records."""
    lake = filter_non_blank(loan_records(spark, folder), "state_code").where(F.col("processed_timestamp").isNotNull())
    sums = lake.groupBy("processed_timestamp", "state_code").agg(*[
        F.sum(f"{p}_loans_originated_amount").cast("bigint").alias(f"total_{p}") for p in FLAGSHIP_PROGRAMS])
    return sums.withColumn("total", row_total([f"total_{p}" for p in FLAGSHIP_PROGRAMS]))


def _by_state(lake: DataFrame) -> DataFrame:
    """Rows with a usable state, keyed by the trimmed, upper-cased state."""
    return lake.withColumn("state_code", state_key("state_code")).where(F.col("state_code").isNotNull())


def program_totals_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """All five measures summed per state and program (four programs)."""
    lake = _by_state(loan_records(spark, folder))
    wide = lake.groupBy("state_code").agg(*[
        F.sum(f"{p}_{m}").cast("bigint").alias(f"{p}_{m}") for p in PROGRAMS for m in METRIC_NAMES])
    return programs_long(wide, ["state_code"])


def national_program_totals(spark: SparkSession, folder: str) -> DataFrame:
    """National totals per program, with the number of schools that originated loans in it."""
    lake = loan_records(spark, folder).where(~is_footer("school_name"))
    long = programs_long(lake, [school_key("ope_id").alias("school")])
    lender = F.when(F.col("loans_originated_amount") > 0, F.col("school"))
    return long.groupBy("program").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in METRIC_NAMES],
        F.countDistinct(lender).alias("schools"))


def school_type_totals_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Originated dollars, records and schools per state and school type."""
    lake = _by_state(loan_records(spark, folder))
    stype = normalize_text("school_type")
    lake = lake.withColumn("school_type", F.when(stype.isNull() | (stype == ""), "UNKNOWN").otherwise(stype))
    return lake.groupBy("state_code", "school_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(school_key("ope_id")).alias("schools"),
        F.sum(sum_or_zero(ORIGINATED)).cast("bigint").alias("originated_amount"))


def school_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One line of totals per school across all its workbooks and runs."""
    lake = loan_records(spark, folder).withColumn("ope_id", school_key("ope_id")).where(F.col("ope_id").isNotNull())
    return lake.groupBy("ope_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(sum_or_zero(ORIGINATED)).cast("bigint").alias("originated_amount"),
        F.sum(sum_or_zero(DISBURSED)).cast("bigint").alias("disbursed_amount"),
        F.min("processed_timestamp").alias("first_processed"),
        F.max("processed_timestamp").alias("last_processed"),
        F.sort_array(F.collect_set(normalize_text("state_code"))).alias("states"))


def _school_state_amounts(lake: DataFrame) -> DataFrame:
    lake = _by_state(lake).withColumn("ope_id", school_key("ope_id")).where(F.col("ope_id").isNotNull())
    return lake.groupBy("state_code", "ope_id").agg(F.sum(sum_or_zero(ORIGINATED)).cast("bigint").alias("total"))


def top_schools_per_state(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten schools with the most originated dollars in each state."""
    amounts = _school_state_amounts(loan_records(spark, folder))
    top = top_k_per_group(amounts, ["state_code"], [F.col("total").desc(), F.col("ope_id").asc()], k, "ope_id")
    return top.select("state_code", F.col("rank").cast("int"), "ope_id", "total")


def state_share_of_national(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's share of national originated dollars (four programs)."""
    lake = _by_state(loan_records(spark, folder))
    amounts = lake.groupBy("state_code").agg(F.sum(sum_or_zero(ORIGINATED)).cast("bigint").alias("amount"))
    national = F.sum("amount").over(Window.partitionBy())
    return amounts.withColumn("share", F.when(national != 0, F.col("amount") / national))


def average_loan_size_by_program_state(spark: SparkSession, folder: str) -> DataFrame:
    """Average dollars per originated loan by state and program."""
    lake = _by_state(loan_records(spark, folder))
    aggs = []
    for p in PROGRAMS:
        amount, count = F.col(f"{p}_loans_originated_amount"), F.col(f"{p}_loans_originated_count")
        both = amount.isNotNull() & count.isNotNull()
        aggs += [F.sum(F.when(both, amount)).cast("bigint").alias(f"{p}_amount"),
                 F.sum(F.when(both, count)).cast("bigint").alias(f"{p}_loans"),
                 F.count(F.when(both, F.lit(1))).alias(f"{p}_rows")]
    wide = lake.groupBy("state_code").agg(*aggs)
    long = programs_long(wide, ["state_code"], metrics=["amount", "loans", "rows"])
    return long.where(F.col("rows") > 0).select(
        "state_code", "program", "amount", "loans",
        F.when(F.col("loans") != 0, F.col("amount") / F.col("loans")).alias("average"))


def disbursement_gap_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Originated versus disbursed dollars per state, counting only complete pairs."""
    lake = _by_state(loan_records(spark, folder))
    originated, disbursed = [], []
    for p in PROGRAMS:
        o, d = F.col(f"{p}_loans_originated_amount"), F.col(f"{p}_disbursements_amount")
        both = o.isNotNull() & d.isNotNull()
        originated.append(F.when(both, o).otherwise(0))
        disbursed.append(F.when(both, d).otherwise(0))
    sums = lake.groupBy("state_code").agg(
        F.sum(row_total(originated)).cast("bigint").alias("originated"),
        F.sum(row_total(disbursed)).cast("bigint").alias("disbursed"))
    return sums.select(
        "state_code", "originated", "disbursed",
        (F.col("originated") - F.col("disbursed")).alias("gap"),
        F.when(F.col("originated") != 0, F.col("disbursed") / F.col("originated")).alias("ratio"))


def state_outlier_schools(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Schools whose average loan size lies more than three deviations from their state's mean."""
    lake = _by_state(loan_records(spark, folder)).withColumn("ope_id", school_key("ope_id")) \
        .where(F.col("ope_id").isNotNull())
    per_school = lake.groupBy("state_code", "ope_id").agg(
        F.sum(sum_or_zero(ORIGINATED)).alias("amount"),
        F.sum(sum_or_zero([f"{p}_loans_originated_count" for p in PROGRAMS])).alias("loans"))
    per_school = per_school.where(F.col("loans") != 0) \
        .withColumn("avg_loan", F.col("amount").cast("double") / F.col("loans"))
    # One row per state; the join to it is planned by AQE from its measured size.
    stats = per_school.groupBy("state_code").agg(F.avg("avg_loan").alias("_mean"),
                                                 F.stddev_pop("avg_loan").alias("_dev"))
    scored = per_school.join(stats, "state_code").where(F.col("_dev") > 0) \
        .withColumn("z", (F.col("avg_loan") - F.col("_mean")) / F.col("_dev"))
    return scored.where(F.abs(F.col("z")) > threshold).select("state_code", "ope_id", "avg_loan", "z")


def state_program_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Originated dollars and records per state and program, with a subtotal per
    state and one national line (grouping sets via ``rollup``).

    ``level`` names the line: ``state_program``, ``state`` or ``national``;
    the rolled-up column is NULL.  Records are summed per state first, so
    only one row per state is split by program and rolled up.
    """
    sums = _by_state(loan_records(spark, folder)).groupBy("state_code").agg(
        *[F.sum(f"{p}_loans_originated_amount").alias(f"{p}_loans_originated_amount") for p in PROGRAMS],
        *[F.count(f"{p}_loans_originated_amount").alias(f"{p}_records") for p in PROGRAMS])
    long = programs_long(sums, ["state_code"], metrics=["loans_originated_amount", "records"])
    level = F.when(F.grouping("state_code") == 1, "national").when(F.grouping("program") == 1, "state") \
        .otherwise("state_program")
    return long.rollup("state_code", "program").agg(
        F.sum("records").alias("records"),
        F.sum("loans_originated_amount").cast("bigint").alias("originated_amount"),
        level.alias("level"))
