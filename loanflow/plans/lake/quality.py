"""Data-quality views of the lake: column profiles, rule breaks, spellings, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.cells import collapse_space, is_footer, normalize_text, school_key, strip_space
from ...schema import MEASURES, RECORD_FIELDS
from ...sources.tables import loan_records

_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blanks (text), zeros and negatives (numbers), exact distinct values.

    Counts come from one wide aggregate.  Distinct values are counted on a
    long ``(column, value)`` form: the values are first de-duplicated per
    column with a partial aggregate, so no column's values meet in one task.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(strip_space(c) == "", 1)).alias(f"b{i}"))
        if isinstance(f.dataType, _NUMERIC):
            aggs.append(F.count(F.when(c == 0, 1)).alias(f"z{i}"))
            aggs.append(F.count(F.when(c < 0, 1)).alias(f"g{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        is_text = isinstance(f.dataType, T.StringType)
        is_num = isinstance(f.dataType, _NUMERIC)
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"n{i}").alias("nulls"),
            (F.col(f"b{i}") if is_text else F.lit(None).cast("bigint")).alias("blanks"),
            (F.col(f"z{i}") if is_num else F.lit(None).cast("bigint")).alias("zeros"),
            (F.col(f"g{i}") if is_num else F.lit(None).cast("bigint")).alias("negatives")))
    counts = wide.select(F.inline(F.array(*rows)))
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
        for f in fields])))
    distinct = values.where(F.col("value").isNotNull()).distinct() \
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return counts.join(distinct, "column_name", "left") \
        .withColumn("distinct_values", F.coalesce("distinct_values", F.lit(0)).cast("bigint"))


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, blanks, zeros, negatives and distinct values per lake column."""
    return profile_columns(loan_records(spark, folder))


def record_rule_breaks(lake: DataFrame) -> DataFrame:
    """One row per lake row and basic rule it breaks, with the rule's name."""
    measures = [F.col(m) for m in MEASURES]
    negative = F.lit(False)
    all_missing = F.lit(True)
    for m in measures:
        negative = negative | F.coalesce(m < 0, F.lit(False))
        all_missing = all_missing & m.isNull()
    ope, state = F.col("ope_id"), F.col("state_code")
    rules = F.array(
        F.when(ope.isNull() | ~ope.rlike(r"^[0-9]{8}\z"), F.lit("bad_ope_id")),
        F.when(state.isNull() | ~state.rlike(r"^[A-Z]{2}\z"), F.lit("bad_state")),
        F.when(negative, F.lit("negative_measure")),
        F.when(is_footer("school_name"), F.lit("footer_row")),
        F.when(all_missing, F.lit("all_measures_missing")),
    )
    broken = F.filter(rules, lambda r: r.isNotNull())
    return lake.select(F.explode(broken).alias("rule"), *lake.columns)


def invalid_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lake rows that break the record's basic rules, one line per row and rule."""
    lake = loan_records(spark, folder)
    out = record_rule_breaks(lake.select(*RECORD_FIELDS, "ingestion_timestamp"))
    return out.withColumn("ingestion_timestamp", F.col("ingestion_timestamp").cast("timestamp_ntz"))


def state_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """How raw state values spell each state, with row counts and a cleanliness flag."""
    lake = loan_records(spark, folder).where(F.col("state_code").isNotNull())
    counts = lake.groupBy(F.col("state_code").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    normalized = normalize_text("raw")
    return counts.select(
        "raw", normalized.alias("normalized"), "rows",
        ((F.col("raw") == normalized) & F.col("raw").rlike(r"^[A-Z]{2}\z")).alias("is_clean"))


def school_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Schools reported under two or more spellings of their name."""
    lake = loan_records(spark, folder).select(school_key("ope_id").alias("ope_id"), "school_name") \
        .where(F.col("ope_id").isNotNull() & F.col("school_name").isNotNull())
    # De-duplicate (school, name) first so that a school's group holds its
    # distinct spellings, not its rows.
    names = lake.distinct()
    per_school = names.groupBy("ope_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_list("school_name")).alias("names"),
        F.size(F.collect_set(F.upper(collapse_space("school_name")))).cast("bigint").alias("normalized_variants"))
    return per_school.where(F.col("variants") >= 2)


def ingestion_lag_by_day(spark: SparkSession, folder: str, late_after_seconds: int = 86_400) -> DataFrame:
    """Daily delay between processing and arrival in the lake, with late arrivals."""
    lake = loan_records(spark, folder)
    # Zone-free times are subtracted as they are: a cast to instants would bring in the session's clock changes.
    between = F.col("ingestion_timestamp").cast("timestamp_ntz") - F.col("processed_timestamp").cast("timestamp_ntz")
    lag = between.cast("interval second").cast("decimal(18,6)").cast("double")
    rows = lake.select(F.to_date(F.col("ingestion_timestamp")).alias("day"), lag.alias("lag"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"), F.count(F.when(F.col("lag") > late_after_seconds, 1)).alias("late_rows"))


def non_footer_amounts(lake: DataFrame) -> DataFrame:
    """``(program, amount)`` for every non-footer row and program with a non-NULL originated amount."""
    from ...operators.aggregates import programs_long
    long = programs_long(lake.where(~is_footer("school_name")), [], metrics=["loans_originated_amount"])
    return long.select("program", F.col("loans_originated_amount").alias("amount")).where(F.col("amount").isNotNull())


def loan_amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record originated dollars by program in powers-of-ten buckets."""
    amounts = non_footer_amounts(loan_records(spark, folder))
    bucket = F.when(F.col("amount") <= 0, F.lit(-1)).otherwise(F.length(F.col("amount").cast("string")) - 1)
    return amounts.groupBy("program", bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").cast("bigint").alias("amount"))
