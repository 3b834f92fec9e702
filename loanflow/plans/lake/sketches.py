"""Approximate answers in bounded memory, and sampling.

* distinct schools per state: HyperLogLog++ (``approx_count_distinct``),
  a fixed-size sketch per group, merged across tasks;
* percentiles: Greenwald-Khanna summaries (``percentile_approx``), one pass;
* heavy hitters: the frequent-items sketch of ``DataFrame.stat.freqItems``
  (at most 1/support counters) gives candidates, which one exact count over
  only those candidates confirms;
* sampling: a hash of the school id decides, so a school's draw is the same
  on every run and every recomputed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.cells import school_key, state_key
from ...sources.tables import loan_records
from .quality import non_footer_amounts


def _states_and_schools(spark: SparkSession, folder: str) -> DataFrame:
    lake = loan_records(spark, folder)
    return lake.select(state_key("state_code").alias("state_code"), school_key("ope_id").alias("ope_id")) \
        .where(F.col("state_code").isNotNull())


def approx_distinct_schools_by_state(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct schools per state (relative standard deviation ``rsd``)."""
    rows = _states_and_schools(spark, folder).where(F.col("ope_id").isNotNull())
    return rows.groupBy("state_code").agg(F.approx_count_distinct("ope_id", rsd).cast("double").alias("schools"))


def approx_loan_amount_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-record originated dollars per program.

    Rank error is at most n / ``accuracy``; every answer is one of the values.
    """
    amounts = non_footer_amounts(loan_records(spark, folder)).where(F.col("amount") > 0)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = amounts.groupBy("program").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("program", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                        for i, name in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_states(spark: SparkSession, folder: str, share: float = 0.05, floor: float = 0.04) -> DataFrame:
    """States holding at least ``share`` of all kept rows, with their exact shares.

    ``freqItems`` with support ``floor`` keeps at most 1/``floor`` counters
    per task and returns every state above ``floor`` (plus possibly some
    below); only those candidates are then counted exactly.
    """
    states = _states_and_schools(spark, folder).select("state_code")
    candidates = states.stat.freqItems(["state_code"], support=floor).collect()[0][0]
    total = F.count(F.lit(1))
    counted = states.agg(total.alias("_all"), *[
        F.count(F.when(F.col("state_code") == c, 1)).alias(f"_c{i}") for i, c in enumerate(candidates)])
    rows = F.array(*[F.struct(F.lit(c).alias("state_code"), (F.col(f"_c{i}") / F.col("_all")).alias("share"))
                     for i, c in enumerate(candidates)]) if candidates else \
        F.array().cast("array<struct<state_code:string,share:double>>")
    return counted.select(F.inline(rows)).where(F.col("share") >= share)


def sample_schools_by_state(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A ``fraction`` sample of schools, each drawn independently, with its main state.

    A school's state is the one most of its rows give (ties to the smallest).
    """
    rows = _states_and_schools(spark, folder).where(F.col("ope_id").isNotNull())
    counts = rows.groupBy("ope_id", "state_code").agg(F.count(F.lit(1)).alias("_n"))
    main = counts.groupBy("ope_id").agg(F.min(F.struct(F.negative("_n").alias("_n"), "state_code")).alias("_best"))
    draws = F.pmod(F.xxhash64("ope_id", F.lit(seed)), F.lit(1_000_000)) < F.lit(int(round(fraction * 1_000_000)))
    return main.where(draws).select(F.col("_best.state_code").alias("state_code"), "ope_id")
