"""Reports by reporting period, which only the title rows of the workbooks name.

Records carry no period of their own, so each workbook's award year and quarter are
read from its titles and joined to its records.  Measures are summed per school and
workbook first; windows and comparisons run over these sums.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cells import collapse_space, sum_or_zero
from ..operators import workbooks as wb
from ..schema import MEASURES, PROGRAMS
from ..session import table_dir
from ..sinks.files import write_new_version
from ..sources.tables import label_vocabulary, sheet_rows, workbook_files
from .intake import cleaned_records

AWARD_YEAR = r"(?i)award year ([0-9]{4})-[0-9]{4}"
AWARD_QUARTER = AWARD_YEAR + r", quarter ([0-9])"
ORIGINATED = [f"{p}_loans_originated_amount" for p in PROGRAMS]


def title_periods(grid: DataFrame, pattern: str = AWARD_QUARTER) -> DataFrame:
    """``(file, award_year, quarter)`` from the first title cell of each file that has the pattern.

    Titles are rows 0 to 3, read row by row, then from left to right.  The quarter is NULL
    if the pattern has only a year.  Files without such a cell are left out.
    """
    cells = grid.where(F.col("row_idx") < wb.HEADER_ROWS[0]).select("file", "row_idx", F.posexplode("cells").alias("at", "cell"))
    text = collapse_space("cell")
    first = cells.where(text.rlike(pattern)).groupBy("file").agg(F.min(F.struct("row_idx", "at", text.alias("text"))).alias("title"))
    quarter = F.regexp_extract("title.text", pattern, 2) if ", quarter" in pattern else F.lit(None)
    return first.select("file", F.regexp_extract("title.text", pattern, 1).cast("int").alias("award_year"),
                        quarter.cast("int").alias("quarter"))


def period_records(spark: SparkSession, folder: str, pattern: str = AWARD_QUARTER, how: str = "inner") -> DataFrame:
    """The cleaned records that have a school, with the ``file`` they come from and its period."""
    grid = sheet_rows(spark, folder)
    records = cleaned_records(spark, workbook_files(spark, folder), grid, label_vocabulary(spark, folder), keep_source=True)
    return records.where(F.col("ope_id").isNotNull()).join(title_periods(grid, pattern), "file", how)


def workbook_figures(records: DataFrame) -> DataFrame:
    """The 20 measures summed per school, period and workbook."""
    return records.groupBy("ope_id", "award_year", "quarter", F.col("file").alias("path")).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])


def school_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per school and award year: originated dollars, and the change from the year before."""
    records = period_records(spark, folder, AWARD_YEAR, "left")
    years = records.groupBy("ope_id", "award_year").agg(F.sum(sum_or_zero(ORIGINATED)).alias("originated_amount"))
    before = Window.partitionBy("ope_id").orderBy("award_year")
    previous = F.when(F.lag("award_year").over(before) == F.col("award_year") - 1, F.lag("originated_amount").over(before))
    change = F.col("originated_amount") - F.col("previous_amount")
    return years.withColumn("previous_amount", previous).select(
        "ope_id", "award_year", "originated_amount", "previous_amount", change.alias("change"),
        F.when(F.col("previous_amount") != 0, change / F.col("previous_amount")).alias("change_ratio"))


def schools_reported_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Schools with records in several workbooks of one period, and what the totals count too much."""
    figures = workbook_figures(period_records(spark, folder)).withColumn("amount", sum_or_zero(ORIGINATED))
    same = None
    for m in MEASURES:
        equal = F.min(m) == F.max(m)
        same = equal if same is None else same & equal
    return figures.groupBy("ope_id", "award_year", "quarter").agg(
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.min("amount").alias("lowest_amount"), F.max("amount").alias("highest_amount"),
        (F.sum("amount") - F.max("amount")).alias("excess_amount"), same.alias("same_figures")) \
        .where(F.size("paths") >= 2)


def settled_figures(figures: DataFrame, files: DataFrame) -> DataFrame:
    """Of each school's figures for a period, those of the workbook modified last (of several, the last by path)."""
    dated = figures.join(files.select("path", "modified_at"), "path")
    newest = dated.groupBy("ope_id", "award_year", "quarter").agg(
        F.max(F.struct("modified_at", "path", *MEASURES)).alias("newest"), F.count(F.lit(1)).alias("workbooks"))
    return newest.select("ope_id", "award_year", "quarter", "newest.path", "workbooks", *[f"newest.{m}" for m in MEASURES])


def settle_period_figures(spark: SparkSession, folder: str) -> DataFrame:
    """One set of figures per school and period, from the newest workbook that reports it, stored as a table."""
    settled = settled_figures(workbook_figures(period_records(spark, folder)), workbook_files(spark, folder))
    root = table_dir(spark, f"settled-{md5(folder.encode()).hexdigest()}")
    return spark.read.parquet(write_new_version(settled, root))


def reporting_gaps(reported: DataFrame) -> DataFrame:
    """The unbroken series of quarters that a school leaves out between two that it reports.

    ``reported`` has ``ope_id``, ``award_year`` and ``quarter`` (1 to 4); repeated rows change nothing.
    """
    quarters = reported.select("ope_id", (F.col("award_year") * 4 + F.col("quarter") - 1).alias("at")).distinct()
    # One row for each quarter of the calendar, so its numbers may be given in one task.
    known = quarters.select("at").distinct().withColumn("number", F.row_number().over(Window.orderBy("at")))
    own = Window.partitionBy("ope_id").orderBy("at")
    gaps = quarters.join(known, "at").withColumn("next", F.lead("at").over(own)) \
        .withColumn("known_between", F.lead("number").over(own) - F.col("number") - 1).where(F.col("next") > F.col("at") + 1)

    def year(at: Column) -> Column:
        return F.floor(at / 4).cast("int")

    first, last, missing = F.col("at") + 1, F.col("next") - 1, F.col("next") - F.col("at") - 1
    return gaps.select("ope_id", year(first).alias("from_year"), (first % 4 + 1).alias("from_quarter"),
                       year(last).alias("to_year"), (last % 4 + 1).alias("to_quarter"), missing.cast("bigint").alias("missing_quarters"),
                       (missing - F.col("known_between")).cast("bigint").alias("unreported_by_all"))


def school_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Quarters that schools skip, so that missing workbooks can be asked for."""
    return reporting_gaps(period_records(spark, folder, AWARD_QUARTER.replace("([0-9])", "([1-4])")))


def ffel_direct_split(spark: SparkSession, folder: str) -> DataFrame:
    """Originated dollars of the FFEL and the DIRECT programs per award year and state."""
    grid = sheet_rows(spark, folder)
    readable = wb.readable_rows(workbook_files(spark, folder), grid)
    maps = wb.layout_maps(wb.standard_names(wb.flat_headers(readable), label_vocabulary(spark, folder)))
    direct = [f"direct_{c}" for c in ORIGINATED]
    cells = wb.clean_cells(wb.aligned_cells(wb.body_rows(readable), maps, ["state_code", *ORIGINATED, *direct]))
    dated = cells.where(F.col("state_code") != "").join(title_periods(grid, AWARD_YEAR), "file", "left")
    sums = dated.groupBy("award_year", "state_code").agg(
        F.sum(sum_or_zero(ORIGINATED)).alias("ffel_amount"),
        F.sum(sum_or_zero([F.col(c).try_cast("bigint") for c in direct])).alias("direct_amount"))
    both = F.col("ffel_amount") + F.col("direct_amount")
    return sums.withColumn("direct_share", F.when(both != 0, F.col("direct_amount") / both))
