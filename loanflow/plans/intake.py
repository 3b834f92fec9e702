"""Workbook intake jobs: from the landing folder and decoded sheets to clean records.

Inputs are the landing listing (``workbook_files``), the decoded first sheet
of each spreadsheet (``sheet_rows``) and the header vocabulary
(``label_vocabulary``).  Per-file tables (status, headers, layouts) have one
row per file or header cell; body rows are only ever filtered, joined to a
per-file table and projected, so they never concentrate in one task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import normalize_text, pad_id, parse_number, strip_space
from ..operators import workbooks as wb
from ..operators.messages import classify_messages
from ..operators.ordinals import with_ordinal
from ..schema import RECORD_FIELDS, RECORD_SCHEMA
from ..session import work_dir
from ..sinks.files import MANIFEST_SCHEMA, manifest_rows, read_csv, schema_manifest, write_csv, write_manifest
from ..sources.tables import label_vocabulary, loan_messages, loan_records, sheet_rows, workbook_files


def _readable(spark: SparkSession, folder: str) -> DataFrame:
    return wb.readable_rows(workbook_files(spark, folder), sheet_rows(spark, folder))


def select_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files a run takes in, in name order, with the run's file count."""
    selected = wb.select_files(workbook_files(spark, folder)).select("path", "file_name")
    count = selected.count()
    numbered = with_ordinal(selected, [F.col("file_name"), F.col("path")], "position")
    return numbered.select("path", "file_name", F.col("position").cast("int"),
                           F.lit(count).cast("int").alias("source_files_count"))


def reject_unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Selected workbooks that yield no data, with the reason (the run goes on without them)."""
    status = wb.file_status(workbook_files(spark, folder), sheet_rows(spark, folder))
    bad = status.where(F.col("status").isin("unreadable", "empty"))
    reason = F.when(F.col("status") == "unreadable", "decode_error").otherwise("no_rows")
    return bad.select("path", reason.alias("reason"),
                      F.when(F.col("status") == "unreadable", F.col("error")).alias("error"), "size_bytes")


def file_intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per landing file: taken or not, decoded or not, and its row counts."""
    status = wb.file_status(workbook_files(spark, folder), sheet_rows(spark, folder))
    ok = F.col("status") == "ok"
    return status.select("path", "status", *[F.when(ok, F.col(c)).alias(c)
                                             for c in ("body_rows", "blank_rows", "totals_rows")])


def flatten_sheet_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One flat label per header position of each readable workbook."""
    headers = wb.flat_headers(_readable(spark, folder))
    return headers.select(F.col("file").alias("path"), "position", "label")


def _names(spark: SparkSession, folder: str) -> DataFrame:
    headers = wb.flat_headers(_readable(spark, folder))
    return wb.standard_names(headers, label_vocabulary(spark, folder))


def standardize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """The standard snake_case column name of every header position."""
    return _names(spark, folder).select(F.col("file").alias("path"), "position", "label", "name")


def sheet_layout_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct column layouts across workbooks, with how many files use each."""
    maps = wb.layout_maps(_names(spark, folder))
    return maps.groupBy(F.col("layout").alias("names")).agg(
        F.count(F.lit(1)).alias("file_count"), F.min("file").alias("first_path"),
        F.first(F.size("layout")).cast("int").alias("width"))


def header_label_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each flat header label appears, in files and positions."""
    headers = wb.flat_headers(_readable(spark, folder)).where(F.col("label").isNotNull())
    return headers.groupBy("label").agg(F.countDistinct("file").alias("file_count"),
                                        F.count(F.lit(1)).alias("occurrences"))


def _body(spark: SparkSession, folder: str) -> DataFrame:
    return wb.body_rows(_readable(spark, folder))


def _row5_widths(grid: DataFrame) -> DataFrame:
    return grid.where(F.col("row_idx") == wb.HEADER_ROWS[1]).groupBy("file").agg(
        F.max(F.size("cells")).alias("width"))


def parse_measure_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every measure cell of every body row read as an exact number (lenient money rule)."""
    grid = _readable(spark, folder)
    body = wb.body_rows(grid).join(_row5_widths(grid), "file")
    cells = body.where(F.col("width") > wb.MEASURE_START).select(
        "file", "row_idx", "cells", F.explode(F.sequence(F.lit(wb.MEASURE_START), F.col("width") - 1)).alias("position"))
    raw = F.get("cells", F.col("position"))
    return cells.select(F.col("file").alias("path"), "row_idx", F.col("position").cast("int"),
                        raw.alias("raw"), parse_number(raw, 0).alias("value"))


def normalize_identity_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The five identity cells of every body row, cleaned."""
    body = _body(spark, folder)

    def cell(i: int):
        return F.get("cells", i)

    return body.select(
        F.col("file").alias("path"), "row_idx", pad_id(cell(0)).alias("ope_id"),
        normalize_text(cell(1)).alias("school_name"), normalize_text(cell(2)).alias("state_code"),
        cell(3).alias("zip_code"), normalize_text(cell(4)).alias("school_type"))


def number_rows_in_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """One dense global ordinal per body row: file by file in name order, then row by row."""
    body = _body(spark, folder).select("file", "file_name", "row_idx")
    numbered = with_ordinal(body, [F.col("file_name"), F.col("file"), F.col("row_idx")], "ordinal")
    return numbered.select(F.col("file").alias("path"), "row_idx", "ordinal")


def reconcile_sheet_footer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each workbook's Totals row against the sum of its other body rows, per measure position."""
    grid = _readable(spark, folder)
    body = wb.body_rows(grid)
    is_totals = F.coalesce(F.lower(strip_space(F.get("cells", 1))) == "totals", F.lit(False))
    # One row per file: its last totals row and its header width.
    footers = body.where(is_totals).groupBy("file").agg(F.max("row_idx").alias("_footer")) \
        .join(_row5_widths(grid), "file").where(F.col("width") > wb.MEASURE_START)
    cells = body.join(footers, "file").select(
        "file", "row_idx", "_footer", "cells",
        F.explode(F.sequence(F.lit(wb.MEASURE_START), F.col("width") - 1)).alias("position"))
    value = parse_number(F.get("cells", F.col("position")), 0)
    at_footer = F.col("row_idx") == F.col("_footer")
    sums = cells.groupBy("file", "position").agg(
        F.max(F.when(at_footer, value)).alias("footer_value"),
        F.coalesce(F.sum(F.when(~at_footer, value)), F.lit(0)).cast("decimal(38,6)").alias("body_sum"))
    diff = (F.col("footer_value") - F.col("body_sum")).cast("decimal(38,6)")
    return sums.select(F.col("file").alias("path"), F.col("position").cast("int"),
                       F.col("footer_value").cast("decimal(38,6)"), "body_sum", diff.alias("difference"),
                       (diff == 0).alias("matches"))


def union_workbooks_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """All readable sheets stacked and aligned by standardized column name.

    Columns are the union of all names in first-seen order (files in name
    order, then position); a name absent from a file is NULL; every body row
    is kept.  Cells stay text.  A sheet's own "path" or "row_idx" column ends
    in "_", which no standard name does.  Only the distinct names (bounded by
    the vocabulary and the spellings in use) are read on the driver.
    """
    names = _names(spark, folder)
    maps = wb.layout_maps(names)
    order = names.groupBy("name").agg(F.min(F.struct("file", "position")).alias("_first"))
    columns = [r["name"] for r in order.orderBy("_first").collect()]
    body = _body(spark, folder).select("file", "row_idx", "cells").join(maps.select("file", "slots"), "file")
    own = {"path": "path_", "row_idx": "row_idx_"}
    return body.select(F.col("file").alias("path"), "row_idx",
                       *[F.get("cells", F.col("slots")[n]).alias(own.get(n, n)) for n in columns])


def cleaned_records(spark: SparkSession, files: DataFrame, grid: DataFrame, vocabulary: DataFrame,
                    at: datetime | None = None, keep_source: bool = False) -> DataFrame:
    """The merged, cleaned table of one run: the 27-field records.

    Measures missing from a file's layout, blank or unreadable give 0; other
    columns (such as ``direct_*`` programs) are dropped.  All rows share one
    ``processed_timestamp`` and ``source_files_count`` (counted files,
    readable or not).
    """
    at = at or datetime.now(timezone.utc).replace(tzinfo=None)
    counted = wb.select_files(files).count()
    readable = wb.readable_rows(files, grid)
    names = wb.standard_names(wb.flat_headers(readable), vocabulary)
    maps = wb.layout_maps(names)
    body = wb.body_rows(readable).select("file", "row_idx", "cells")
    fields = [f for f in RECORD_FIELDS if f not in ("processed_timestamp", "source_files_count")]
    aligned = wb.aligned_cells(body, maps, fields)
    source = ["file", "row_idx"] if keep_source else []
    clean = wb.clean_cells(aligned if keep_source else aligned.drop("file", "row_idx"))
    return wb.add_batch_audit(clean.select(*source, *fields), counted, at)


def job_clean_workbooks(spark: SparkSession, files: DataFrame, grid: DataFrame, vocabulary: DataFrame,
                        out_dir: str, at: datetime | None = None) -> DataFrame:
    """Cleans a run's workbooks, writes them as CSV with a schema manifest beside
    it, and returns the table read back with its explicit schema."""
    at = at or datetime.now(timezone.utc).replace(tzinfo=None)
    records = cleaned_records(spark, files, grid, vocabulary, at)
    write_csv(records, f"{out_dir}/records")
    write_manifest(schema_manifest(spark, RECORD_SCHEMA, at), f"{out_dir}/manifest")
    return read_csv(spark, f"{out_dir}/records", RECORD_SCHEMA)


def clean_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Merges all decodable workbooks into one cleaned table (CSV + manifest)."""
    out = work_dir(spark, "cleaned")
    return job_clean_workbooks(spark, workbook_files(spark, folder), sheet_rows(spark, folder),
                               label_vocabulary(spark, folder), out)


def count_rows_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage from landing files to the lake, so losses show."""
    files = workbook_files(spark, folder)
    status = wb.file_status(files, sheet_rows(spark, folder))
    counted = status.where(F.col("status") != "ignored")
    messages = classify_messages(loan_messages(spark, folder))

    def stage(name: str, df: DataFrame, value=None) -> DataFrame:
        agg = F.count(F.lit(1)) if value is None else F.coalesce(F.sum(value), F.lit(0))
        return df.agg(agg.cast("bigint").alias("row_count")).select(F.lit(name).alias("stage"), "row_count")

    parts = [
        stage("landing_files", files),
        stage("counted_files", counted),
        stage("unreadable_files", counted.where(F.col("status").isin("unreadable", "empty"))),
        stage("body_rows", status.where(F.col("status") == "ok"), F.col("body_rows")),
        stage("messages", messages),
        stage("valid_messages", messages.where(F.col("status").isNull())),
        stage("records", messages, F.col("records")),
        stage("lake_rows", loan_records(spark, folder)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# The reporting period a workbook's title rows name, such as
# "Award Year 2021-2022, Quarter 1".
AWARD_PERIOD = r"Award Year ([0-9]{4}-[0-9]{4}),? Quarter ([0-9])"


def workbook_periods(grid: DataFrame) -> DataFrame:
    """Per file: the award year and quarter found in its title rows (rows 0 to 3)."""
    titles = grid.where(F.col("row_idx") < wb.HEADER_ROWS[0]).select(
        "file", F.concat_ws(" ", "cells").alias("_text"))
    found = titles.where(F.col("_text").rlike(AWARD_PERIOD)).select(
        "file", F.regexp_extract("_text", AWARD_PERIOD, 1).alias("award_year"),
        F.regexp_extract("_text", AWARD_PERIOD, 2).cast("int").alias("quarter"))
    return found.groupBy("file").agg(F.min(F.struct("award_year", "quarter")).alias("_p")) \
        .select("file", "_p.award_year", "_p.quarter")


def award_period_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Originated dollars, records and schools per award period (from the
    workbook titles, NULL where they name none) and state, over the cleaned
    records of readable workbooks."""
    files, grid = workbook_files(spark, folder), sheet_rows(spark, folder)
    records = cleaned_records(spark, files, grid, label_vocabulary(spark, folder), keep_source=True)
    periods = workbook_periods(grid)
    dated = records.join(periods, "file", "left").where(F.col("state_code").isNotNull() & (F.col("state_code") != ""))
    originated = sum(F.col(f"{p}_loans_originated_amount") for p in ("subsidized", "unsubsidized",
                                                                       "parent_plus", "grad_plus"))
    return dated.groupBy("award_year", "quarter", "state_code").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("ope_id").alias("schools"),
        F.sum(originated).cast("bigint").alias("originated_amount"))


def cleaning_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The schema manifest a cleaning run writes beside its CSV, as (position, name, type) rows."""
    out = work_dir(spark, "cleaned")
    job_clean_workbooks(spark, workbook_files(spark, folder), sheet_rows(spark, folder),
                        label_vocabulary(spark, folder), out)
    return manifest_rows(spark.read.schema(MANIFEST_SCHEMA).json(f"{out}/manifest"))
