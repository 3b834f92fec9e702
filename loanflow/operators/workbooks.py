"""Workbook intake: select files, flatten headers, name columns, align and clean rows.

A decoded sheet is a grid ``(file, row_idx, cells, error)``.  Rows 0-3 are
titles, rows 4 and 5 the two header rows (program labels over merged
cells, then identity and metric labels), the body starts at row 6.

Layouts differ per file.  Instead of one ``select`` per layout, each file
gets a small map from standardized column name to cell position, and body
rows pick their cells through it (``get(cells, map[name])``).  The plan is
the same whatever the number of layouts, no layout is collected on the
driver, and body rows never meet in one task: the only join is with the
per-file map, which has one row per file.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cells import collapse_space, normalize_text, pad_id, parse_number, strip_space
from ..schema import MEASURES, measure_type

XLS_SUFFIX = ".xls"
HEADER_ROWS = (4, 5)
BODY_START = 6
MEASURE_START = 5
# Separators the vocabulary allows between a program label and a metric label.
PROGRAM_METRIC_SEPARATORS = (" ", "_", ".")


def select_files(files: DataFrame, suffix: str = XLS_SUFFIX) -> DataFrame:
    """Files a run takes in: ``file_name`` ends in ``suffix``, case-sensitively.

    Zero-byte files and names starting with ``_`` are kept (and counted);
    ``.XLS`` and ``.xlsx`` are not.
    """
    return files.where(F.col("file_name").endswith(suffix))


def file_summary(rows: DataFrame) -> DataFrame:
    """Per decoded file: whether it failed (and why), rows, body, blank and totals rows."""
    body = F.col("row_idx") >= BODY_START
    has_cell = F.exists("cells", lambda c: c.isNotNull())
    totals = body & has_cell & F.coalesce(F.lower(strip_space(F.get("cells", 1))) == "totals", F.lit(False))
    return rows.groupBy(F.col("file").alias("path")).agg(
        F.count(F.lit(1)).alias("sheet_rows"),
        F.max(F.col("error").isNotNull()).alias("has_error"),
        F.first("error", ignorenulls=True).alias("error"),
        F.count(F.when(body & has_cell, 1)).alias("body_rows"),
        F.count(F.when(body & ~F.coalesce(has_cell, F.lit(False)), 1)).alias("blank_rows"),
        F.count(F.when(totals, 1)).alias("totals_rows"))


def file_status(files: DataFrame, rows: DataFrame, suffix: str = XLS_SUFFIX) -> DataFrame:
    """Every landing file with ``status``: ignored, unreadable, empty or ok, and its row counts."""
    summary = file_summary(rows)
    joined = files.join(summary, "path", "left")
    counted = F.col("file_name").endswith(suffix)
    status = (F.when(~counted, "ignored").when(F.coalesce(F.col("has_error"), F.lit(False)), "unreadable")
              .when(F.col("sheet_rows").isNull(), "empty").otherwise("ok"))
    return joined.withColumn("status", status)


def readable_rows(files: DataFrame, rows: DataFrame, suffix: str = XLS_SUFFIX) -> DataFrame:
    """Grid rows of counted files that decoded (have rows and no error row), with ``file_name``."""
    status = file_status(files, rows, suffix).where(F.col("status") == "ok").select("path", "file_name")
    return rows.join(status, rows["file"] == status["path"]).drop("path")


def body_rows(grid: DataFrame) -> DataFrame:
    """Body rows: ``row_idx >= 6`` holding at least one non-NULL cell (spaces count)."""
    return grid.where((F.col("row_idx") >= BODY_START) & F.exists("cells", lambda c: c.isNotNull()))


def _forward_fill(cells: Column) -> Column:
    """Each NULL cell takes the nearest non-NULL cell to its left; leading NULLs stay."""
    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit(None).cast("string").alias("last"))
    filled = F.aggregate(
        cells, start,
        lambda acc, x: F.struct(F.concat(acc["out"], F.array(F.coalesce(x, acc["last"]))).alias("out"),
                                F.coalesce(x, acc["last"]).alias("last")))
    return filled["out"]


def flat_headers(grid: DataFrame) -> DataFrame:
    """One row per file and header position with its flat ``label``.

    Both header rows are forward-filled across merged cells, then each
    position joins its present parts (row 4, then row 5), each trimmed, with
    one space, whitespace runs made one space.  ``label`` is NULL when both
    parts are NULL.  Also returns ``width``, the length of header row 5.
    """
    headers = grid.where(F.col("row_idx").isin(*HEADER_ROWS)).groupBy("file").agg(
        F.first(F.when(F.col("row_idx") == HEADER_ROWS[0], F.col("cells")), ignorenulls=True).alias("_top"),
        F.first(F.when(F.col("row_idx") == HEADER_ROWS[1], F.col("cells")), ignorenulls=True).alias("_sub"))
    top = _forward_fill(F.coalesce("_top", F.array().cast("array<string>")))
    sub = _forward_fill(F.coalesce("_sub", F.array().cast("array<string>")))
    headers = headers.select("file", top.alias("_top"), sub.alias("_sub"), F.size(sub).alias("width"))
    positions = F.sequence(F.lit(0), F.greatest(F.size("_top"), F.size("_sub")) - 1)
    exploded = headers.where(F.greatest(F.size("_top"), F.size("_sub")) > 0) \
        .select("file", "width", "_top", "_sub", F.explode(positions).alias("position"))
    a, b = F.get("_top", F.col("position")), F.get("_sub", F.col("position"))
    joined = F.concat_ws(" ", strip_space(a), strip_space(b))
    label = F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(collapse_space(joined))
    return exploded.select("file", F.col("position").cast("int").alias("position"), label.alias("label"), "width")


def snake_case(label: Column) -> Column:
    """Fallback column name: lower case, non-alphanumerics to '_', runs collapsed,
    outer '_' stripped, then '__of_' and '_of_' to '_', 'number_of' to 'count',
    'amount_of' to 'amount'."""
    s = F.regexp_replace(F.lower(label), "[^a-z0-9]", "_")
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    for old, new in (("__of_", "_"), ("_of_", "_"), ("number_of", "count"), ("amount_of", "amount")):
        s = F.replace(s, F.lit(old), F.lit(new))
    return s


def label_names(vocabulary: DataFrame) -> DataFrame:
    """Every recognised label with its column name: identity labels, and each
    program label joined to each metric label by each allowed separator.

    The vocabulary is a fixed table (18 rows; it does not grow with the
    data), so its rows are read once and the 120 program-metric labels are
    built from them; the result is broadcast in the naming join.
    """
    entries = [(r["label"], r["kind"], r["code"]) for r in vocabulary.select("label", "kind", "code").collect()]
    pairs = [(label, code) for label, kind, code in entries if kind == "identity"]
    programs = [(label, code) for label, kind, code in entries if kind == "program"]
    metrics = [(label, code) for label, kind, code in entries if kind == "metric"]
    pairs += [(f"{p}{sep}{m}", f"{pc}_{mc}") for p, pc in programs for m, mc in metrics
              for sep in PROGRAM_METRIC_SEPARATORS]
    seen, rows = set(), []
    for label, name in pairs:
        if label not in seen:
            seen.add(label)
            rows.append((label, name))
    return vocabulary.sparkSession.createDataFrame(rows, "label string, name string")


def standard_names(headers: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Adds ``name`` to flat headers: vocabulary name, else snake case, else
    ``col_{position}``.  From left to right, a name that the file already has
    gets the first free of ``_2``, ``_3`` and so on."""
    known = F.broadcast(label_names(vocabulary).withColumnRenamed("label", "_label"))
    named = headers.join(known, headers["label"] == known["_label"], "left").drop("_label")
    fallback = snake_case(F.col("label"))
    base = F.coalesce(F.col("name"), F.when(fallback != "", fallback),
                      F.concat(F.lit("col_"), F.col("position").cast("string")))
    rest = [c for c in headers.columns if c not in ("file", "position")]
    files = named.withColumn("name", base).groupBy("file").agg(
        F.sort_array(F.collect_list(F.struct("position", *rest, "name"))).alias("_headers"))

    def add_free(used: Column, wanted: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(2), F.size(used) + 2), lambda i: F.concat_ws("_", wanted, i.cast("string")))
        free = F.filter(numbered, lambda n: ~F.array_contains(used, n))
        return F.concat(used, F.array(F.when(F.array_contains(used, wanted), F.get(free, F.lit(0))).otherwise(wanted)))

    names = F.aggregate(F.col("_headers.name"), F.array().cast("array<string>"), add_free)
    return files.select("file", F.explode(F.arrays_zip("_headers", names.alias("name"))).alias("_h")).select(
        "file", *[F.col(f"_h._headers.{c}").alias(c) for c in ("position", *rest)], "_h.name").select(*headers.columns, "name")


def layout_maps(names: DataFrame) -> DataFrame:
    """Per file: ``layout`` (names in position order) and ``slots`` (name to position)."""
    return names.groupBy("file").agg(
        F.sort_array(F.collect_list(F.struct("position", "name"))).alias("_pairs"),
        F.max("width").alias("width")).select(
        "file", "width", F.transform("_pairs", lambda p: p["name"]).alias("layout"),
        F.map_from_entries(F.transform("_pairs", lambda p: F.struct(p["name"], p["position"]))).alias("slots"))


def aligned_cells(body: DataFrame, maps: DataFrame, names: list[str]) -> DataFrame:
    """Body rows with one text column per name: the cell at that name's position
    in the row's file, NULL when the file's layout lacks the name."""
    joined = body.join(maps.select("file", "slots"), "file")
    cols = [F.get("cells", F.col("slots")[n]).alias(n) for n in names]
    return joined.select("file", "row_idx", *cols)


# Column roles by lower-cased name: measure words, then text names.
MEASURE_WORDS = ("amount", "count", "recipients", "disbursements", "loans")
TEXT_NAMES = ("school_name", "state_code", "school_type")


def clean_cells(aligned: DataFrame, fill=0) -> DataFrame:
    """Cleans text cells by the role their column name gives them.

    A text column whose lower-cased name contains a measure word is read by
    the lenient money rule, blanks and absent columns as ``fill``; one
    containing ``school_name``, ``state_code`` or ``school_type`` loses its
    outer whitespace and is upper-cased; ``ope_id`` is zero-padded to 8 when
    it is a whole number.  Known record measures are typed as stored; other
    columns keep their values.
    """
    cols = []
    for f in aligned.schema.fields:
        name, c = f.name, F.col(f.name)
        lowered = name.lower()
        is_text = isinstance(f.dataType, T.StringType)
        if lowered == "ope_id":
            cols.append(pad_id(c).alias(name))
        elif is_text and any(w in lowered for w in MEASURE_WORDS):
            value = parse_number(c, fill)
            cols.append((value.try_cast(measure_type(name)) if name in MEASURES else value).alias(name))
        elif is_text and any(t in lowered for t in TEXT_NAMES):
            cols.append(normalize_text(c).alias(name))
        else:
            cols.append(c)
    return aligned.select(*cols)


def add_batch_audit(df: DataFrame, source_files: int, at: datetime) -> DataFrame:
    """Stamps every row with the run's time and its number of counted files."""
    return df.withColumns({
        "processed_timestamp": F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"),
        "source_files_count": F.lit(source_files).cast("int"),
    })


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned on column names: absent columns NULL, duplicates kept,
    columns in first-seen order.  A column whose types differ between inputs
    is made text first, so a number and a '$2' never meet in a cast."""
    if not frames:
        raise ValueError("nothing to union")
    types: dict[str, set] = {}
    order: list[str] = []
    for df in frames:
        for f in df.schema.fields:
            if f.name not in types:
                types[f.name] = set()
                order.append(f.name)
            types[f.name].add(f.dataType.simpleString())
    mixed = {n for n, t in types.items() if len(t) > 1}
    fixed = [df.select(*[F.col(c).cast("string").alias(c) if c in mixed else F.col(c) for c in df.columns])
             for df in frames]
    out = fixed[0]
    for df in fixed[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(*order)
