"""Reports by reporting period, and the run-by-run intake, against plain-Python statements of the rules."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanflow.plans import intake, landings, periods
from loanflow.schema import MEASURES, RECORD_FIELDS
from loanflow.sources.tables import label_vocabulary

from . import intake_rules as rules
from .conftest import table_folders

ORIGINATED = [5 + MEASURES.index(m) for m in periods.ORIGINATED]
FOLDERS = table_folders()


def _titles(folder, pattern):
    """The first match among each file's title cells."""
    found = {}
    for path, grid in rules.readable_grids(folder)[0].items():
        texts = [re.sub(r"\s+", " ", c) for i in range(4) for c in grid.get(i) or [] if c is not None]
        found[path] = next((m for m in (re.search(pattern, t, re.I) for t in texts) if m), None)
    return found


@pytest.fixture(params=FOLDERS)
def reported(request):
    """Records by (school, year, quarter), then by file."""
    titles = _titles(request.param, r"award year (\d{4})-\d{4}, quarter (\d)")
    found = defaultdict(lambda: defaultdict(list))
    for path, records in rules.cleaned_by_file(request.param).items():
        for r in records:
            if titles[path] and r[0] is not None:
                found[(r[0], int(titles[path][1]), int(titles[path][2]))][path].append(r)
    return request.param, found


def _sums(records):
    return tuple(sum(r[i] for r in records) for i in range(5, 25))


def test_reported_twice_and_settled(spark, reported):
    folder, found = reported
    twice, settled = {}, {}
    modified = {f["path"]: f["modified_at"] for f in rules.load(folder)[0]}
    for key, files in found.items():
        sums = {p: _sums(r) for p, r in files.items()}
        amounts = [sum(s[i - 5] for i in ORIGINATED) for s in sums.values()]
        if len(files) > 1:
            twice[key] = (sorted(files), min(amounts), max(amounts), sum(amounts) - max(amounts), len(set(sums.values())) == 1)
        newest = max(files, key=lambda p: (modified[p], p))
        settled[key] = (newest, len(files), *sums[newest])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in periods.schools_reported_twice(spark, folder).collect()} == twice
    assert {tuple(r)[:3]: tuple(r)[3:] for r in periods.settle_period_figures(spark, folder).collect()} == settled


def test_reporting_gaps(spark, reported):
    folder, found = reported
    by_school = defaultdict(set)
    for school, year, quarter in found:
        by_school[school].add(4 * year + quarter - 1)
    known, gaps = set().union(*by_school.values()), set()
    for school, quarters in by_school.items():
        for a, b in zip(sorted(quarters), sorted(quarters)[1:]):
            if b > a + 1:
                gaps.add((school, (a + 1) // 4, (a + 1) % 4 + 1, (b - 1) // 4, (b - 1) % 4 + 1, b - a - 1, len(set(range(a + 1, b)) - known)))
    assert {tuple(r) for r in periods.school_reporting_gaps(spark, folder).collect()} == gaps


@pytest.mark.parametrize("folder", FOLDERS)
def test_year_over_year(spark, folder):
    titles, years = _titles(folder, r"award year (\d{4})-\d{4}"), Counter()
    for path, records in rules.cleaned_by_file(folder).items():
        for r in records:
            if r[0] is not None:
                years[(r[0], int(titles[path][1]) if titles[path] else None)] += sum(r[i] for i in ORIGINATED)
    expected = {}
    for (school, year), amount in years.items():
        before = years.get((school, year - 1)) if year else None
        expected[(school, year)] = (amount, before, None if before is None else amount - before,
                                    (amount - before) / before if before else None)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in periods.school_year_over_year(spark, folder).collect()} == expected


@pytest.fixture
def landing(spark, small_dir):
    """Workbooks made up for the test: two of one period, one two years on, one a year after that, and a direct program."""
    titles = {"a": "Award Year 2019-2020, Quarter 4", "b": "AWARD  YEAR 2019-2020,\nquarter 4", "c": "Award Year 2021-2022, Quarter 1",
              "d": "Award Year 2022-2023, Quarter 1", "e": "no period"}
    rows = []
    for name, title in titles.items():
        rows += [(name, 0, ["Report", None], None), (name, 1, [None, title, "Award Year 1999-2000, Quarter 1"] if name != "e" else [title], None),
                 (name, 4, [None] * 3 + ["FFEL SUBSIDIZED", "DIRECT GRAD PLUS"], None),
                 (name, 5, ["OPE ID", "School", "State", "$ of Loans Originated", "$ of Loans Originated"], None),
                 (name, 6, ["1", "North", " al\t", "$10" if name < "c" else "$30", "30"], None), (name, 7, [None, "Totals", None, "10", "30"], None)]
    grid = spark.createDataFrame(rows, "file string, row_idx long, cells array<string>, error string")
    files = spark.createDataFrame([(n, f"{n}.xls", f"2024-0{i + 1}-01 00:00:00") for i, n in enumerate(titles)], "path string, file_name string, at string") \
        .select("path", "file_name", F.lit(1).cast("long").alias("size_bytes"), F.col("at").cast("timestamp_ntz").alias("modified_at"))
    return files, grid, label_vocabulary(spark, small_dir)


@pytest.fixture
def landing_dir(landing, tmp_path):
    for name, table in zip(("workbook_files", "sheet_rows", "label_vocabulary"), landing):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_periods_of_made_up_workbooks(spark, landing_dir):
    twice = periods.schools_reported_twice(spark, landing_dir).collect()
    assert [tuple(r) for r in twice] == [("00000001", 2019, 4, ["a", "b"], 10, 10, 10, True)]
    years = {r.award_year: (r.originated_amount, r.previous_amount, r.change_ratio) for r in periods.school_year_over_year(spark, landing_dir).collect()}
    # 2020 is missing, so 2021 has no year before it.
    assert years == {None: (30, None, None), 2019: (20, None, None), 2021: (30, None, None), 2022: (30, 30, 0.0)}
    assert [tuple(r) for r in periods.school_reporting_gaps(spark, landing_dir).orderBy("from_year").collect()] == [
        ("00000001", 2020, 1, 2020, 4, 4, 4), ("00000001", 2021, 2, 2021, 4, 3, 3)]
    split = {r.award_year: tuple(r)[1:] for r in periods.ffel_direct_split(spark, landing_dir).collect()}
    assert split[2019] == ("AL", 20, 60, 0.75) and split[None] == ("AL", 30, 30, 0.5)
    assert {r.quarter: r.path for r in periods.settle_period_figures(spark, landing_dir).where("award_year = 2019").collect()} == {4: "b"}


def test_runs_add_each_workbook_once(spark, odd_dir, tmp_path):
    report = landings.incremental_workbook_intake(spark, odd_dir, str(tmp_path)).orderBy("run_month").collect()
    status = rules.status(*rules.load(odd_dir)[:2])
    assert sum(r.new_files for r in report) == sum(s != "ignored" for s in status.values())
    assert sum(r.unreadable_files for r in report) == sum(s in ("unreadable", "empty") for s in status.values())
    table = landings.read_clean_table(spark, str(tmp_path))
    fields = [f for f in RECORD_FIELDS if f not in ("processed_timestamp", "source_files_count")]
    whole = intake.clean_workbooks(spark, odd_dir)
    assert Counter(map(tuple, table.select(*fields).collect())) == Counter(map(tuple, whole.select(*fields).collect()))
    assert report[-1].records_total == table.count() == sum(r.records_added for r in report)
    assert landings.incremental_workbook_intake(spark, odd_dir, str(tmp_path)).orderBy("run_month").collect() == report


def test_a_run_that_died_before_its_ledger_is_made_good(spark, landing, tmp_path, monkeypatch):
    files, grid, vocabulary = landing
    landings.take_in(files.where("path < 'b'"), grid, vocabulary, str(tmp_path), "1")
    write = landings.write_new_version

    def dies(df, root):
        if root.endswith("ledger"):
            raise OSError("lost")
        return write(df, root)

    monkeypatch.setattr(landings, "write_new_version", dies)
    with pytest.raises(OSError):
        landings.take_in(files, grid, vocabulary, str(tmp_path), "2")
    assert landings.read_clean_table(spark, str(tmp_path)).count() == 2
    monkeypatch.undo()
    for _ in range(2):
        landings.take_in(files, grid, vocabulary, str(tmp_path), "2")
    assert {tuple(r) for r in landings.run_report(spark, str(tmp_path)).collect()} == {("1", 1, 0, 2, 2), ("2", 4, 0, 8, 10)}
