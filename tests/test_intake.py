"""Workbook intake jobs against the plain-Python statement of the rules."""

from collections import Counter
from decimal import Decimal

import pytest

from loanflow.plans import intake

from . import intake_rules as rules
from .conftest import table_folders

FOLDERS = table_folders()


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_selection_status_and_rejects(spark, folder):
    files, rows, _ = rules.load(folder)
    st = rules.status(files, rows)
    sel = intake.select_workbook_files(spark, folder).collect()
    expected = sorted((f["file_name"], f["path"]) for f in files if f["file_name"].endswith(".xls"))
    assert [(r.file_name, r.path) for r in sorted(sel, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in sel) == list(range(len(expected)))
    assert {r.source_files_count for r in sel} == {len(expected)}
    report = {r.path: r.status for r in intake.file_intake_report(spark, folder).collect()}
    assert report == st
    rejects = {r.path: r.reason for r in intake.reject_unreadable_files(spark, folder).collect()}
    assert rejects == {p: ("decode_error" if s == "unreadable" else "no_rows")
                       for p, s in st.items() if s in ("unreadable", "empty")}


@pytest.mark.parametrize("folder", FOLDERS)
def test_headers_and_names(spark, folder):
    readable, _, vocab, _ = rules.readable_grids(folder)
    known = rules.vocabulary_names(vocab)
    expected_labels, expected_names = {}, {}
    for path, grid in readable.items():
        labels = rules.labels(grid)
        for i, (label, name) in enumerate(zip(labels, rules.names(labels, known))):
            expected_labels[(path, i)] = label
            expected_names[(path, i)] = name
    got = {(r.path, r.position): r.label for r in intake.flatten_sheet_headers(spark, folder).collect()}
    assert got == expected_labels
    got = {(r.path, r.position): r.name for r in intake.standardize_column_names(spark, folder).collect()}
    assert got == expected_names
    layouts = Counter(tuple(expected_names[(p, i)] for i in range(len(rules.labels(g)))) for p, g in readable.items())
    catalog = {tuple(r.names): r.file_count for r in intake.sheet_layout_catalog(spark, folder).collect()}
    assert catalog == dict(layouts)
    freq = Counter(label for label in expected_labels.values() if label is not None)
    got = {r.label: r.occurrences for r in intake.header_label_frequency(spark, folder).collect()}
    assert got == dict(freq)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cells_and_ordinals(spark, folder):
    readable, names_of, _, _ = rules.readable_grids(folder)
    ident, measures, order = {}, {}, []
    for path, grid in readable.items():
        width = len(grid.get(5) or [])
        for i, cells in rules.body(grid):
            def cell(k):
                return cells[k] if k < len(cells) else None
            ident[(path, i)] = (rules.pad_id(cell(0)), rules.norm(cell(1)), rules.norm(cell(2)), cell(3),
                                rules.norm(cell(4)))
            for k in range(5, width):
                measures[(path, i, k)] = rules.number(cell(k))
            order.append((names_of[path], path, i))
    got = {(r.path, r.row_idx): (r.ope_id, r.school_name, r.state_code, r.zip_code, r.school_type)
           for r in intake.normalize_identity_cells(spark, folder).collect()}
    assert got == ident
    got = {(r.path, r.row_idx, r.position): r.value for r in intake.parse_measure_cells(spark, folder).collect()}
    assert got.keys() == measures.keys()
    assert all(Decimal(got[k]) == measures[k] for k in got)
    got = {(r.path, r.row_idx): r.ordinal for r in intake.number_rows_in_file_order(spark, folder).collect()}
    assert got == {(p, i): n for n, (_, p, i) in enumerate(sorted(order))}


@pytest.mark.parametrize("folder", FOLDERS)
def test_footer_reconciliation(spark, folder):
    readable, _, _, _ = rules.readable_grids(folder)
    expected = {}
    for path, grid in readable.items():
        rows = rules.body(grid)
        footers = [i for i, cells in rows if len(cells) > 1 and cells[1] is not None
                   and cells[1].strip().lower() == "totals"]
        width = len(grid.get(5) or [])
        if not footers or width <= 5:
            continue
        last = max(footers)
        for k in range(5, width):
            foot = sum((rules.number(c[k] if k < len(c) else None) for i, c in rows if i == last), Decimal(0))
            rest = sum((rules.number(c[k] if k < len(c) else None) for i, c in rows if i != last), Decimal(0))
            expected[(path, k)] = (foot, rest, foot - rest == 0)
    got = {(r.path, r.position): (Decimal(r.footer_value), Decimal(r.body_sum), r.matches)
           for r in intake.reconcile_sheet_footer_totals(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_workbooks(spark, folder):
    expected = rules.cleaned(folder)
    df = intake.clean_workbooks(spark, folder)
    assert len(df.columns) == 27
    got = [tuple(r)[:25] + (r.source_files_count,) for r in df.collect()]
    assert Counter(got) == Counter(expected)
    assert df.select("processed_timestamp").distinct().count() == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_union_keeps_every_body_row(spark, folder):
    readable, _, vocab, _ = rules.readable_grids(folder)
    known = rules.vocabulary_names(vocab)
    df = intake.union_workbooks_by_name(spark, folder)
    all_names = set()
    for grid in readable.values():
        all_names.update(rules.names(rules.labels(grid), known))
    assert set(df.columns) == all_names | {"path", "row_idx"}
    assert df.count() == sum(len(rules.body(g)) for g in readable.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_stage_counts(spark, folder):
    files, rows, _ = rules.load(folder)
    st = rules.status(files, rows)
    readable, _, _, _ = rules.readable_grids(folder)
    got = {r.stage: r.row_count for r in intake.count_rows_by_stage(spark, folder).collect()}
    assert got["landing_files"] == len(files)
    assert got["counted_files"] == sum(1 for s in st.values() if s != "ignored")
    assert got["unreadable_files"] == sum(1 for s in st.values() if s in ("unreadable", "empty"))
    assert got["body_rows"] == sum(len(rules.body(g)) for g in readable.values())


def test_award_periods_and_manifest(spark, small_dir):
    import re
    _, rows, _ = rules.load(small_dir)
    readable, _, _, _ = rules.readable_grids(small_dir)
    periods = {}
    for path, grid in readable.items():
        for i in range(4):
            text = " ".join(c for c in (grid.get(i) or []) if c is not None)
            m = re.search(r"Award Year ([0-9]{4}-[0-9]{4}),? Quarter ([0-9])", text)
            if m:
                periods.setdefault(path, (m.group(1), int(m.group(2))))
    got = intake.award_period_state_totals(spark, small_dir).collect()
    expected_records = sum(1 for p in periods for _, cells in rules.body(readable[p])
                           if rules.norm(cells[2] if len(cells) > 2 else None))
    assert sum(r.records for r in got) == expected_records
    assert {(r.award_year, r.quarter) for r in got} <= set(periods.values())
    manifest = intake.cleaning_manifest(spark, small_dir).orderBy("position").collect()
    from loanflow.schema import RECORD_SCHEMA
    assert [(r.name, r.type) for r in manifest] == [(f.name, f.dataType.simpleString()) for f in RECORD_SCHEMA.fields]
