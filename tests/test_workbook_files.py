"""Decoding a landing folder, role-based cleaning and union by name, on small
files the test writes (all their content is made up for the test)."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.operators import workbooks as wb
from loanflow.plans.intake import cleaned_records
from loanflow.sources.tables import label_vocabulary
from loanflow.sources.workbooks import delimited_decoder, read_landing_folder

HEADER_TOP = ",,,,,FFEL SUBSIDIZED,,,,,FFEL UNSUBSIDIZED,,,,"
HEADER_SUB = ("OPE ID,School,State,Zip Code,School Type,Recipients,# of Loans Originated,$ of Loans Originated,"
              "# of Disbursements,$ of Disbursements,Recipients,# of Loans Originated,$ of Loans Originated,"
              "# of Disbursements,$ of Disbursements")


def _sheet(body):
    return "\n".join(["Invented report", "Award Year 2020-2021, Quarter 1", "", "note", HEADER_TOP, HEADER_SUB,
                      *body]) + "\n"


def test_landing_folder_to_clean_records(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(folder, "a.xls"), "w") as f:
        f.write(_sheet(['100200,North College, al ,35762,Public,"1,204",3,"$4,500,000",2,"$4,410,000",-,,(500),1,<10',
                        ",,,,,,,,,,,,,,",
                        ',Totals,,,,"1,204",3,"$4,500,000",2,"$4,410,000",0,0,500,1,10']))
    with open(os.path.join(folder, "b.xls"), "wb") as f:
        f.write(b"\xff\xfe not a sheet")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("ignored")
    listing, grid = read_landing_folder(spark, folder, decoder=delimited_decoder())
    assert sorted(r.file_name for r in listing.collect()) == ["a.xls", "b.xls"]
    errors = grid.where(F.col("error").isNotNull()).collect()
    assert len(errors) == 1 and errors[0].file.endswith("b.xls") and errors[0].cells is None
    at = datetime(2024, 1, 1, 0, 0, 0, 123456)
    rows = cleaned_records(spark, listing, grid, label_vocabulary(spark, small_dir), at).collect()
    assert len(rows) == 2
    school = [r for r in rows if r.ope_id == "00100200"][0]
    assert (school.school_name, school.state_code, school.school_type) == ("NORTH COLLEGE", "AL", "PUBLIC")
    assert school.subsidized_recipients == 1204 and school.subsidized_loans_originated_amount == 4500000
    assert school.unsubsidized_recipients == 0 and school.unsubsidized_loans_originated_amount == 500
    assert school.unsubsidized_disbursements_amount == 10 and school.grad_plus_recipients == 0
    assert school.source_files_count == 2 and school.processed_timestamp == at
    footer = [r for r in rows if r.ope_id is None][0]
    assert footer.school_name == "TOTALS" and footer.state_code is None


def test_role_cleaner_and_union(spark):
    a = spark.createDataFrame([("12", " ma\t", "$1,000", "x")], "ope_id string, state_code string, "
                              "other_disbursements string, county string")
    b = spark.createDataFrame([(7, "-")], "county int, other_disbursements string")
    u = wb.union_by_name([a, b])
    assert u.columns == ["ope_id", "state_code", "other_disbursements", "county"]
    assert dict(u.dtypes)["county"] == "string"
    cleaned = {(r[0], r[1], int(r[2]), int(r[3])) for r in wb.clean_cells(u).collect()}
    # "county" contains "count", so the name rule reads it as a measure too.
    assert cleaned == {("00000012", "MA", 1000, 0), (None, None, 0, 7)}


def test_naming_rules_on_made_up_labels(spark, small_dir):
    """Header labels made up for the test, one per naming rule."""
    labels = ["OPE ID", "State", "STATE", "FFEL SUBSIDIZED $ of Loans Originated", "FFEL PARENT PLUS_Recipients",
              "DIRECT GRAD PLUS.# of Disbursements", "Number of Loans", "Loans, number of", "# of Loans",
              "OTHER # of Disbursements", "OTHER $ of Disbursements", None, "---"]
    headers = spark.createDataFrame([("f", i, label, len(labels)) for i, label in enumerate(labels)],
                                    "file string, position int, label string, width int")
    named = {r.position: r.name for r in wb.standard_names(headers, label_vocabulary(spark, small_dir)).collect()}
    assert [named[i] for i in range(len(labels))] == [
        "ope_id", "state_code", "state", "subsidized_loans_originated_amount", "parent_plus_recipients",
        "direct_grad_plus_disbursements_count", "number_loans", "loans_count", "of_loans", "other_disbursements",
        "other_disbursements_2", "col_11", "col_12"]


def test_repeated_names_take_the_first_free_number(spark, small_dir):
    """Labels made up for the test, one of which looks like a numbered repeat."""
    labels = ["Foo", "Foo 2", "Foo", "Foo", "Foo 2"]
    headers = spark.createDataFrame([("f", i, label, 5) for i, label in enumerate(labels)],
                                    "file string, position int, label string, width int")
    named = wb.standard_names(headers, label_vocabulary(spark, small_dir))
    assert [r.name for r in named.orderBy("position").collect()] == ["foo", "foo_2", "foo_3", "foo_4", "foo_2_2"]
    assert len(wb.layout_maps(named).collect()[0].slots) == 5


def test_header_flattening_fills_merged_cells(spark):
    """Two header rows made up for the test: merged program cells and a label with a line break."""
    grid = spark.createDataFrame([
        ("f", 4, [None, None, "FFEL SUBSIDIZED", None, " DIRECT\nGRAD PLUS "], None),
        ("f", 5, ["OPE ID", "School", "Recipients", "# of Loans\tOriginated", None], None),
    ], "file string, row_idx long, cells array<string>, error string")
    got = {r.position: r.label for r in wb.flat_headers(grid).collect()}
    assert got == {0: "OPE ID", 1: "School", 2: "FFEL SUBSIDIZED Recipients",
                   3: "FFEL SUBSIDIZED # of Loans Originated", 4: "DIRECT GRAD PLUS # of Loans Originated"}
