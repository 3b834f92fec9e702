"""Lake totals against DuckDB statements of the same results."""

import pytest

from loanflow.plans import sql_text
from loanflow.plans.lake import linkage, totals

from .compare import assert_same
from .conftest import table_folders

NAMES = [
    "state_loan_totals", "state_totals_by_run", "program_totals_by_state", "national_program_totals",
    "school_type_totals_by_state", "school_totals", "top_schools_per_state", "state_share_of_national",
    "average_loan_size_by_program_state", "disbursement_gap_by_state", "state_outlier_schools",
    "state_program_rollup",
]


@pytest.mark.parametrize("folder", table_folders())
def test_entities_match_duckdb(spark, folder):
    df = linkage.school_entity_resolution(spark, folder)
    assert_same(df, folder, sql_text("loanflow.plans.lake", "school_entity_resolution"))
