"""Physical plans: filters reach the scan, only needed columns are read, and
the flagship aggregation is partial before its single shuffle."""

import contextlib
import io

from loanflow.plans.lake import totals
from loanflow.sources.tables import loan_records


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_state_metrics_prunes_and_pushes_down(spark, small_dir):
    plan = _plan(totals.state_metrics(loan_records(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(state_code), Not(EqualTo(state_code,))]" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert read.count(":") == 5  # "ReadSchema:" plus four columns
    # One shuffle on the key; a round-robin exchange may spread a one-file input.
    assert plan.count("Arguments: hashpartitioning") == 1
    assert "partial_sum" in plan


def test_totals_by_state_read_only_needed_columns(spark, small_dir):
    plan = _plan(totals.disbursement_gap_by_state(spark, small_dir))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert "school_name" not in read and "recipients" not in read
