"""Offset checks of the topic against DuckDB statements."""

import pytest


def test_late_messages_across_partitions(spark):
    """Running maxima carry across range-partition borders."""
    from loanflow.operators.ordinals import with_prior_max
    rows = [(p, o, (o * 7919) % 1000) for p in (0, 1) for o in range(400)]
    df = spark.createDataFrame(rows, "partition int, offset long, ts long")
    got = {(r.partition, r.offset): r.prior_max for r in with_prior_max(df, ["partition"], "offset", "ts",
                                                                       num_partitions=7).collect()}
    for p in (0, 1):
        best = None
        for o in range(400):
            assert got[(p, o)] == best
            v = (o * 7919) % 1000
            best = v if best is None else max(best, v)
