"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duck_rows(folder: str, sql: str):
    """Runs ``sql`` in DuckDB with every table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.{digits}g}"))
    if isinstance(v, Decimal):
        return (2, float(f"{float(v):.{digits}g}"))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, digits) for x in v))
    if isinstance(v, (datetime, date)):
        return (5, v.isoformat())
    if isinstance(v, dict):
        return (6, tuple(sorted((k, _norm(x, digits)) for k, x in v.items())))
    return (7, str(v))


def normalized(rows, digits=6):
    return sorted(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        if len(x) == 2 and x[0] == y[0] == 2 and isinstance(x[1], float):
            return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9)
        return all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, folder: str, sql: str, digits: int = 12) -> int:
    """Asserts equal column names and equal rows as multisets (floats to 12
    significant digits, and within a relative 1e-9 of each other)."""
    cols, expected = duck_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = normalized(got, digits), normalized(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
    return len(a)
