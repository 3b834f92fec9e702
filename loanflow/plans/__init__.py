"""Runnable jobs: each takes ``(spark, folder)``, reads the project's tables
from the folder and returns its result as a DataFrame.

Some jobs carry a DuckDB statement of their result (a ``.sql`` file beside
the job's module) that the test suite checks the Spark plan against.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The DuckDB statement ``{name}.sql`` stored in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
