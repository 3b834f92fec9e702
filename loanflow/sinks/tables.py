"""SQL table sinks: the serving table as a catalog table or over JDBC.

A catalog table keeps its files at an explicit location, so any engine that
reads the catalog can query it; the JDBC variant writes the same rows to an
external database (PostgreSQL in production) when a URL is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .files import write_new_version


def replace_table(df: DataFrame, table: str, root: str) -> int:
    """Replaces ``table`` by ``df``'s rows and schema, in a new folder under ``root``.

    The rows are written first, so a failed write leaves the old table.  The
    table is external: dropping it removes only its definition, and the new
    definition points at the new folder.  Returns the row count read back.
    """
    spark = df.sparkSession
    location = write_new_version(df, root)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=location, source="parquet", schema=df.schema)
    return spark.table(table).count()


def append_table(df: DataFrame, table: str, location: str) -> None:
    """Appends ``df`` to ``table``, creating it at ``location`` on first use."""
    df.write.mode("append").option("path", location).saveAsTable(table)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> int:
    """Drops and reloads a database table over JDBC; returns the rows read back.

    Column types follow the DataFrame schema; reads turn predicate pushdown
    off so string comparisons are evaluated by Spark on every dialect.
    """
    df.write.mode("overwrite").jdbc(url, table, properties=properties)
    back = df.sparkSession.read.option("pushDownPredicate", "false").jdbc(url, table, properties=properties)
    return back.count()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000) -> None:
    """Appends ``df`` to a database table in batched inserts."""
    df.write.mode("append").option("batchsize", str(batch_size)).jdbc(url, table, properties=properties)
