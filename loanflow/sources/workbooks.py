"""Decoding workbook files into the sheet grid ``(file, row_idx, cells, error)``.

The landing folder is read with Spark's ``binaryFile`` source (one row per
file, split across tasks), and each task decodes its files with
``mapInPandas``.  A workbook cannot be split, so one file must fit in a
task's memory; it is decoded whole before any row is emitted, so a file
that fails yields exactly one error row and no partial rows, and the run
goes on with the others.

Decoders take the file's bytes and return its first sheet as a list of rows
(lists of cell text, ``None`` for a blank cell).  ``excel_decoder`` needs an
Excel reader for pandas (``xlrd`` or ``openpyxl``); ``delimited_decoder``
reads the same layout written as delimited text.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRID_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

Decoder = Callable[[bytes], list[list[str | None]]]


def _cell_text(value) -> str | None:
    """A cell as text: blanks as None, whole numbers without a trailing '.0'."""
    if value is None or (isinstance(value, float) and value != value):
        return None
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    text = str(value)
    return text if text != "" else None


def delimited_decoder(delimiter: str = ",") -> Decoder:
    """Decodes a sheet written as delimited UTF-8 text; empty fields are blank cells."""

    def decode(content: bytes) -> list[list[str | None]]:
        reader = csv.reader(io.StringIO(content.decode("utf-8")), delimiter=delimiter)
        return [[c if c != "" else None for c in row] for row in reader]

    return decode


def excel_decoder(content: bytes) -> list[list[str | None]]:
    """Decodes the first sheet of an Excel workbook with pandas (needs xlrd or openpyxl)."""
    sheet = pd.read_excel(io.BytesIO(content), sheet_name=0, header=None, dtype=object)
    return [[_cell_text(v) for v in row] for row in sheet.itertuples(index=False, name=None)]


def _decode_batches(decoder: Decoder):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = decoder(bytes(content))
                except Exception as exc:
                    out.append((path, None, None, f"{type(exc).__name__}: {exc}"))
                    continue
                out.extend((path, i, row, None) for i, row in enumerate(rows))
            yield pd.DataFrame(out, columns=["file", "row_idx", "cells", "error"])

    return run


def decode_workbooks(files: DataFrame, decoder: Decoder) -> DataFrame:
    """The grid of every file in ``files`` (``path``, ``content``), one error row per failure."""
    return files.select("path", "content").mapInPandas(_decode_batches(decoder), GRID_SCHEMA)


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*.xls",
                        decoder: Decoder = excel_decoder) -> tuple[DataFrame, DataFrame]:
    """``(listing, grid)`` of a landing folder: the matching files (path, file_name,
    size_bytes, modified_at) and their decoded grid.

    ``binaryFile`` skips zero-byte files, so the listing counts files as the
    run does only where none are empty.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    listing = raw.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
                         F.col("length").alias("size_bytes"),
                         F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
    return listing, decode_workbooks(raw, decoder)
