"""Shared fixtures: one local Spark session and the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; ``odd`` beside them holds a small
copy of the tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from loanflow.session import build_session


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="loanflow-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="loanflow-tests-"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")


def _odd_dir() -> str:
    return os.path.join(os.path.dirname(_data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(_data_root(), "odd")) else os.path.join(_data_root(), "odd")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = _odd_dir()
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def table_folders():
    """The folders each comparison runs on: the smallest scale and the odd rows."""
    folders = [os.path.join(_data_root(), "sf0.001")]
    if os.path.isdir(_odd_dir()):
        folders.append(_odd_dir())
    return folders
