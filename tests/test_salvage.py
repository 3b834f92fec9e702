"""Records recovered from rejected messages, and backlogs taken in several steps."""

import pytest

from loanflow.plans import salvage
from loanflow.schema import MESSAGE_SCHEMA


@pytest.mark.parametrize("value, positions", [
    (b'[{"a":1},5,{"b":[{}]},null,{"c"', [0, 2]), (b' [ {"a":NaN} , [{}], {"b":"\xff"}]', [0]), (b'[{"a":1}] more', [0]),
    (b'[{"a":1}{"b":2}]', [0]), (b'[{"a":Infinity},{"b":1}]', []), (b'[{"a":1},]', [0]), (b'{"a":1', []), (b"", []), (b"[", []), (b"[]x", []),
    (b'[01,{"a":1}]', []), (b"[" * 100_000, [])])
def test_objects_that_are_complete(value, positions):
    """Payloads made up for the test."""
    assert [at for at, _ in salvage.intact_objects(value)] == positions


def test_recovered_records_are_typed_and_added_once(spark, tmp_path):
    # Payloads made up for the test: the first is valid, the others are cut off, mixed, or no array.
    values = [b'[{"ope_id":1}]', b'[{"nan_ope_id":2.0,"zip_code":"02115"},{"ope_id":3},{"ope', b'[7,{"ope_id":4,"source_files_count":1e-7}]', b"oops", None]
    rows = [("t", 0, i, None, 0, None, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    root = f"{tmp_path}/salvaged"
    for _ in range(2):
        got = salvage.add_salvaged(messages, root).orderBy("offset", "position")
        assert [(r.offset, r.position, r.ope_id, r.zip_code, r.source_files_count) for r in got.collect()] == [
            (1, 0, "00000002", "02115", None), (1, 1, "00000003", None, None), (2, 1, "00000004", None, None)]
    more = spark.createDataFrame([("t", 1, 0, None, 0, None, b'[{"ope_id":5},1]')], MESSAGE_SCHEMA)
    assert salvage.add_salvaged(messages.unionByName(more), root).count() == 4
