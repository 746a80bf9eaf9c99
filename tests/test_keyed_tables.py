"""Tests for tables that support lookups and upserts by key."""

import random

import pytest

from ordermart.sources import files, keyed
from ordermart.sources.keyed import MergedTable, SegmentedTable
from ordermart.sources.store import TableStore
from tests.support import assert_same_rows, frame

COLUMNS = {"key": "string", "n": "int"}
SCHEMA = "key string, n int"


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 8)


def test_append_is_idempotent_and_compacts_segments(spark, tmp_path):
    table, expected = (
        SegmentedTable(TableStore(spark, tmp_path), "log", COLUMNS, "key"),
        [],
    )
    for batch_id in range(6):
        rows = [(key, batch_id) for key in ("a", None, f"k{batch_id}")]
        for _ in range(1 + (batch_id == 3)):
            table.append(frame(spark, SCHEMA, rows), batch_id)
        expected += rows
        assert_same_rows(table.read(batch_id + 1), expected)
    assert len(table.segments(6)) == 2
    lookup_keys_df = frame(spark, "key string", zip([None, "k1", "absent"]))
    assert_same_rows(
        table.matching(6, lookup_keys_df),
        [row for row in expected if row[0] in (None, "k1")],
    )


def test_upserts_are_atomic_and_survive_compaction(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    table = MergedTable(TableStore(spark, tmp_path), "rows", COLUMNS, "key")
    expected = [(key, 0) for key in [None, *map(str, range(19))]]
    table.create(frame(spark, SCHEMA, expected), len(expected))
    for batch_id in range(1, 6):
        rows = [(str(rng.randrange(25)), batch_id) for _ in range(3)]
        if batch_id == 2:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(files.AtomicValue, "write", lambda *_: 1 / 0)
                table.replace_keys(frame(spark, SCHEMA, rows))
            assert_same_rows(table.read(), expected)
        table.replace_keys(frame(spark, SCHEMA, rows))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(table.read(), expected)
    assert any("base_1" in file for file in table.read().inputFiles())
