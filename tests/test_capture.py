"""Tests for snapshot-based change data capture (CDC)."""

from __future__ import annotations

import pytest

from gaugeline.operators.json_parsing import parse_changes
from gaugeline.sinks.parquet import ParquetTable
from gaugeline.sources.capture import capture_changes
from gaugeline.streaming.upserts import mirror_rules
from tests import made_up
from tests.comparison import assert_rows_equal

SNAPSHOTS = [
    [("kept", 1, 1.0), ("changed", 1, None), ("removed", 1, 3.0)],
    [("kept", 1, 1.0), ("changed", 1, 2.0), ("added", 2, None)],
    [("kept", 1, 1.0), ("changed", 1, 2.0), ("added", 2, None)],
    [("removed", 3, 4.0)],
]


def capture_snapshot(spark, tmp_path, index):
    table_path = made_up.deliver(
        made_up.table(made_up.SENSORS_SCHEMA, SNAPSHOTS[index]),
        tmp_path / f"table-{index}",
    )
    return capture_changes(spark, table_path, str(tmp_path / "captured"))


def test_applying_captured_changes_reproduces_each_snapshot(spark, new_job, tmp_path):
    for index, snapshot in enumerate(SNAPSHOTS):
        changes_df = capture_snapshot(spark, tmp_path, index)
        mirror_rules(new_job(), str(tmp_path / "captured" / "changes"))
        assert_rows_equal(
            new_job().read("rules").drop("last_seq"),
            [(sensor, level) for sensor, _, level in snapshot],
        )
    assert_rows_equal(changes_df.select("seq"), [(seq,) for seq in range(1, 11)])
    assert_rows_equal(
        parse_changes(changes_df).groupBy("op").count(),
        [("r", 3), ("c", 2), ("u", 1), ("d", 4)],
    )


def test_next_capture_recovers_from_failure_after_snapshot_write(
    spark, tmp_path, monkeypatch
):
    def failing_append(*_):
        raise RuntimeError("made-up crash")

    capture_snapshot(spark, tmp_path, 0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ParquetTable, "append", failing_append)
        capture_snapshot(spark, tmp_path, 1)
    assert capture_snapshot(spark, tmp_path, 2).count() == 6
