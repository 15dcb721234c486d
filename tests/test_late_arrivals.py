"""Tests for late data: rows delivered after rows with a later arrival timestamp."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from gaugeline.functions.times import SECOND
from gaugeline.streaming import alerts, joins, monitors, reports
from tests import made_up
from tests.comparison import assert_rows_equal
from tests.made_up import at, deliver, naive

NO_SLACK = {"clock_slack": 0 * SECOND}


def lines(*rows):
    """Build a table of input lines from ``(seq, seconds, line)`` tuples."""
    return made_up.table(
        made_up.LINES_SCHEMA, ((seq, at(seconds), line) for seq, seconds, line in rows)
    )


def run_per_delivery(new_job, base_dir, run_job, *batches, **options):
    for batch_index, rows in enumerate(batches):
        run_job(
            new_job(**options),
            deliver(
                made_up.make_readings(rows, first=10 * batch_index), base_dir / "feed"
            ),
        )
    return new_job()


def test_late_rows_are_counted_in_original_window(new_job, tmp_path):
    batches = [("a", 1, 1.0), ("a", 61, 1.0)], [("straggler", 59, 1.0), ("a", 58, 1.0)]
    job = run_per_delivery(new_job, tmp_path, reports.report_sensor_counts, *batches)
    assert_rows_equal(
        job.read("report").drop("window_end"), [(naive(0), 2), (naive(60), 1)]
    )


def test_late_rows_extend_and_merge_stored_sessions(new_job, tmp_path):
    batches = (
        [("a", 10, 1.0), ("a", 16, 5.0), ("a", 90, 2.0)],
        [("a", 13, 3.0)],
        [("a", 7, 4.0)],
    )
    job = run_per_delivery(new_job, tmp_path, reports.report_sessions, *batches)
    assert_rows_equal(
        job.read("report").drop("id", "ts"),
        [(naive(7), naive(19), 5.0), (naive(90), naive(93), 2.0)],
    )


def test_row_for_finalized_window_is_routed_to_late_output_unchanged(new_job, tmp_path):
    for is_last, rows in (
        (False, [(1, 1, "a,0,1"), (2, 15, "a,0,2")]),
        (True, [(3, 9, "a,0,9"), (4, 11, "a,0,7")]),
    ):
        reports.report_window_peaks(
            new_job(input_ends=is_last, **NO_SLACK),
            deliver(lines(*rows), tmp_path / "feed"),
        )
    assert_rows_equal(new_job().read("report").select("vc"), [(1.0,), (7.0,)])
    assert_rows_equal(new_job().read("late"), [(3, naive(9), "a", 0, 9.0)])


def test_followup_keeps_scheduled_time_or_is_reported_late(new_job, tmp_path):
    batches = [("a", 61, 1.0)], [("a", 59, 1.0), ("a", 50, 1.0), ("a", 65, 1.0)]
    job = run_per_delivery(
        new_job, tmp_path, alerts.send_followups, *batches, **NO_SLACK
    )
    assert_rows_equal(
        job.read("readings").select("arrived_at"), zip(map(naive, (50, 59, 61, 65)))
    )
    assert_rows_equal(job.read("notices"), [("a", naive(64))])
    assert_rows_equal(job.read("late").select("arrived_at"), [(naive(50),)])


@pytest.mark.parametrize(
    ("monitor", "key"),
    [(monitors.monitor_global_rule, ""), (monitors.monitor_sensor_rules, "a,")],
)
def test_late_reading_uses_rule_as_of_arrival_time(new_job, tmp_path, monitor, key):
    readings = [
        [(1, 61, "a,0,35")],
        [(2, 59, "a,0,35"), (3, 5, "a,0,35")],
        [(4, 70, "a,0,35")],
    ]
    rules = [
        [(1, 10, f"{key}20"), (2, 60, f"{key}40"), (3, 99, f"{key}1")],
        [(4, 8, f"{key}10")],
        [],
    ]
    for batch in range(3):
        feeds = deliver(lines(*readings[batch]), tmp_path / "lines"), deliver(
            lines(*rules[batch]), tmp_path / "rules"
        )
        monitor(new_job(input_ends=batch == 2, **NO_SLACK), *feeds)
    assert_rows_equal(
        new_job().read("alert").select("seq", "threshold"), [(2, 20.0), (3, 30.0)]
    )
    assert_rows_equal(
        new_job().read("ok").select("seq", "threshold"), [(1, 40.0), (4, 40.0)]
    )
    assert_rows_equal(
        new_job().read("late").select("seq", "arrived_at"), [(4, naive(8))]
    )


def test_interval_join_routes_late_line_to_late_output(new_job, tmp_path):
    for is_last, readings, tags in (
        (False, [(1, 61, "a,9,1")], [(1, 61, "a,9,x")]),
        (True, [(2, 59, "a,9,2")], []),
    ):
        feeds = deliver(lines(*readings), tmp_path / "lines"), deliver(
            lines(*tags), tmp_path / "tags"
        )
        joins.join_tags_by_interval(new_job(input_ends=is_last, **NO_SLACK), *feeds)
    assert_rows_equal(
        new_job().read("pairs").select("reading_seq", "tag_seq"), [(1, 1)]
    )
    assert_rows_equal(
        new_job().read("late").select("feed", "seq", "arrived_at"),
        [("reading", 2, naive(59))],
    )


def test_readings_buffered_for_idle_rule_feed_are_written_once(new_job, tmp_path):
    rules = deliver(lines((1, 0, "20")), tmp_path / "rules")
    for first_seq in (10, 20, 30):
        feed = deliver(made_up.lines(["a,0,25"] * 10, first_seq), tmp_path / "lines")
        monitors.monitor_global_rule(new_job(**NO_SLACK), feed, rules)
    buffer_files = (tmp_path / "job" / "state" / "tables" / "waiting").rglob(
        "*.parquet"
    )
    assert sum(pq.read_metadata(file).num_rows for file in buffer_files) == 31
    monitors.monitor_global_rule(new_job(input_ends=True), feed, rules)
    assert new_job().read("alert").count() == 30
