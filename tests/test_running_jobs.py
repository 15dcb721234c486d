"""Tests for starting offsets, clocks, idle feeds and other time-dependent streaming behaviour."""

from __future__ import annotations

import os
import time
from contextlib import contextmanager
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions.times import HOUR, SECOND
from gaugeline.session import temporary_settings
from gaugeline.sinks.base import Sink
from gaugeline.sinks.parquet import ParquetTable
from gaugeline.sources.feeds import FolderFeed, KafkaFeed, decode_records
from gaugeline.streaming import (
    alerts,
    event_time,
    ingest,
    joins,
    landing,
    monitors,
    reports,
    traces,
)
from gaugeline.streaming.clock import Clock, ClockLog
from gaugeline.streaming.job import Job
from tests import made_up
from tests.comparison import assert_rows_equal, collect_rows
from tests.crashes import delete_last_commit
from tests.made_up import at, deliver, naive

TRIGGER_INTERVAL = SECOND / 5


@contextmanager
def running(query):
    try:
        yield
        assert query.exception() is None
    finally:
        query.stop()


def wait_for_rows(job, output_name, min_rows=1):
    """Poll a running job's output until it has at least ``min_rows`` rows, then return them."""
    deadline = time.monotonic() + 120
    while time.monotonic() < deadline:
        try:
            if len(rows := job.read(output_name).collect()) >= min_rows:
                return rows
        except FileNotFoundError:
            pass
        time.sleep(0.3)
    raise TimeoutError(f"{output_name} did not get {min_rows} rows")


def seconds_since_start():
    return (datetime.now(UTC) - made_up.START).total_seconds()


def test_starting_from_latest_skips_only_preexisting_files(new_job, tmp_path):
    feed = FolderFeed(
        deliver(made_up.lines(["old,1,1"]), tmp_path / "feed"), start="latest"
    )
    for seq in (2, 3):
        ingest.ingest_readings(new_job(), feed)
        deliver(made_up.lines([f"new,{seq},1"], seq), tmp_path / "feed")
    ingest.ingest_readings(new_job(), feed)
    assert_rows_equal(new_job().read("readings").select("seq"), [(2,), (3,)])


def test_rejects_existing_output_without_checkpoint(spark, new_job, tmp_path):
    ingest.ingest_readings(
        new_job(), deliver(made_up.lines(["a,1,1"]), tmp_path / "feed")
    )
    with pytest.raises(ValueError, match="no restart state"):
        Job(spark, str(tmp_path / "job" / "output"), str(tmp_path / "other-state"))


def test_open_windows_are_emitted_once_at_end_of_input(new_job, tmp_path):
    for second in (1, 9, 12):
        deliver(made_up.lines([f"a,0,{second}"], second), tmp_path / "feed")
        time.sleep(0.01)
    feed = FolderFeed(str(tmp_path / "feed"), max_files_per_batch=1)
    reports.report_window_peaks(new_job("unpromised"), feed)
    assert new_job("unpromised").read("report").isEmpty()
    reports.report_window_peaks(new_job(clock_slack=0 * SECOND), feed)
    assert_rows_equal(new_job().read("report").select("vc"), [(9.0,)])
    for _ in range(2):
        reports.report_window_peaks(new_job(input_ends=True), feed)
        assert_rows_equal(new_job().read("report").select("vc"), [(9.0,), (12.0,)])


def test_rejects_new_rows_after_end_of_input(new_job, tmp_path):
    reports.report_window_peaks(
        new_job(input_ends=True), deliver(made_up.lines(["a,0,1"]), tmp_path / "feed")
    )
    with pytest.raises(PySparkException, match="declared to end"):
        reports.report_window_peaks(
            new_job(input_ends=True),
            deliver(made_up.lines(["a,0,2"], 2), tmp_path / "feed"),
        )
    assert_rows_equal(new_job().read("report").select("vc"), [(1.0,)])


def test_ingests_new_file_with_old_modification_time(new_job, tmp_path):
    (tmp_path / "texts").mkdir()
    for seq, age_in_days in ((1, 0), (2, 30)):
        deliver(made_up.lines(["a,0,1"], seq), tmp_path / "feed")
        (tmp_path / "texts" / f"{seq}.txt").write_text("note")
        for dir_name in ("feed", "texts"):
            os.utime(
                max((tmp_path / dir_name).iterdir()),
                (0, time.time() - age_in_days * 86_400),
            )
        ingest.ingest_readings(new_job(), str(tmp_path / "feed"))
        landing.land_text_files(new_job("texts-job"), str(tmp_path / "texts"))
    assert (
        new_job().read("readings").count()
        == new_job("texts-job").read("lines").count()
        == 2
    )


@pytest.mark.parametrize("failing", ["append", "upsert"])
def test_recovers_from_crash_between_output_and_state_writes(
    new_job, tmp_path, monkeypatch, failing
):
    def crash(*_):
        raise RuntimeError("made-up crash")

    feed = deliver(made_up.make_readings([("a", 1, 1.0)]), tmp_path / "feed")
    traces.trace_readings(new_job(), feed)
    deliver(made_up.make_readings([("a", 2, 2.0)], first=2), tmp_path / "feed")
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up crash"
    ):
        patch.setattr(ParquetTable, failing, crash)
        traces.trace_readings(new_job(), feed)
    deliver(made_up.make_readings([("a", 3, 4.0)], first=3), tmp_path / "feed")
    traces.trace_readings(new_job(), feed)
    assert_rows_equal(
        new_job().read("trace").select("seq", "vc"), [(1, 1.0), (2, 3.0), (3, 7.0)]
    )


def test_window_times_out_when_feed_is_idle(new_job, tmp_path):
    event_time_s = seconds_since_start() - 15
    feed = deliver(made_up.make_readings([("a", event_time_s, 1.5)]), tmp_path / "feed")
    job = new_job(interval=TRIGGER_INTERVAL, max_delay=SECOND)
    with running(event_time.sum_with_idle_close(job, feed, idle=2 * SECOND)):
        (window,) = wait_for_rows(job, "windows")
    assert (window.vc, window.closed_by) == (1.5, "timeout")

    deliver(
        made_up.make_readings([("a", event_time_s, 2.0)], first=2), tmp_path / "feed"
    )
    event_time.sum_with_idle_close(new_job(), feed, idle=2 * SECOND)
    assert_rows_equal(job.read("windows").select("vc", "closed_by"), [(3.5, "timeout")])


def test_replaying_empty_batch_after_downtime_does_not_skip_backlog(
    new_job, tmp_path, monkeypatch
):
    def crash(*_):
        raise RuntimeError("made-up crash")

    feed = deliver(made_up.make_readings([]), tmp_path / "feed")
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up crash"
    ):
        patch.setattr(ClockLog, "record", crash)
        alerts.send_followups(new_job(max_delay=0 * SECOND), feed)
    backlog = made_up.make_readings([("a", seconds_since_start(), 1.0)])
    alerts.send_followups(
        new_job(max_delay=0 * SECOND), deliver(backlog, tmp_path / "feed")
    )
    assert_rows_equal(new_job().read("readings"), collect_rows(backlog))


def test_silence_alert_fires_when_entire_feed_is_idle(new_job, tmp_path):
    feed = deliver(
        made_up.make_readings([("a", seconds_since_start(), 7.0)]), tmp_path / "feed"
    )
    job = new_job(interval=TRIGGER_INTERVAL, max_delay=SECOND)
    with running(alerts.alert_on_silence(job, feed, patience=SECOND)):
        assert [
            (alert.id, alert.last_vc) for alert in wait_for_rows(job, "alerts")
        ] == [("a", 7.0)]


def test_idle_rule_feed_does_not_block_readings(new_job, tmp_path):
    rules_feed = deliver(made_up.lines(["20"]), tmp_path / "rules")
    readings_feed = deliver(made_up.lines(["a,1,25"], first=5), tmp_path / "lines")
    job = new_job(interval=TRIGGER_INTERVAL, max_delay=SECOND)
    with running(monitors.monitor_global_rule(job, readings_feed, rules_feed)):
        assert [alert.threshold for alert in wait_for_rows(job, "alert")] == [20.0]


@pytest.mark.parametrize(("max_age", "second_level"), [(0 * SECOND, 2.0), (HOUR, 1.0)])
def test_lookup_cache_refreshes_after_max_age(
    spark, new_job, tmp_path, max_age, second_level
):
    def write_lookup(level):
        spark.createDataFrame([("a", 0, level)], schemas.SENSORS).write.parquet(
            str(tmp_path / "table"), "overwrite"
        )

    write_lookup(1.0)
    feed = deliver(
        made_up.make_readings([("a", 1, 0.0), ("unknown", 1, 0.0)]), tmp_path / "feed"
    )
    job = new_job(interval=TRIGGER_INTERVAL)
    with running(
        joins.enrich_readings_live(job, feed, str(tmp_path / "table"), max_age)
    ):
        wait_for_rows(job, "readings")
        write_lookup(2.0)
        deliver(made_up.make_readings([("a", 2, 0.0)], first=3), tmp_path / "feed")
        enriched_rows = wait_for_rows(job, "readings", 2)
    assert_rows_equal(
        [(row.seq, row.stored_vc) for row in enriched_rows],
        [(1, 1.0), (3, second_level)],
    )


def test_clock_tracks_slowest_feed():
    def advance_clock(clock, quiet_until=None, ended=False, **arrivals):
        return clock.advanced(arrivals, slack=2, quiet_until=quiet_until, ended=ended)

    blocked_clock = advance_clock(Clock(), fast=50, slow=None)
    assert blocked_clock.now is None
    assert advance_clock(blocked_clock, fast=None, slow=20).now == 18
    assert advance_clock(blocked_clock, quiet_until=99, fast=60, slow=None).now == 58
    assert advance_clock(blocked_clock, ended=True, fast=None, slow=None).now == 51
    assert advance_clock(Clock(now=70), fast=50, slow=50).now == 70


def test_landing_text_files_assigns_sequence_numbers(spark, new_job, tmp_path):
    input_dir = tmp_path / "files"
    lines = [f"s{i % 3},{i},1.5" for i in range(3000)]
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("\n".join(lines[:2500]))
    (input_dir / "b.txt").write_text("\r\n".join(lines[2500:2900]))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        landing.land_text_files(new_job("landing"), str(input_dir))
    (input_dir / "c.txt").write_text("\n".join(lines[2900:]))
    delete_last_commit(tmp_path / "landing" / "state")
    landing.land_text_files(new_job("landing"), str(input_dir))
    assert_rows_equal(
        new_job("landing").read("lines").select("seq", "line"), enumerate(lines, 1)
    )

    ingest.ingest_readings(new_job(), str(tmp_path / "landing" / "output" / "lines"))
    assert new_job().read("readings").filter(
        F.col("seq") == F.col("ts") + 1
    ).count() == len(lines)


def test_partitions_are_merged_by_arrival_time(new_job, tmp_path):
    for rows in (
        [(90, at(1), "a"), (2, at(2), "b"), (91, at(2), "c")],
        [(3, at(3), "d")],
    ):
        landing.land_in_arrival_order(
            new_job(),
            deliver(made_up.table(made_up.LINES_SCHEMA, rows), tmp_path / "feed"),
        )
    assert_rows_equal(
        new_job().read("lines").select("seq", "line"), enumerate("abcd", 1)
    )


def test_rejects_sink_for_unknown_output(new_job, tmp_path):
    feed = deliver(made_up.lines(["a,1,1"]), tmp_path / "feed")
    with pytest.raises(PySparkException, match="but not"):
        ingest.ingest_readings(new_job(sinks={"reading": Sink()}), feed)


@pytest.mark.parametrize(("level_is_high", "main"), [(False, [3]), (True, [2, 3])])
def test_split_boundary_inclusivity_is_configurable(
    new_job, tmp_path, level_is_high, main
):
    feed = deliver(
        made_up.make_readings([("a", 1, 29.0), ("a", 2, 30.0), ("a", 3, 31.0)]),
        tmp_path / "feed",
    )
    ingest.split_by_level(new_job(), feed, level_is_high=level_is_high)
    assert_rows_equal(new_job().read("main").select("seq"), zip(main))
    assert_rows_equal(new_job().read("side").select("seq"), zip({1, 2, 3} - set(main)))


def test_decodes_kafka_records_into_feed_rows(spark):
    records = [(b"key", "é,kim,30".encode(), 1, 0, at(1)), (None, None, 0, 1, at(2))]
    df = spark.createDataFrame(
        records,
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    assert_rows_equal(
        decode_records(df, schemas.LINES),
        [(1, naive(1), "é,kim,30"), (65536, naive(2), None)],
    )
    assert_rows_equal(
        decode_records(df, schemas.PEOPLE),
        [("é", "kim", 30, naive(1)), (None, None, None, naive(2))],
    )


def test_kafka_reader_options():
    feed = KafkaFeed("broker:9092", "levels", "latest", max_records_per_batch=500)
    assert feed.is_throttled
    assert feed.reader_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "levels",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
