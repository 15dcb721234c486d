"""Tests for the command-line interface. All lines, hosts and addresses are synthetic."""

from __future__ import annotations

import json
import shlex

import pytest
from pyspark.errors import PySparkException

from gaugeline import cli
from gaugeline.sinks.parquet import read_table
from gaugeline.sources.jdbc import JdbcTable
from tests import made_up
from tests.comparison import assert_rows_equal


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(shlex.split(command))


def test_runs_streaming_job(spark, run, tmp_path):
    feed = made_up.deliver(
        made_up.lines(["a,1,5", "a,2,7", "a,3,6"]), tmp_path / "feed"
    )
    run(
        f"report-window-peaks --lines {feed} --size 2 --output {tmp_path}/out --state {tmp_path}/state --input-ends"
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/out/report").select("ts", "vc"),
        [(1, 5.0), (3, 7.0)],
    )


def test_event_window_job_writes_to_console_sink(run, tmp_path):
    feed = made_up.deliver(
        made_up.make_readings([("a", 61, 1.0), ("straggler", 59, 2.0)]),
        tmp_path / "feed",
    )
    io_args = (
        f"--output {tmp_path}/out --state {tmp_path}/state --sink too_late=console"
    )
    run(f"divert-too-late --readings {feed} --windows 60,1,0 {io_args}")
    assert (tmp_path / "state" / "receipts" / "too_late-1").exists()
    assert not (tmp_path / "out").exists()


def test_queries_tables_declared_in_config_file(spark, run, tmp_path):
    feed = made_up.deliver(made_up.lines(["a,5", "a,7"]), tmp_path / "feed")
    table_config = {
        "levels": {"kind": "csv", "source": feed, "columns": "id string, vc int"}
    }
    (tmp_path / "tables.json").write_text(json.dumps(table_config))
    io_args = f"--tables {tmp_path}/tables.json --output {tmp_path}/out --state {tmp_path}/state"
    run(
        f"query-declared --statement 'SELECT id, max(vc) AS vc FROM levels GROUP BY id' --keys id {io_args}"
    )
    assert_rows_equal(read_table(spark, f"{tmp_path}/out/result"), [("a", 7)])


def test_counts_words_in_file_and_directory(spark, run, tmp_path):
    (tmp_path / "notes" / "march").mkdir(parents=True)
    (tmp_path / "notes" / "a.txt").write_text("flood  warning \n\n   \r\nflood")
    (tmp_path / "notes" / "march" / "b.txt").write_text("flood")
    for source, flood_count in (("notes/a.txt", 2), ("notes", 3)):
        run(f"count-words --files {tmp_path}/{source} --output {tmp_path}/counts")
        assert_rows_equal(
            read_table(spark, f"{tmp_path}/counts"),
            [("flood", flood_count), ("warning", 1), ("", 2)],
        )


def test_strict_validation_failure_writes_no_table(spark, run, tmp_path):
    feed = made_up.deliver(made_up.lines(["a,1,5", "a,2"]), tmp_path / "feed")
    with pytest.raises(PySparkException, match="Line 2: too_few_fields"):
        run(f"validate-readings --lines {feed} --output {tmp_path}/out --strict")
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/out/valid")


def test_exports_catalog_table(spark, run, tmp_path):
    spark.range(3).write.saveAsTable("gauges_to_export")
    run(f"export-table --table table:gauges_to_export --output {tmp_path}")
    assert_rows_equal(read_table(spark, str(tmp_path)), [(0,), (1,), (2,)])


def test_runs_predefined_query(spark, run, made_up_dir, tmp_path):
    run(
        f"run-query --name filter_exact_lines --data-dir {made_up_dir} --output {tmp_path}"
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path)).select("line").distinct(), [("flood",)]
    )


def test_parses_table_and_topic_locations():
    url = "jdbc:mysql://db/water"
    assert cli.parse_table(f"{url}#sensors#ts", {}) == JdbcTable(
        url, "sensors", {}, "ts"
    )
    assert cli.parse_table("/data/sensors", {}) == "/data/sensors"
    assert cli.parse_topic("kafka://one:9092,two:9092/levels") == (
        "one:9092,two:9092",
        "levels",
    )
    with pytest.raises(ValueError, match="Name the topic"):
        cli.parse_topic("kafka://one:9092")
