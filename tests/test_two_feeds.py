"""Tests that two-feed jobs parse each feed separately and avoid recomputation. Malformed lines are synthetic."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from gaugeline.functions.times import SECOND
from gaugeline.plans.salting import SaltGrid
from gaugeline.plans.sorted_list import MAX_EMBEDDED_SETTING
from gaugeline.session import temporary_settings
from gaugeline.streaming import joins, monitors
from gaugeline.streaming.batch import Batch
from tests import made_up
from tests.comparison import assert_rows_equal
from tests.made_up import at, deliver

JOBS = [
    (monitors.monitor_captured_rules, "rule_changes"),
    (monitors.monitor_sensor_rules, "sensor_rule_lines"),
    (joins.join_tags_by_window, "tag_lines"),
]


@pytest.fixture
def feed(tmp_path):
    """Return a function that appends ``(seq, seconds, line)`` rows to the named feed."""

    def append_to_feed(name, *rows):
        lines = made_up.table(
            made_up.LINES_SCHEMA,
            ((seq, at(seconds), line) for seq, seconds, line in rows),
        )
        return deliver(lines, tmp_path / name)

    return append_to_feed


def count_input_rows(query):
    """Sum the input rows of the query's file sources. Spark counts rows again each time a batch is scanned."""
    sources = [
        source for progress in query.recentProgress for source in progress.sources
    ]
    return sum(
        source.numInputRows
        for source in sources
        if source.description.startswith("FileStreamSource")
    )


def spy_on(target, method_name):
    return patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


@pytest.mark.parametrize(("run", "second"), JOBS)
def test_every_line_is_read_once(new_job, made_up_dir, run, second):
    feed_names = "reading_lines", second
    query = run(
        new_job(input_ends=True),
        *(f"{made_up_dir}/{name}.parquet" for name in feed_names),
    )
    assert count_input_rows(query) == sum(
        len(made_up.tables()[name]) for name in feed_names
    )


def test_rejected_lines_advance_clock(new_job, feed):
    readings_feed = feed("lines", *[(1, 5, "a,0,25")] * 2, (2, 9, None))
    rules_feed = feed("rules", (1, 1, "a,20"), (2, 9, "a,high"))
    monitors.monitor_sensor_rules(
        new_job(clock_slack=0 * SECOND), readings_feed, rules_feed
    )
    assert_rows_equal(
        new_job().read("alert").select("seq", "threshold"), [(1, 20.0)] * 2
    )


def test_skips_parsing_and_caching_when_feeds_and_clock_are_unchanged(new_job, feed):
    feeds = feed("lines", (1, 5, "a,0,25")), feed("rules", (1, 1, "a,20"))
    monitors.monitor_sensor_rules(new_job(), *feeds)
    with spy_on(Batch, "reuse") as reuse_spy:
        query = monitors.monitor_sensor_rules(new_job(), *feeds)
    assert query.lastProgress.batchId == 1
    reuse_spy.assert_not_called()


def test_each_feed_is_validated_only_by_its_own_parser(new_job, feed):
    insert = '{"op":"c","after":{"id":"","vc":5}}'
    delete = '{"op":"d","before":{"id":""}}'
    duplicates = [(1, 2, ",7,10")] * 2
    lines = feed(
        "lines",
        *duplicates,
        (2, 3, None),
        (3, 3, ""),
        (4, 3, insert),
        (5, 4, ",8,10"),
        (6, 4, "a,9,30"),
    )
    changes = feed(
        "changes",
        (1, 1, insert),
        (1, 1, insert),
        (2, 1, None),
        (3, 1, "a,9,99"),
        (4, 4, delete),
    )
    job = new_job(input_ends=True)
    monitors.monitor_captured_rules(job, lines, changes)

    assert_rows_equal(
        job.read("alert").drop("arrived_at"),
        [*[(1, "", 7, 10.0, 5.0)] * 2, (6, "a", 9, 30.0, 30.0)],
    )
    assert_rows_equal(job.read("ok").drop("arrived_at"), [(5, "", 8, 10.0, 30.0)])
    assert_rows_equal(job.read("messages"), [(b'{"id":"","ts":8,"vc":10.0}',)])
    expected_rejects = [
        ("reading", 2, None, "null_line"),
        ("reading", 3, "", "too_few_fields"),
        ("reading", 4, insert, "bad_ts"),
        ("rule", 2, None, "null_line"),
        ("rule", 3, "a,9,99", "not_an_object"),
    ]
    assert_rows_equal(job.read("rejects").drop("arrived_at"), expected_rejects)


def test_line_matching_both_schemas_populates_only_source_feed_columns(new_job, feed):
    for seq, seconds in ((1, 60), (2, 10)):
        feeds = (feed(name, (seq, seconds, "a,9,1")) for name in ("lines", "tags"))
        joins.join_tags_by_window(new_job(clock_slack=0 * SECOND), *feeds)
    late_df = new_job().read("late")
    assert late_df.columns == ["seq", "arrived_at", "feed", "id", "ts", "vc", "tag"]
    assert_rows_equal(
        late_df.drop("arrived_at"),
        [(2, "reading", "a", 9, 1.0, None), (2, "tag", "a", 9, None, "1")],
    )


@pytest.mark.parametrize(
    "readings", [[], [(1, 1, "a,0,30")]], ids=["no readings", "one reading"]
)
def test_uses_default_threshold_when_rule_feed_is_empty(new_job, feed, readings):
    job = new_job(input_ends=True)
    monitors.monitor_sensor_rules(job, feed("lines", *readings), feed("rules"))
    assert_rows_equal(job.read("alert").select("threshold"), [(30.0,)] * len(readings))
    assert job.read("ok").isEmpty() and job.read("rejects").isEmpty()


@pytest.mark.parametrize(
    ("max_embedded", "caches"), [("100", 1), ("0", 2)], ids=["searched", "shuffled"]
)
def test_join_recaches_input_only_after_shuffle(
    spark, new_job, feed, max_embedded, caches
):
    with temporary_settings(spark, {MAX_EMBEDDED_SETTING: max_embedded}), spy_on(
        Batch, "reuse"
    ) as reuse_spy:
        joins.join_tags_by_window(
            new_job(input_ends=True), feed("lines", (1, 1, "a,1,5")), feed("tags")
        )
    assert reuse_spy.call_count == caches
    assert new_job().read("pairs").isEmpty()


@pytest.mark.usefixtures("tiny_hot_keys")
@pytest.mark.parametrize("max_embedded", ["100", "0"], ids=["searched", "shuffled"])
def test_join_keeps_duplicates_and_drops_late_hot_key_rows(
    spark, new_job, feed, max_embedded
):
    late_rows = [(seq, 9, ",1,7") for seq in range(10, 50)]
    lines = feed(
        "lines", *[(1, 1, ",1,5")] * 2, (2, 1, None), (3, 2, "a,20,6"), *late_rows
    )
    tags = feed(
        "tags", *[(1, 1, ",2,x")] * 2, (2, 1, None), (3, 1, ",2,"), (4, 2, "a,21,y")
    )
    with temporary_settings(spark, {MAX_EMBEDDED_SETTING: max_embedded}):
        joins.join_tags_by_window(new_job(input_ends=True), lines, tags)
    assert_rows_equal(
        new_job().read("pairs"), [*[(1, 1, "", "x", 5.0)] * 4, (3, 4, "a", "y", 6.0)]
    )


@pytest.mark.usefixtures("tiny_hot_keys")
def test_skewed_window_is_salted_on_arrival_and_while_buffered(new_job, feed):
    skewed_rows = [(seq, 1, "a,1,5") for seq in range(40)]
    batches = ([*skewed_rows, (40, 2, "b,1,5")], [(1, 2, "a,1,x")]), (
        [],
        [(2, 3, "a,2,y")],
    )
    for is_last_batch, (lines, tags) in zip((False, True), batches, strict=True):
        job = new_job(input_ends=is_last_batch, clock_slack=0 * SECOND)
        with spy_on(SaltGrid, "left") as salt_spy:
            joins.join_tags_by_window(job, feed("lines", *lines), feed("tags", *tags))
        [(_, num_salts)] = salt_spy.call_args.args[0].lines
        assert num_salts > 1
    assert job.read("pairs").count() == 2 * len(skewed_rows)
