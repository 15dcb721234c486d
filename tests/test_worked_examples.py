"""Boundary condition tests for each operator, using small inputs with hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaugeline.functions.times import SECOND, format_utc
from gaugeline.operators import (
    alerts,
    joins,
    lateness,
    ranking,
    routing,
    rules,
    running,
    windows,
)
from gaugeline.operators.cleaning import with_event_time
from gaugeline.operators.dedup import first_per_key, mark_first
from gaugeline.plans.sorted_list import MAX_EMBEDDED_SETTING
from gaugeline.session import temporary_settings
from tests import made_up
from tests.comparison import assert_rows_equal
from tests.made_up import at, naive

LEVELS = [
    ("a", 1, 12.0),
    ("a", 2, 35.0),
    ("b", 3, 30.0),
    ("a", 5, 35.0),
    ("a", 9, 8.0),
    ("b", 10, 10.0),
    ("a", 11, 20.0),
    ("a", 16, 15.0),
    ("a", 17, 5.0),
]


@pytest.fixture
def levels(spark):
    """Return ``LEVELS`` as a readings DataFrame, with ``ts`` in seconds since the test start time."""
    seconds = (F.col("ts") / 1000 - made_up.START_S).cast("bigint")
    return spark.createDataFrame(made_up.make_readings(LEVELS)).withColumn(
        "ts", seconds
    )


def positions(df):
    return sorted(row.seq for row in df.collect())


def test_running_max_keeps_first_timestamp_and_running_maxima_keeps_max_timestamp(
    levels,
):
    assert_rows_equal(
        running.running_max(levels).filter("seq IN (6, 9)").select("ts", "vc"),
        [(1, 35.0), (3, 30.0)],
    )
    assert_rows_equal(
        running.running_maxima(levels).filter("seq IN (6, 9)").select("ts", "vc"),
        [(17, 35.0), (10, 30.0)],
    )


def test_running_sum_accepts_custom_column_names(levels):
    renamed_df = levels.toDF("position", "received", "gauge", "clock", "depth")
    sums_df = running.running_sum(
        renamed_df, key="gauge", value="depth", order="position"
    ).orderBy("position")
    assert [row.depth for row in sums_df.collect()] == [
        12,
        47,
        30,
        82,
        90,
        40,
        110,
        125,
        130,
    ]


def test_session_window_gap_is_inclusive(levels):
    expected = [
        ("a", 1, 8, 35.0),
        ("a", 9, 14, 20.0),
        ("a", 16, 20, 15.0),
        ("b", 3, 6, 30.0),
        ("b", 10, 13, 10.0),
    ]
    sessions_df = windows.session_windows(levels, {"vc": F.max("vc")}, 3 * SECOND)
    assert_rows_equal(
        sessions_df,
        [(sensor, naive(start), naive(end), vc) for sensor, start, end, vc in expected],
    )


@pytest.mark.parametrize(
    ("size", "slide", "expected"),
    [
        (3, None, [("a", 1, 4, 1, 35.0), ("a", 2, 8, 9, 20.0)]),
        (6, 3, [("a", 1, 4, 1, 35.0), ("a", 2, 8, 1, 35.0)]),
        (1, 3, [("a", 1, 4, 5, 35.0), ("a", 2, 8, 16, 15.0)]),
    ],
)
def test_count_windows_drop_incomplete_trailing_window(levels, size, slide, expected):
    assert_rows_equal(windows.count_window_max(levels, size, slide), expected)


def test_top_values_break_frequency_ties_by_lowest_level(levels):
    top_df = ranking.window_top_values(levels, 2, 10 * SECOND).select(
        "window_start", "place", "vc", "n"
    )
    assert_rows_equal(
        top_df,
        [
            (naive(0), 1, 35.0, 2),
            (naive(0), 2, 8.0, 1),
            (naive(10), 1, 5.0, 1),
            (naive(10), 2, 10.0, 1),
        ],
    )


def test_first_per_key(levels):
    assert positions(first_per_key(levels)) == [1, 3]


@pytest.mark.parametrize("max_broadcast_keys", [1, 2])
def test_marks_first_rows_with_and_without_broadcast(levels, max_broadcast_keys):
    marked_df = mark_first(levels, max_broadcast_keys=max_broadcast_keys)
    assert_rows_equal(
        marked_df.select("seq", "route"),
        [(seq, "first" if seq in (1, 3) else "repeat") for seq in range(1, 10)],
    )


def test_change_alerts_fire_only_when_delta_is_exceeded(levels):
    assert positions(alerts.change_alerts(levels)) == [2, 5, 6, 7, 8, 9]
    assert positions(alerts.change_alerts(levels, delta=10)) == [2, 5, 6, 7]


def test_consecutive_high_state_expires_exactly_at_ttl(levels):
    assert positions(alerts.consecutive_high_alerts(levels)) == [2, 4, 6, 8]
    assert positions(alerts.consecutive_high_alerts(levels, expiry=5 * SECOND)) == [
        2,
        4,
    ]


def test_window_emits_updates_only_within_allowed_lateness(spark):
    arrivals = [
        ("a", 1, 1.0),
        ("a", 9, 2.0),
        ("a", 12, 4.0),
        ("a", 5, 8.0),
        ("a", 14, 16.0),
        ("a", 6, 32.0),
    ]
    df = with_event_time(spark.createDataFrame(made_up.make_readings(arrivals)))
    timeliness = [
        row.timeliness for row in lateness.with_timeliness(df).orderBy("seq").collect()
    ]
    assert timeliness == [
        "on_time",
        "on_time",
        "on_time",
        "allowed_late",
        "on_time",
        "too_late",
    ]
    expected = [
        ("a", naive(0), 1, None, 3.0),
        ("a", naive(0), 2, 4, 11.0),
        ("a", naive(10), 1, None, 20.0),
    ]
    assert_rows_equal(lateness.sum_emissions(df), expected)


def test_time_joins(spark):
    readings = spark.createDataFrame(
        [(1, "a", 5, 6.0), (2, "a", 10, 7.0)], "seq long, id string, ts long, vc double"
    )
    tag_rows = [
        (1, "a", 0, "t0"),
        (2, "b", 5, "x"),
        (3, "a", 9, "t9"),
        (4, "a", 15, "t15"),
        (5, "a", 16, "t16"),
    ]
    tags = spark.createDataFrame(tag_rows, "seq long, id string, ts long, tag string")

    def assert_pairs(joined_df, expected):
        assert_rows_equal(joined_df.select("tag", "vc"), expected)

    assert_pairs(
        joins.window_join(readings, tags),
        [("t0", 6.0), ("t9", 6.0), ("t15", 7.0), ("t16", 7.0)],
    )
    assert_pairs(
        joins.interval_join(readings, tags),
        [("t0", 6.0), ("t9", 6.0), ("t9", 7.0), ("t15", 7.0)],
    )
    assert_pairs(
        joins.interval_join(readings, tags, before_s=0, after_s=6),
        [("t9", 6.0), ("t15", 7.0), ("t16", 7.0)],
    )
    assert_pairs(
        joins.with_nearest_tag(readings, tags, reach_s=3), [(None, 6.0), ("t9", 7.0)]
    )


def make_rules_df(spark, versions):
    return spark.createDataFrame(
        versions, "seq long, arrived_at timestamp, id string, threshold double"
    )


def test_rule_applies_from_arrival_until_replaced_or_deleted(spark):
    readings = spark.createDataFrame(
        made_up.make_readings(
            (sensor, second, 25.0) for second, sensor in enumerate("aabaa")
        )
    )
    updates = [(1, 20.0), (3, 99.0), (3, 25.0), (4, None)]
    rules_df = make_rules_df(
        spark,
        [(seq, at(second), "a", level) for seq, (second, level) in enumerate(updates)],
    )
    enriched_df = rules.with_thresholds(readings, rules_df)
    assert [row.threshold for row in enriched_df.orderBy("seq").collect()] == [
        30,
        20,
        30,
        25,
        30,
    ]
    assert positions(enriched_df.filter(rules.is_alert())) == [2, 4]


@pytest.mark.parametrize("max_embedded", ["2", "3"])
def test_embedded_and_merged_global_rules_produce_same_thresholds(
    spark, levels, max_embedded
):
    rules_df = make_rules_df(
        spark, [(9, at(3), None, 1.0), (5, at(10), None, 2.0), (4, at(10), None, 3.0)]
    )
    with temporary_settings(spark, {MAX_EMBEDDED_SETTING: max_embedded}):
        enriched_df = rules.with_thresholds(levels, rules_df, keys=())
    assert [row.threshold for row in enriched_df.orderBy("seq").collect()] == [
        30,
        30,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
    ]


def test_band_counts_accepts_literal_bands_and_rejects_overlaps(levels):
    counts_df = routing.band_counts(
        levels.filter("id = 'b'"), [("wet", 10, 30), ("dry", 0, 10)]
    )
    assert_rows_equal(counts_df, [("b", "wet", 1), ("b", None, 1)])
    with pytest.raises(ValueError, match="overlap"):
        routing.band_counts(levels, [("wet", 10, 30), ("dry", 0, 11)])


def test_rollup_window_size_must_be_multiple_of_previous_tier(levels):
    with pytest.raises(ValueError, match="multiple"):
        windows.rollup_tiers(levels, [10 * SECOND, 25 * SECOND], time="arrived_at")


def test_format_utc_handles_dst_gap_in_session_time_zone(spark):
    dst_gap_df = spark.sql("SELECT TIMESTAMP '2025-03-09 02:30:00.9Z' AS time")
    formatted_df = dst_gap_df.select(
        format_utc(F.col("time")), format_utc(F.col("time"), seconds=False)
    )
    assert tuple(formatted_df.first()) == ("2025-03-09 02:30:00", "2025-03-09 02:30")
