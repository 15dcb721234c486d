"""Tests that splitting hot keys into segments mitigates skew without changing results."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.operators.running import running_top
from gaugeline.plans import folds, segments
from gaugeline.plans.segments import find_segments
from gaugeline.plans.timeline import with_running_aggregates
from tests.comparison import assert_rows_equal

KEYED_VALUES = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, "b", "c"]),
        st.none() | st.integers(-5, 5),
    ),
    min_size=40,
    max_size=80,
)
hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_rows_and_df(spark, keyed_values):
    rows = [(seq, key, value) for seq, (key, value) in enumerate(keyed_values)]
    return rows, spark.createDataFrame(
        rows[::-1], "seq bigint, id string, vc bigint"
    ).coalesce(2)


def max_segment_size(df, keys, order_cols):
    segmented_df = find_segments(df, keys, order_cols).numbered(df, "segment")
    return segmented_df.groupBy(*keys, "segment").count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("tiny_hot_keys")
@pytest.mark.parametrize("keys", [["id"], []])
@hypothesis_settings
@given(KEYED_VALUES)
def test_running_aggregates_match_brute_force(spark, keys, keyed_values):
    rows, df = make_rows_and_df(spark, keyed_values)
    value_col = F.col("vc")
    aggregates = {
        "total": folds.total(value_col),
        "count": folds.count(value_col),
        "highest": folds.highest(value_col),
        "first": folds.first(value_col),
        "latest": folds.latest(value_col),
        "previous": folds.previous(value_col),
        "following": folds.following(F.col("seq")),
    }
    expected = []
    for seq, key, value in rows:
        partition_rows = [row for row in rows if not keys or row[1] == key]
        preceding = [
            row[2] for row in partition_rows if row[0] < seq and row[2] is not None
        ]
        seen = preceding if value is None else [*preceding, value]
        running_stats = (
            (sum(seen), len(seen), max(seen), seen[0], seen[-1])
            if seen
            else (None, 0, None, None, None)
        )
        next_seq = min((row[0] for row in partition_rows if row[0] > seq), default=None)
        expected.append(
            (
                seq,
                key,
                value,
                *running_stats,
                preceding[-1] if preceding else None,
                next_seq,
            )
        )
    assert_rows_equal(with_running_aggregates(df, keys, ["seq"], aggregates), expected)


@pytest.mark.usefixtures("tiny_hot_keys")
@hypothesis_settings
@given(KEYED_VALUES)
def test_running_top_matches_sorted_prefixes(spark, keyed_values):
    rows, df = make_rows_and_df(spark, keyed_values)
    expected = []
    for seq, key, value in rows:
        seen = [
            vc
            for other_seq, other_key, vc in rows
            if other_key == key and other_seq <= seq and vc is not None
        ]
        expected.append(
            (seq, key, value, *(sorted(seen, reverse=True) + [None] * 4)[:4])
        )
    assert_rows_equal(running_top(df, places=4), expected)


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows share one key and ``seq`` is skewed towards low values."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    return spark.range(num_rows).select(
        key.alias("key"), (F.col("id") * F.col("id")).alias("seq")
    )


def test_segments_stay_below_average_partition_size(spark):
    assert (
        max_segment_size(make_skewed_df(spark, 1_200_000), ["key"], ["seq"])
        < 1_200_000 / 8
    )
    assert (
        max_segment_size(make_skewed_df(spark, 1_200_000), [], ["seq"]) < 1_200_000 / 8
    )


def test_splits_rows_with_identical_timestamps(spark):
    df = make_skewed_df(spark, 600_000).withColumn(
        "arrived_at", F.timestamp_seconds(F.lit(0))
    )
    assert max_segment_size(df, ["key"], ["arrived_at", "seq"]) < 600_000 / 8


def test_splits_evenly_when_initial_sample_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_SAMPLES", 1000)
    assert (
        max_segment_size(make_skewed_df(spark, 1_200_000), ["key"], ["seq"])
        < 1_200_000 / 8
    )


def test_evenly_distributed_keys_are_not_split(spark):
    assert (
        find_segments(
            make_skewed_df(spark, 600_000).filter("key >= 0"), ["key"], ["seq"]
        )
        is None
    )


def test_order_columns_must_be_integers_or_timestamps(spark):
    with pytest.raises(TypeError, match="integers or timestamps"):
        find_segments(spark.range(1).select(F.col("id").cast("string")), [], ["id"])
