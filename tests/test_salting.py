"""Tests for grid-based salting of skewed joins."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeline.operators.joins import interval_join
from gaugeline.plans.salting import SaltGrid
from gaugeline.streaming.joins import enrich_scores
from tests import made_up
from tests.comparison import assert_rows_equal


def make_skewed_join_side(spark, row_id_col, side_hot_key):
    """Build a join input with a third of its rows on a shared hot key and another third on ``side_hot_key``."""
    bucket = F.col("id") % 3
    other_key = F.element_at(
        F.lit(["left", "right", None, *"abcdefghij"]),
        (F.col("id") % 13 + 1).cast("int"),
    )
    join_key = (
        F.when(bucket == 0, "both").when(bucket == 1, side_hot_key).otherwise(other_key)
    )
    return spark.range(600).select(join_key.alias("id"), F.col("id").alias(row_id_col))


def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(spark):
    left = make_skewed_join_side(spark, "l", "left")
    right = make_skewed_join_side(spark, "r", "right")
    grid = SaltGrid.fit(left, right, ["id"], min_rows=10)
    assert len(grid.lines) == len(grid.columns) == 2

    salted_left = grid.left(left, F.xxhash64("l"))
    salted_right = grid.right(right, F.xxhash64("r"))
    joined_df = salted_left.join(salted_right, ["id", "salt"])
    assert_rows_equal(joined_df.drop("salt"), left.join(right, "id"))
    for df in (salted_left, salted_right):
        assert df.groupBy("id", "salt").count().agg(F.max("count")).first()[0] < 600 / 8
    assert salted_left.filter("id = 'a'").count() == left.filter("id = 'a'").count()


@pytest.mark.usefixtures("tiny_hot_keys")
def test_interval_join_salts_bucket_skewed_on_both_sides(spark, capsys):
    rows = [(seq, "a", 100 if seq % 2 else seq) for seq in range(200)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long")
    joined_df = interval_join(
        df.withColumn("vc", F.lit(1.0)), df.withColumn("tag", F.lit("gate_open"))
    )
    expected = [
        (left[0], right[0])
        for left in rows
        for right in rows
        if abs(left[2] - right[2]) <= 5
    ]
    assert_rows_equal(joined_df.select("reading_seq", "tag_seq"), expected)
    joined_df.explain()
    assert "salt#" in capsys.readouterr().out


def test_join_started_on_empty_feeds_distributes_new_hot_keys(new_job, tmp_path):
    sensors = made_up.deliver(
        made_up.table(made_up.SENSORS_SCHEMA, [("a", 0, 1.0), ("b", 0, 2.0)]),
        tmp_path / "sensors",
    )
    for hot, cold in (("", ""), "ab", "ba"):
        people = made_up.table(
            made_up.PEOPLE_SCHEMA,
            [(sensor, "kim", 30, made_up.START) for sensor in hot + cold],
        )
        scores = made_up.table(
            made_up.SCORES_SCHEMA,
            [(sensor, "dams", 1, made_up.START) for sensor in hot * 3000 + cold],
        )
        feeds = made_up.deliver(people, tmp_path / "people"), made_up.deliver(
            scores, tmp_path / "scores"
        )
        enrich_scores(new_job(), *feeds, sensors)
    part_files = (tmp_path / "job" / "output" / "pairs" / "batch=2").glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in part_files) < 3000 / 3
    assert_rows_equal(
        new_job().read("pairs").groupBy("id", "vc").count(),
        [("a", 1.0, 6002), ("b", 2.0, 6002)],
    )
