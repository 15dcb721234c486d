"""Tests for models and sketches on degenerate and larger inputs."""

from __future__ import annotations

import pytest

from gaugeline import batch_jobs
from gaugeline.models import forecast
from gaugeline.models.clusters import cluster_sensors, refine_centroids
from gaugeline.models.thresholds import suggest_thresholds
from tests import made_up
from tests.comparison import assert_rows_equal, collect_rows


def feed(spark, *sensor_levels):
    rows = [
        (sensor, second, level) for second, (sensor, level) in enumerate(sensor_levels)
    ]
    return spark.createDataFrame(made_up.make_readings(rows))


def test_suggests_thresholds_for_single_reading_and_constant_sensors(spark):
    df = feed(
        spark,
        ("once", 5.0),
        *[("constant", 0.1)] * 3,
        ("varied", 1.0),
        ("varied", 2.0),
        ("varied", 3.0),
    )
    expected = [("constant", 3, 0.1), ("once", 1, 30.0), ("varied", 3, 5.0)]
    assert sorted(collect_rows(suggest_thresholds(df))) == expected


def test_saved_model_forecasts_learned_pattern(spark, tmp_path):
    rows = [
        (sensor, n, 40.0 if (n + phase) % 2 else 5.0)
        for n in range(400)
        for phase, sensor in enumerate("ab")
    ]
    input_dir = made_up.deliver(made_up.make_readings(rows), tmp_path / "readings")
    model_dir = str(tmp_path / "model")
    batch_jobs.train_forecast(spark, input_dir, model_dir)
    forecasts_df = batch_jobs.forecast_sensors(
        spark, input_dir, model_dir, str(tmp_path / "forecasts")
    )
    assert_rows_equal(
        forecasts_df.select("id", "vc", "probability"),
        [("a", 40.0, 0.0), ("b", 5.0, 1.0)],
    )


def test_backtest_does_not_train_on_data_after_cutoff(spark):
    _, forecasts_df = forecast.backtest(
        feed(spark, *[("a", 5.0)] * 100, *[("a", 40.0)] * 100)
    )
    assert_rows_equal(
        forecasts_df.select("next_high", "probability").distinct(), [(True, 0.0)]
    )


@pytest.mark.parametrize(
    ("sensor_levels", "expected"),
    [([], []), ([("a", 5.0), ("b", 40.0), ("b", 5.0)], [(2, "b", False, 1.0)])],
)
def test_forecasts_no_change_without_history(spark, sensor_levels, expected):
    assert_rows_equal(forecast.backtest(feed(spark, *sensor_levels))[1], expected)


@pytest.mark.parametrize("levels", [[], [5.0, 6.0], [5.0, 15.0, 16.0, 40.0]])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, levels):
    clustered_rows = collect_rows(
        cluster_sensors(feed(spark, *((str(level), level) for level in levels)))
    )
    clusters = {row[1:] for row in clustered_rows}
    assert len(clustered_rows) == len(levels)
    assert sorted(cluster[-1] for cluster in clusters) == list(
        range(len({cluster[:-1] for cluster in clusters}))
    )


def test_reinitializes_centroids_of_empty_clusters(spark):
    weighted_points = [([0.0], 3), ([1.0], 1), ([10.0], 1), ([20.0], 1)]
    points_df = spark.createDataFrame(
        weighted_points, "point array<double>, weight long"
    )
    assert sorted(refine_centroids(points_df, [[0.0], [500.0], [900.0]], groups=3)) == [
        [0.25],
        [10.0],
        [20.0],
    ]
