"""Tests that adaptive query execution (AQE) splits skewed partitions in the joins that rely on it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaugeline.operators.joins import with_nearest_tag
from gaugeline.session import temporary_settings
from gaugeline.streaming.joins import enrich_readings

# Disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def readings(spark):
    """Yield a skewed DataFrame in which a third of the rows repeat the same reading."""
    sensor_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).cast("string")
    )
    columns = {
        "seq": F.col("id"),
        "id": sensor_id,
        "arrived_at": F.timestamp_seconds(F.lit(0)),
        "vc": F.lit(1.0),
    }
    with temporary_settings(spark, LARGE_JOIN_SETTINGS):
        yield spark.range(0, 90_000, 1, 8).withColumns(columns).withColumn(
            "ts", F.lit(0).cast("bigint")
        )


def one_per_sensor(readings):
    return readings.filter("seq < 1500 AND seq % 3 = 1")


def test_aqe_splits_skewed_bucket_in_nearest_tag_join(readings, capsys):
    joined_df = with_nearest_tag(
        readings, one_per_sensor(readings).withColumn("tag", F.lit("gate_open"))
    )
    assert len(joined_df.collect()) == 90_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_aqe_splits_hot_key_in_streaming_lookup_join(
    readings, new_job, tmp_path, capsys
):
    readings.write.parquet(str(tmp_path / "feed"))
    one_per_sensor(readings).write.parquet(str(tmp_path / "sensors"))
    enrich_readings(
        new_job(), str(tmp_path / "feed"), str(tmp_path / "sensors")
    ).explain()
    assert "skew=true" in capsys.readouterr().out
    assert new_job().read("readings").count() == 90_000
