"""Queries for per-sensor running aggregates and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline import batch_jobs
from gaugeline.functions.times import MINUTE
from gaugeline.operators import running
from gaugeline.operators.changes import mean_changelog
from gaugeline.operators.dedup import first_per_window
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.inputs import load_valid_readings, create_one_off_job, table_path
from gaugeline.session import new_scratch_path
from gaugeline.streaming import aggregates, traces


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's running maximum level and first device timestamp for each reading."""
    return running.running_max(load_valid_readings(spark, data_dir).drop("arrived_at"))


RUNNING_MAX_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}
SELECT seq, id, first_value(ts) OVER so_far AS ts, max(vc) OVER so_far AS vc
FROM usable WINDOW so_far AS {sql.SENSOR_RUNNING_WINDOW}
"""


def running_max_ts_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's running maxima of device timestamp and level for each reading."""
    return running.running_maxima(
        load_valid_readings(spark, data_dir).drop("arrived_at")
    )


RUNNING_MAX_TS_AND_LEVEL_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}
SELECT seq, id, max(ts) OVER so_far AS ts, max(vc) OVER so_far AS vc FROM usable WINDOW so_far AS {sql.SENSOR_RUNNING_WINDOW}
"""


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each reading's level with its sensor's running sum."""
    job = create_one_off_job(spark)
    traces.trace_readings(job, table_path(data_dir, "readings"), "sum")
    return job.read("trace").drop("arrived_at")


RUNNING_SUM_SQL = f"WITH {sql.USABLE_READINGS_CTE} SELECT seq, id, ts, sum(vc) OVER {sql.SENSOR_RUNNING_WINDOW} AS vc FROM usable"


def running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each reading's level with its sensor's running mean."""
    return running.running_mean(load_valid_readings(spark, data_dir).drop("arrived_at"))


RUNNING_MEAN_SQL = f"WITH {sql.USABLE_READINGS_CTE} SELECT seq, id, ts, avg(vc) OVER {sql.SENSOR_RUNNING_WINDOW} AS vc FROM usable"


def running_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor running counts of each reading's level and of distinct levels."""
    return running.running_histogram(
        load_valid_readings(spark, data_dir).select("seq", "id", "vc")
    )


RUNNING_LEVEL_COUNTS_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}
SELECT seq, id, vc, row_number() OVER (PARTITION BY id, vc ORDER BY seq) AS n,
       count(DISTINCT vc) OVER {sql.SENSOR_RUNNING_WINDOW} AS n_levels
FROM usable
"""


def level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by sensor and level."""
    job = create_one_off_job(spark)
    aggregates.keep_histograms(job, table_path(data_dir, "readings"))
    return job.read("histograms")


LEVEL_HISTOGRAM_SQL = f"WITH {sql.USABLE_READINGS_CTE} SELECT id, vc, count(*) AS n FROM usable GROUP BY id, vc"


def running_sensor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of distinct sensors each time a new sensor appears."""
    return running.running_distinct(
        load_valid_readings(spark, data_dir)
    ).withColumnRenamed("n", "n_sensors")


RUNNING_SENSOR_COUNT_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}
SELECT id, seq, row_number() OVER (ORDER BY seq) AS n_sensors FROM (SELECT id, min(seq) AS seq FROM usable GROUP BY id)
"""


def running_top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's running top three levels for each reading."""
    return running.running_top(
        load_valid_readings(spark, data_dir).select("seq", "id", "vc"), places=3
    ).drop("vc")


RUNNING_TOP_LEVELS_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}
SELECT seq, id, top[1] AS top1, top[2] AS top2, top[3] AS top3
FROM (SELECT seq, id, max(vc, 3) OVER {sql.SENSOR_RUNNING_WINDOW} AS top FROM usable)
"""


def sensor_mean_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running mean as a changelog of inserts, retractions and updates."""
    return mean_changelog(load_valid_readings(spark, data_dir))


SENSOR_MEAN_CHANGELOG_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, means AS (
    SELECT *, lag(mean) OVER (PARTITION BY id ORDER BY seq) AS old_mean
    FROM (SELECT seq, id, avg(vc) OVER {sql.SENSOR_RUNNING_WINDOW} AS mean FROM usable)
)
SELECT seq, if(old_mean IS NULL, '+I', '+U') AS op, id, mean AS vc FROM means
UNION ALL
SELECT seq, '-U', id, old_mean FROM means WHERE old_mean IS NOT NULL
"""


def first_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reading received from each sensor."""
    job = create_one_off_job(spark)
    aggregates.keep_first_readings(job, table_path(data_dir, "readings"))
    return job.read("readings").drop("arrived_at")


FIRST_READING_PER_SENSOR_SQL = f"""
WITH {sql.USABLE_READINGS_CTE} SELECT seq, id, ts, vc FROM usable QUALIFY seq = min(seq) OVER (PARTITION BY id)
"""


def split_first_and_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sensor's first reading ``first`` and its subsequent readings ``repeat``."""
    routed_df = batch_jobs.separate_repeats(
        spark, table_path(data_dir, "readings"), new_scratch_path(spark)
    )
    return routed_df.drop("arrived_at")


SPLIT_FIRST_AND_REPEATS_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}
SELECT seq, id, ts, vc, if(seq = min(seq) OVER (PARTITION BY id), 'first', 'repeat') AS route FROM usable
"""


def first_reading_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to the first reading per sensor per minute."""
    first_readings = first_per_window(
        load_valid_readings(spark, data_dir), MINUTE
    ).withColumnRenamed("window_start", "minute_start")
    return first_readings.select("id", "minute_start", "seq", "ts", "vc")


FIRST_READING_PER_MINUTE_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}
SELECT id, date_trunc('minute', arrived_at) AS minute_start, seq, ts, vc
FROM usable QUALIFY seq = min(seq) OVER (PARTITION BY id, minute_start)
"""


def drop_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate readings caused by at-least-once delivery."""
    job = create_one_off_job(spark)
    aggregates.drop_resent_readings(job, table_path(data_dir, "readings"))
    return job.read("readings").drop("arrived_at")


DROP_RESENT_READINGS_SQL = f"WITH {sql.USABLE_READINGS_CTE} SELECT min(seq) AS seq, id, ts, vc FROM usable GROUP BY id, ts, vc"
