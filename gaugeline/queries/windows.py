"""Aggregations over arrival-time and count-based windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.times import SECOND, format_utc
from gaugeline.operators.windows import (
    count_window_max,
    distinct_per_window,
    max_with_first_timestamp,
    time_windows,
    with_text_bounds,
)
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.inputs import load_valid_readings, create_one_off_job, table_path
from gaugeline.streaming import aggregates, reports, traces


def _windowed_sql(size_s: int, slide_s: int | None = None, rows: str = "usable") -> str:
    """Build the ``windowed`` CTE, which emits each row once per arrival-time window that contains it."""
    slide_s = slide_s or size_s
    return f"""windowed AS (
    SELECT *, {sql.time_bucket("arrived_at", slide_s)} - to_seconds(back_s) AS window_start,
           window_start + INTERVAL {size_s} SECOND AS window_end
    FROM (SELECT *, unnest(range(0, {size_s}, {slide_s})) AS back_s FROM {rows})
)"""


def tumbling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum level per 3-second tumbling window."""
    return time_windows(
        load_valid_readings(spark, data_dir), max_with_first_timestamp(), 3 * SECOND
    )


TUMBLING_MAX_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, {_windowed_sql(3)}
SELECT id, window_start, window_end, arg_min(ts, seq) AS ts, max(vc) AS vc FROM windowed GROUP BY ALL
"""


def sliding_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum level per 6-second window, sliding every 3 seconds."""
    job = create_one_off_job(spark)
    aggregates.keep_window_maxima(
        job, table_path(data_dir, "readings"), 6 * SECOND, 3 * SECOND
    )
    return job.read("windows")


SLIDING_MAX_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, {_windowed_sql(6, 3)}
SELECT id, window_start, window_end, arg_min(ts, seq) AS ts, max(vc) AS vc FROM windowed GROUP BY ALL
"""


def session_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum level per session window, allowing gaps of up to 3 seconds."""
    job = create_one_off_job(spark)
    reports.report_sessions(job, table_path(data_dir, "readings"))
    return job.read("report")


SESSION_MAX_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, gaps AS (
    SELECT *, arrived_at - lag(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at, seq) AS gap FROM usable
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 3 SECOND) OVER (PARTITION BY id ORDER BY arrived_at, seq) AS burst
    FROM gaps
)
SELECT id, min(arrived_at) AS window_start, max(arrived_at) + INTERVAL 3 SECOND AS window_end,
       arg_min(ts, seq) AS ts, max(vc) AS vc
FROM numbered GROUP BY id, burst
"""


def _count_windows_sql(size: int, slide: int) -> str:
    return f"""
WITH {sql.USABLE_READINGS_CTE}
SELECT id, row_number() OVER recent // {slide} AS window_no, seq AS last_seq,
       first_value(ts) OVER recent AS ts, max(vc) OVER recent AS vc
FROM usable WINDOW recent AS (PARTITION BY id ORDER BY seq ROWS {size - 1} PRECEDING)
QUALIFY row_number() OVER recent % {slide} = 0
"""


def count_tumbling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum level per tumbling window of 3 readings."""
    job = create_one_off_job(spark)
    traces.trace_count_windows(job, table_path(data_dir, "readings"), size=3)
    return job.read("trace")


COUNT_TUMBLING_MAX_SQL = _count_windows_sql(3, 3)


def count_sliding_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum level over its last 6 readings, sliding every 3 readings."""
    return count_window_max(load_valid_readings(spark, data_dir), size=6, slide=3)


COUNT_SLIDING_MAX_SQL = _count_windows_sql(6, 3)


def window_min_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's minimum level and latest event time per 10-second window, labelled with its start."""
    windowed_df = time_windows(
        load_valid_readings(spark, data_dir),
        {"ts": F.max("ts"), "vc": F.min("vc")},
        10 * SECOND,
    )
    label = F.concat_ws("_", "id", F.unix_millis("window_start"))
    return windowed_df.select("id", "window_start", label.alias("label"), "ts", "vc")


WINDOW_MIN_LABELLED_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, {_windowed_sql(10)}
SELECT id, window_start, id || '_' || epoch_ms(window_start) AS label, max(ts) AS ts, min(vc) AS vc
FROM windowed GROUP BY id, window_start
"""


def window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's mean level per 10-second window."""
    job = create_one_off_job(spark)
    aggregates.keep_window_means(job, table_path(data_dir, "readings"))
    return job.read("windows")


WINDOW_MEAN_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, {_windowed_sql(10)} SELECT id, window_start, window_end, avg(vc) AS vc FROM windowed GROUP BY ALL
"""


def whole_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of levels as one labelled record per sensor and 10-second window."""
    windowed_df = time_windows(
        load_valid_readings(spark, data_dir), {"vc": F.sum("vc")}, 10 * SECOND
    )
    start = format_utc(F.col("window_start"))
    end = format_utc(F.col("window_end"))
    # Label format: id, underscore, four spaces, window start, three spaces, window end.
    label = F.concat("id", F.lit("_    "), start, F.lit("   "), end)
    return windowed_df.select(
        label.alias("label"), F.unix_millis("window_end").alias("ts"), "vc"
    )


WHOLE_WINDOW_SUM_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, {_windowed_sql(10)}
SELECT concat(id, '_    ', strftime(window_start, {sql.TIMESTAMP_FORMAT}), '   ', strftime(window_end, {sql.TIMESTAMP_FORMAT}))
           AS label,
       epoch_ms(window_end) AS ts, sum(vc) AS vc
FROM windowed GROUP BY id, window_start, window_end
"""


def window_report_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a report of each sensor's maximum level per 10-second window of the raw stream."""
    job = create_one_off_job(spark)
    reports.report_window_peaks(job, table_path(data_dir, "reading_lines"))
    return job.read("report")


WINDOW_REPORT_APPEND_SQL = f"""
WITH {sql.VALID_READINGS_CTE}, {_windowed_sql(10, rows="reading")}
SELECT id, max(ts) AS ts, max(vc) AS vc,
       strftime(window_start, {sql.TIMESTAMP_FORMAT}) AS window_start, strftime(window_end, {sql.TIMESTAMP_FORMAT}) AS window_end
FROM windowed GROUP BY ALL
"""


def window_distinct_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct sensor count per 10-second window."""
    return distinct_per_window(
        load_valid_readings(spark, data_dir), 10 * SECOND
    ).withColumnRenamed("n", "n_sensors")


WINDOW_DISTINCT_SENSORS_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, {_windowed_sql(10)}
SELECT window_start, window_end, count(DISTINCT id) AS n_sensors FROM windowed GROUP BY ALL
"""


def minute_distinct_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct sensor count per 1-minute window of the stream."""
    job = create_one_off_job(spark)
    reports.report_sensor_counts(job, table_path(data_dir, "readings"))
    return with_text_bounds(job.read("report"), seconds=False)


MINUTE_DISTINCT_SENSORS_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, {_windowed_sql(60)}
SELECT strftime(window_start, '%Y-%m-%d %H:%M') AS window_start, strftime(window_end, '%Y-%m-%d %H:%M') AS window_end,
       count(DISTINCT id) AS n_sensors
FROM windowed GROUP BY ALL
"""


def window_top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most frequent levels across all sensors per 10-second window, sliding every 5 seconds."""
    job = create_one_off_job(spark)
    reports.report_frequent_levels(job, table_path(data_dir, "readings"))
    return job.read("report")


WINDOW_TOP_LEVELS_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, {_windowed_sql(10, 5)}
SELECT window_start, window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, vc))::INT AS place, vc, n
FROM (SELECT window_start, window_end, vc, count(*) AS n FROM windowed GROUP BY ALL)
QUALIFY place <= 2
"""
