"""Queries for event-time windows, watermarks and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline import batch_jobs
from gaugeline.operators import lateness
from gaugeline.operators.windows import BOUNDS
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.inputs import load_timed_readings, create_one_off_job, table_path
from gaugeline.session import new_scratch_path
from gaugeline.streaming import event_time


def event_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum level per ten-second event-time window, with a two-second watermark delay."""
    job = create_one_off_job(spark)
    event_time.keep_on_time_maxima(job, table_path(data_dir, "readings"))
    return job.read("windows")


EVENT_WINDOW_MAX_SQL = f"""
WITH {sql.OVERRUN_CTE}
SELECT id, window_start, window_end, max(vc) AS vc FROM overrun WHERE overrun_ms < 2000 GROUP BY ALL
"""


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark after each reading and the reading's lag behind the maximum event time seen."""
    return lateness.watermarks(load_timed_readings(spark, data_dir)).select(
        "seq", "ts", "watermark_ms", "behind_ms"
    )


WATERMARK_PROGRESS_SQL = f"""
WITH {sql.TIMED_READINGS_CTE}
SELECT seq, ts, max(ts) OVER so_far - 2001 AS watermark_ms, max(ts) OVER so_far - ts AS behind_ms
FROM timed WINDOW so_far AS (ORDER BY seq {sql.CUMULATIVE_FRAME})
"""


def allowed_lateness_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every emitted window sum, including updates within two seconds of allowed lateness."""
    return lateness.sum_emissions(load_timed_readings(spark, data_dir))


ALLOWED_LATENESS_EMISSIONS_SQL = f"""
WITH {sql.OVERRUN_CTE}, causes AS (
    SELECT id, window_start, NULL::BIGINT AS late_seq, sum(vc) AS vc FROM overrun WHERE overrun_ms < 2000 GROUP BY 1, 2
    UNION ALL
    SELECT id, window_start, seq, vc FROM overrun WHERE overrun_ms >= 2000 AND overrun_ms < 4000
)
SELECT id, window_start, row_number() OVER so_far AS emission, late_seq, sum(vc) OVER so_far AS vc
FROM causes WINDOW so_far AS (PARTITION BY id, window_start ORDER BY late_seq NULLS FIRST {sql.CUMULATIVE_FRAME})
"""


def allowed_lateness_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window sums maintained by a streaming job with two seconds of allowed lateness."""
    job = create_one_off_job(spark)
    event_time.sum_with_allowed_lateness(job, table_path(data_dir, "readings"))
    return job.read("windows")


ALLOWED_LATENESS_SUMS_SQL = f"""
WITH {sql.OVERRUN_CTE}
SELECT id, window_start, window_end, sum(vc) AS vc FROM overrun WHERE overrun_ms < 4000 GROUP BY ALL
"""


def too_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that arrived after their window expired, with the window bounds."""
    job = create_one_off_job(spark)
    event_time.divert_too_late(job, table_path(data_dir, "readings"))
    return job.read("too_late")


TOO_LATE_READINGS_SQL = f"""
WITH {sql.OVERRUN_CTE} SELECT seq, id, ts, vc, window_start, window_end FROM overrun WHERE overrun_ms >= 4000
"""


def sensor_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's readings that arrived on time, within the allowed lateness and too late."""
    return lateness.lateness_report(load_timed_readings(spark, data_dir))


SENSOR_LATENESS_REPORT_SQL = f"""
WITH {sql.OVERRUN_CTE}
SELECT id, count(*) FILTER (overrun_ms < 2000) AS n_on_time,
       count(*) FILTER (overrun_ms >= 2000 AND overrun_ms < 4000) AS n_allowed_late,
       count(*) FILTER (overrun_ms >= 4000) AS n_too_late,
       greatest(0, max(overrun_ms + epoch_ms(window_end) - ts)) AS max_behind_ms
FROM overrun GROUP BY id
"""


def idle_close_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's window sums and whether the watermark or an idle timeout closed each window."""
    job = create_one_off_job(spark)
    event_time.sum_with_idle_close(job, table_path(data_dir, "readings"))
    return job.read("windows")


IDLE_CLOSE_WINDOW_SUM_SQL = f"""
WITH {sql.OVERRUN_CTE}, sums AS (
    SELECT id, window_start, window_end, sum(vc) AS vc FROM overrun WHERE overrun_ms < 2000 GROUP BY ALL
), reached AS (
    SELECT ts, min(min(arrived_at)) OVER (ORDER BY ts DESC) AS reached_at FROM timed GROUP BY ts
)
SELECT sums.*, if(reached_at < window_end + INTERVAL 32 SECOND, 'watermark', 'timeout') AS closed_by
FROM sums ASOF LEFT JOIN reached ON epoch_ms(window_end) + 2000 <= reached.ts
"""


def _repaired_windows_sql(level: str) -> str:
    return f"""
WITH {sql.VALID_READINGS_CTE}
SELECT id, vc, strftime(epoch_ms(start_s * 1000), {sql.TIMESTAMP_FORMAT}) AS window_start,
       strftime(epoch_ms((start_s + 10) * 1000), {sql.TIMESTAMP_FORMAT}) AS window_end
FROM (SELECT id, ts // 10 * 10 AS start_s, {level} AS vc FROM reading WHERE {sql.TS_SECONDS_IN_RANGE} GROUP BY ALL)
"""


def late_sum_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window sums from the raw feed, corrected to include readings that arrived too late."""
    job = create_one_off_job(spark)
    event_time.repair_sums(job, table_path(data_dir, "reading_lines"))
    return job.read("windows").select("id", "vc", *BOUNDS)


LATE_SUM_REPAIR_SQL = _repaired_windows_sql("sum(vc)")


def late_max_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window maxima from the raw feed, corrected when a late reading has a higher level."""
    job = create_one_off_job(spark)
    event_time.repair_maxima(job, table_path(data_dir, "reading_lines"))
    return job.read("windows").select("id", "vc", *BOUNDS)


LATE_MAX_REPAIR_SQL = _repaired_windows_sql("max(vc)")


def level_rollup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor level rollups at ten-second, minute and hour granularity."""
    return batch_jobs.backfill_rollups(
        spark, table_path(data_dir, "readings"), new_scratch_path(spark)
    )


LEVEL_ROLLUP_TIERS_SQL = f"""
WITH {sql.TIMED_READINGS_CTE}
SELECT size_s, id, epoch_ms(ts - ts % (size_s * 1000)) AS window_start,
       count(*) AS n, min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS mean_vc
FROM (SELECT unnest([10, 60, 3600]) AS size_s, id, ts, vc FROM timed) GROUP BY ALL
"""
