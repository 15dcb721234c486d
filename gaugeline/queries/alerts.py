"""Alert queries for levels, sensor inactivity and dynamic thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline import batch_jobs
from gaugeline.functions.times import SECOND
from gaugeline.operators import parsing, rules
from gaugeline.operators.changes import as_rules
from gaugeline.operators.json_parsing import parse_changes
from gaugeline.operators.ranking import top_alerting
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.inputs import (
    union_with_labels,
    load,
    load_parsed,
    load_valid_readings,
    create_one_off_job,
    table_path,
)
from gaugeline.session import (
    JSON_SETTINGS,
    materialize,
    new_scratch_path,
    temporary_settings,
)
from gaugeline.streaming import alerts, monitors
from gaugeline.streaming.job import Job

_ROUTED_SQL = "SELECT seq, id, ts, vc, threshold, if(vc >= threshold, 'alert', 'ok') AS route FROM rated"


def _read_routed_outputs(job: Job) -> DataFrame:
    return union_with_labels("route", alert=job.read("alert"), ok=job.read("ok")).drop(
        "arrived_at"
    )


def global_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading ``alert`` or ``ok`` using the global threshold in effect at the time."""
    job = create_one_off_job(spark)
    monitors.monitor_global_rule(
        job,
        table_path(data_dir, "reading_lines"),
        table_path(data_dir, "global_rule_lines"),
    )
    return _read_routed_outputs(job)


GLOBAL_RULE_MONITOR_SQL = f"""
WITH {sql.VALID_READINGS_CTE}, {sql.VALID_GLOBAL_RULES_CTE}, {sql.build_threshold_cte("reading", "global_rule", per_sensor=False)}
{_ROUTED_SQL}
"""


def sensor_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading ``alert`` or ``ok`` using the per-sensor threshold in effect at the time."""
    job = create_one_off_job(spark)
    monitors.monitor_sensor_rules(
        job,
        table_path(data_dir, "reading_lines"),
        table_path(data_dir, "sensor_rule_lines"),
    )
    return _read_routed_outputs(job)


SENSOR_RULE_MONITOR_SQL = f"""
WITH {sql.VALID_READINGS_CTE}, {sql.VALID_SENSOR_RULES_CTE}, {sql.build_threshold_cte("reading", "sensor_rule")} {_ROUTED_SQL}
"""


def cdc_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading ``alert`` or ``ok`` using the CDC feed's threshold in effect at the time."""
    job = create_one_off_job(spark)
    monitors.monitor_captured_rules(
        job, table_path(data_dir, "reading_lines"), table_path(data_dir, "rule_changes")
    )
    return _read_routed_outputs(job)


CDC_RULE_MONITOR_SQL = f"""
WITH {sql.VALID_READINGS_CTE}, {sql.CHANGES_CTE}, {sql.build_threshold_cte("reading", "change")} {_ROUTED_SQL}
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts on CDC thresholds into episodes with their start, end and peak level."""
    with temporary_settings(spark, JSON_SETTINGS):
        cdc_rules = materialize(
            as_rules(
                parsing.get_valid_rows(
                    parse_changes(load(spark, data_dir, "rule_changes"))
                )
            )
        )
    return rules.alert_episodes(load_valid_readings(spark, data_dir), cdc_rules)


ALERT_EPISODES_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, {sql.CHANGES_CTE}, {sql.build_threshold_cte("usable", "change")}, runs AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq)
              - row_number() OVER (PARTITION BY id, vc >= threshold ORDER BY seq) AS run
    FROM rated
)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
       count(*) AS n, max(vc) AS peak_vc
FROM runs WHERE vc >= threshold GROUP BY id, run
"""


def top_alerting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sensors by alert count per minute, using dynamic per-sensor thresholds."""
    sensor_rules = load_parsed(
        spark, data_dir, "sensor_rule_lines", parsing.SENSOR_RULE
    )
    alerts_df = rules.with_thresholds(
        load_valid_readings(spark, data_dir), sensor_rules
    ).filter(rules.is_alert())
    ranked_df = top_alerting(alerts_df).withColumnRenamed(
        "window_start", "minute_start"
    )
    return ranked_df.select("minute_start", "place", "id", "n_alerts", "peak_vc")


TOP_ALERTING_SENSORS_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, {sql.VALID_SENSOR_RULES_CTE}, {sql.build_threshold_cte("usable", "sensor_rule")}, counts AS (
    SELECT date_trunc('minute', arrived_at) AS minute_start, id, count(*) AS n_alerts, max(vc) AS peak_vc,
           min(seq) AS first_seq
    FROM rated WHERE vc >= threshold GROUP BY ALL
)
SELECT minute_start, (row_number() OVER (PARTITION BY minute_start ORDER BY n_alerts DESC, first_seq))::INT AS place,
       id, n_alerts, peak_vc
FROM counts QUALIFY place <= 3
"""


def _alerts_sql(condition: str) -> str:
    return f"""
WITH {sql.USABLE_READINGS_CTE}
SELECT seq, id, lag(vc) OVER in_order AS previous_vc, vc
FROM usable WINDOW in_order AS (PARTITION BY id ORDER BY seq) QUALIFY {condition}
"""


def level_change_alerts(
    spark: SparkSession, data_dir: str, delta: float = 0.0
) -> DataFrame:
    """Return readings whose level differs from the sensor's previous level."""
    return batch_jobs.backfill_change_alerts(
        spark, table_path(data_dir, "readings"), new_scratch_path(spark), delta
    )


LEVEL_CHANGE_ALERTS_SQL = _alerts_sql("vc <> previous_vc")


def consecutive_high_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings where the sensor's current and previous levels are both at or above the warning level."""
    return batch_jobs.backfill_high_alerts(
        spark, table_path(data_dir, "readings"), new_scratch_path(spark)
    )


CONSECUTIVE_HIGH_ALERTS_SQL = _alerts_sql("vc >= 10 AND previous_vc >= 10")


def consecutive_high_alerts_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert when two consecutive high readings from a sensor arrive less than five seconds apart."""
    job = create_one_off_job(spark)
    alerts.alert_on_consecutive_highs(
        job, table_path(data_dir, "readings"), expiry=5 * SECOND
    )
    return job.read("alerts")


CONSECUTIVE_HIGH_ALERTS_EXPIRING_SQL = _alerts_sql(
    "vc >= 10 AND previous_vc >= 10 AND arrived_at - lag(arrived_at) OVER in_order < INTERVAL 5 SECOND"
)


def followup_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow-up notices due five seconds after each reading."""
    job = create_one_off_job(spark)
    alerts.send_followups(job, table_path(data_dir, "readings"))
    return job.read("notices")


FOLLOWUP_NOTICES_SQL = f"WITH {sql.USABLE_READINGS_CTE} SELECT DISTINCT id, arrived_at + INTERVAL 5 SECOND AS due_at FROM usable"


def silent_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert, with the last reported level, each time a sensor is inactive for thirty seconds."""
    job = create_one_off_job(spark)
    alerts.alert_on_silence(job, table_path(data_dir, "readings"))
    return job.read("alerts")


SILENT_SENSOR_ALERTS_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, instants AS (
    SELECT id, arrived_at AS last_seen, arrived_at + INTERVAL 30 SECOND AS due_at, arg_max(vc, seq) AS last_vc
    FROM usable GROUP BY id, arrived_at
)
SELECT * FROM instants
QUALIFY coalesce(lead(last_seen) OVER (PARTITION BY id ORDER BY last_seen) > due_at, true)
    AND due_at <= max(last_seen) OVER ()
"""
