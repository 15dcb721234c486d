"""Queries for keyed table upserts and change data capture (CDC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import batch_jobs, schemas
from gaugeline.functions.aggregates import MEAN
from gaugeline.operators.changes import mean_with_retractions
from gaugeline.operators.json_parsing import parse_changes
from gaugeline.operators.parsing import get_valid_rows
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.inputs import (
    union_with_labels,
    load,
    create_one_off_job,
    table_path,
)
from gaugeline.session import (
    JSON_SETTINGS,
    materialize,
    new_scratch_path,
    temporary_settings,
)
from gaugeline.sinks.base import Rule
from gaugeline.sinks.messages import from_messages
from gaugeline.sources.capture import capture_changes
from gaugeline.streaming import ingest, upserts
from gaugeline.streaming.retraction import aggregate_rules


def peak_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw feed into a table of each sensor's first device timestamp and maximum level."""
    job = create_one_off_job(spark)
    upserts.keep_peaks(job, table_path(data_dir, "reading_lines"))
    return job.read("peaks")


PEAK_TABLE_UPSERT_SQL = f"""
WITH {sql.VALID_READINGS_CTE} SELECT id, arg_min(ts, seq) AS ts, max(vc) AS vc FROM reading GROUP BY id
"""


def split_to_topic_and_peak_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish low readings, upsert each sensor's peak among the high readings, and return both outputs."""
    job = create_one_off_job(spark)
    upserts.publish_low_and_keep_peaks(job, table_path(data_dir, "reading_lines"))
    combined_df = union_with_labels(
        "sink", topic=from_messages(job.read("messages")), table=job.read("peaks")
    )
    return combined_df.select("sink", "id", "ts", "vc")


SPLIT_TO_TOPIC_AND_PEAK_TABLE_SQL = f"""
WITH {sql.VALID_READINGS_CTE}
SELECT 'topic' AS sink, id, ts, vc FROM reading WHERE vc < 30
UNION ALL
SELECT 'table', id, arg_min(ts, seq), max(vc) FROM reading WHERE vc >= 30 GROUP BY id
"""


def _run_sensor_merge(spark: SparkSession, data_dir: str, rule: Rule) -> DataFrame:
    job = create_one_off_job(spark)
    upserts.merge_levels(
        job, table_path(data_dir, "readings"), rule, table_path(data_dir, "sensor_dim")
    )
    return job.read("sensors")


def _sensor_merge_sql(level: str) -> str:
    return f"""
WITH {sql.USABLE_READINGS_CTE}, fed AS (
    SELECT id, arg_min(ts, seq) AS ts, arg_max(vc, seq) AS latest, sum(vc) AS total, max(vc) AS peak
    FROM usable GROUP BY id
)
SELECT coalesce(stored.id, fed.id) AS id, if(stored.id IS NULL, fed.ts, stored.ts) AS ts,
       if(fed.id IS NULL, stored.vc, {level}) AS vc
FROM sensor_dim stored FULL JOIN fed ON stored.id = fed.id
"""


def merge_replace_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings into the sensor dimension table, overwriting each level with the latest reading."""
    return _run_sensor_merge(spark, data_dir, Rule.REPLACE)


MERGE_REPLACE_LEVEL_SQL = _sensor_merge_sql("latest")


def merge_add_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings into the sensor dimension table, adding each to its sensor's level exactly once."""
    return _run_sensor_merge(spark, data_dir, Rule.ADD)


MERGE_ADD_LEVEL_SQL = _sensor_merge_sql("if(stored.id IS NULL, 0, stored.vc) + total")


def merge_keep_higher_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings into the sensor dimension table, keeping the maximum of the stored and incoming levels."""
    return _run_sensor_merge(spark, data_dir, Rule.HIGHER)


MERGE_KEEP_HIGHER_LEVEL_SQL = _sensor_merge_sql(
    "if(NOT isnan(stored.vc) AND stored.vc > peak, stored.vc, peak)"
)


def edited_sensor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor dimension table after applying all external inserts, updates and deletes."""
    job = create_one_off_job(spark)
    upserts.apply_edits(
        job,
        table_path(data_dir, "sensor_dim_edits"),
        table_path(data_dir, "sensor_dim"),
    )
    return job.read("sensors")


EDITED_SENSOR_TABLE_SQL = """
WITH last AS (SELECT * FROM sensor_dim_edits WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id))
SELECT id, ts, vc FROM last WHERE deleted IS NOT TRUE
UNION ALL
SELECT id, ts, vc FROM sensor_dim ANTI JOIN last USING (id)
"""


def cdc_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold table's initial snapshot and subsequent changes as a typed changelog."""
    job = create_one_off_job(spark)
    ingest.log_changes(job, table_path(data_dir, "rule_changes"))
    return job.read("changes").drop("arrived_at")


CDC_CHANGE_LOG_SQL = f"WITH {sql.CHANGES_CTE} SELECT seq, op, before_id, before_vc, after_id, after_vc FROM change"


def cdc_opening_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the initial CDC snapshot of the sensor dimension table and return it as a typed changelog."""
    feed = capture_changes(
        spark, table_path(data_dir, "sensor_dim"), new_scratch_path(spark)
    )
    with temporary_settings(spark, JSON_SETTINGS):
        return materialize(
            get_valid_rows(parse_changes(feed)).select(
                "op", "before_id", "after_id", "after_vc"
            )
        )


CDC_OPENING_SNAPSHOT_SQL = """
SELECT 'r' AS op, NULL::VARCHAR AS before_id, id AS after_id, CASE WHEN isfinite(vc) THEN vc END AS after_vc
FROM sensor_dim
"""


def cdc_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff two sensor table snapshots and parse the resulting JSON insert, update and delete messages."""
    snapshot_paths = (
        table_path(data_dir, table) for table in ("sensor_dim", "sensor_dim_later")
    )
    messages = batch_jobs.diff_snapshots(
        spark, *snapshot_paths, new_scratch_path(spark)
    )
    envelope_schema = (
        f"op string, before struct<{schemas.SENSORS}>, after struct<{schemas.SENSORS}>"
    )
    value_columns = (
        F.col(image)[name].alias(f"{image}_{name}")
        for image in ("before", "after")
        for name in ("ts", "vc")
    )
    changes = messages.select(F.inline(F.array(F.from_json("line", envelope_schema))))
    return changes.select(
        "op", F.coalesce("after.id", "before.id").alias("id"), *value_columns
    )


CDC_SNAPSHOT_DIFF_SQL = """
SELECT CASE WHEN old.id IS NULL THEN 'c' WHEN new.id IS NULL THEN 'd' ELSE 'u' END AS op,
       coalesce(old.id, new.id) AS id, old.ts AS before_ts, old.vc AS before_vc, new.ts AS after_ts, new.vc AS after_vc
FROM sensor_dim old FULL JOIN sensor_dim_later new ON old.id = new.id
WHERE old.id IS DISTINCT FROM new.id OR old.ts IS DISTINCT FROM new.ts OR old.vc IS DISTINCT FROM new.vc
"""


def cdc_current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a replica of the threshold table after applying all CDC inserts, updates and deletes."""
    job = create_one_off_job(spark)
    upserts.mirror_rules(job, table_path(data_dir, "rule_changes"))
    return job.read("rules")


CDC_CURRENT_RULES_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT id, threshold, seq AS last_seq FROM change QUALIFY seq = max(seq) OVER (PARTITION BY id) AND NOT deleted
"""


def cdc_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's threshold history with validity intervals (SCD Type 2)."""
    return batch_jobs.build_rule_history(
        spark, table_path(data_dir, "rule_changes"), new_scratch_path(spark)
    )


CDC_RULE_HISTORY_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT seq, id, threshold, arrived_at AS valid_from, valid_to
FROM (SELECT *, lead(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at, seq) AS valid_to FROM change)
WHERE NOT deleted
"""


def retracting_mean_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of all sensor thresholds at the end of each minute that had a change."""
    with temporary_settings(spark, JSON_SETTINGS):
        return mean_with_retractions(load(spark, data_dir, "rule_changes")).toDF(
            "minute_start", "n", "mean_threshold"
        )


RETRACTING_MEAN_THRESHOLD_SQL = f"""
WITH {sql.CHANGES_CTE}, once AS (
    SELECT * FROM envelope QUALIFY seq = min(seq) OVER (PARTITION BY line)
), signed AS (
    SELECT arrived_at, 1 AS sign, after_vc AS vc FROM once UNION ALL SELECT arrived_at, -1, before_vc FROM once
), minutes AS (
    SELECT date_trunc('minute', arrived_at) AS minute_start, sum(sign) AS net_count, sum(sign * vc) AS net_sum
    FROM signed WHERE vc IS NOT NULL GROUP BY 1
)
SELECT minute_start, (sum(net_count) OVER so_far)::BIGINT AS n,
       CASE WHEN sum(net_count) OVER so_far > 0 THEN sum(net_sum) OVER so_far / sum(net_count) OVER so_far END
           AS mean_threshold
FROM minutes WINDOW so_far AS (ORDER BY minute_start)
"""


def custom_retracting_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold count and mean per basin, using a user-defined aggregate over the CDC feed."""
    job = create_one_off_job(spark)
    statement = "SELECT name AS basin, n, mean_of(thresholds) AS mean_threshold FROM rule_groups"
    aggregate_rules(
        job,
        table_path(data_dir, "rule_changes"),
        MEAN,
        "substring_index(id, '-', 1)",
        statement,
        "basin",
    )
    return job.read("result")


CUSTOM_RETRACTING_AGGREGATE_SQL = f"""
SELECT split_part(id, '-', 1) AS basin, count(*) FILTER (isfinite(threshold)) AS n,
       avg(threshold) FILTER (isfinite(threshold)) AS mean_threshold
FROM ({CDC_CURRENT_RULES_SQL}) GROUP BY basin
"""
