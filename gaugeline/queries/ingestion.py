"""Queries that validate, parse, publish and store feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import batch_jobs
from gaugeline.operators.cleaning import filter_lines_equal_to
from gaugeline.operators.parsing import OK
from gaugeline.plans.frames import union_all
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.inputs import (
    union_with_labels,
    load,
    create_one_off_job,
    table_path,
)
from gaugeline.session import new_scratch_path
from gaugeline.sinks.messages import from_messages
from gaugeline.sinks.parquet import read_table
from gaugeline.streaming import ingest


def validate_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed values or the quarantine reason for each raw reading line."""
    output_path = new_scratch_path(spark)
    valid_df = batch_jobs.validate_readings(
        spark, table_path(data_dir, "reading_lines"), output_path
    )
    rejected_df = read_table(spark, f"{output_path}/rejects").withColumnRenamed(
        "reason", "status"
    )
    return union_all([valid_df.withColumn("status", F.lit(OK)), rejected_df]).select(
        "seq", "status", "id", "ts", "vc"
    )


VALIDATE_READING_LINES_SQL = f"""
WITH {sql.VALID_READINGS_CTE}
SELECT seq,
       CASE WHEN line IS NULL THEN 'null_line'
            WHEN len(field) < 3 THEN 'too_few_fields'
            WHEN ({sql.parse_integer("field[2]")}) IS NULL THEN 'bad_ts'
            WHEN ({sql.parse_decimal("field[3]")}) IS NULL THEN 'bad_vc'
            ELSE 'ok' END AS status,
       id, ts, vc
FROM (SELECT seq, line, string_split(line, ',') AS field FROM reading_lines) LEFT JOIN reading USING (seq)
"""


def validate_side_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the tag and threshold feeds with a validity flag and, if valid, its parsed values."""
    output_path = new_scratch_path(spark)
    feed_paths = (
        table_path(data_dir, table)
        for table in ("tag_lines", "sensor_rule_lines", "global_rule_lines")
    )
    valid_df = batch_jobs.validate_side_feeds(
        spark, *feed_paths, output_path
    ).withColumn("is_valid", F.lit(True))
    rejected_df = read_table(spark, f"{output_path}/rejects").withColumn(
        "is_valid", F.lit(False)
    )
    return union_all([valid_df, rejected_df]).select(
        "feed", "seq", "is_valid", "id", "ts", "tag", "threshold"
    )


VALIDATE_SIDE_FEEDS_SQL = f"""
WITH {sql.VALID_TAGS_CTE}, {sql.VALID_SENSOR_RULES_CTE}, {sql.VALID_GLOBAL_RULES_CTE}
SELECT 'tag' AS feed, seq, tag IS NOT NULL AS is_valid, id, ts, tag, NULL::DOUBLE AS threshold
FROM tag_lines LEFT JOIN tagging USING (seq)
UNION ALL
SELECT 'sensor_rule', seq, threshold IS NOT NULL, id, NULL, NULL, threshold
FROM sensor_rule_lines LEFT JOIN sensor_rule USING (seq)
UNION ALL
SELECT 'global_rule', seq, threshold IS NOT NULL, NULL, NULL, NULL, threshold
FROM global_rule_lines LEFT JOIN global_rule USING (seq)
"""


def json_readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid JSON device messages into typed readings with their battery level."""
    valid_df = batch_jobs.validate_json_readings(
        spark, table_path(data_dir, "json_lines"), new_scratch_path(spark)
    )
    return valid_df.drop("arrived_at")


# Applying json_merge_patch to an empty object keeps the last value of any duplicate key.
JSON_READINGS_INGEST_SQL = f"""
SELECT * FROM (
    SELECT seq, {sql.json_string("$.id")} AS id, {sql.json_integer("$.ts")} AS ts,
           {sql.json_number("$.vc")} AS vc, {sql.json_integer("$.status.battery")} AS battery
    FROM (SELECT seq, json_merge_patch('{{}}', {sql.JSON_OBJECT}) AS document FROM json_lines)
) WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
"""


def json_object_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each device message ``clean`` if it is a JSON object and ``dirty`` otherwise."""
    job = create_one_off_job(spark)
    ingest.clean_json(job, table_path(data_dir, "json_lines"))
    return union_with_labels(
        "route", clean=job.read("clean"), dirty=job.read("dirty")
    ).drop("arrived_at")


JSON_OBJECT_CLEAN_SQL = f"""
SELECT seq, line, if(({sql.JSON_OBJECT}) IS NULL, 'dirty', 'clean') AS route FROM json_lines
"""


def publish_readings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw reading lines as JSON and return the messages with their deserialized values."""
    job = create_one_off_job(spark)
    ingest.publish_readings(job, table_path(data_dir, "reading_lines"))
    return from_messages(job.read("messages"))


def warehouse_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full tab-separated feed and return the resulting warehouse table."""
    job = create_one_off_job(spark)
    ingest.load_warehouse(job, table_path(data_dir, "warehouse_lines"))
    return job.read("table")


WAREHOUSE_STREAM_LOAD_SQL = rf"""
SELECT {sql.parse_integer("field[1]", "INT")} AS site_no, {sql.parse_integer("field[2]", "INT")} AS area_no,
       nullif(field[3], '\N') AS user_name, {sql.parse_integer("field[4]", "INT")} AS amount
FROM (SELECT string_split(line, chr(9)) AS field FROM warehouse_lines)
WHERE len(field) = 4
  AND (site_no IS NOT NULL OR field[1] = '\N')
  AND (area_no IS NOT NULL OR field[2] = '\N')
  AND (amount IS NOT NULL OR field[4] = '\N')
"""


def stored_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sensor dimension table and return the exported rows."""
    return batch_jobs.export_table(
        spark, table_path(data_dir, "sensor_dim"), new_scratch_path(spark)
    )


STORED_TABLE_EXPORT_SQL = "SELECT id, ts, vc FROM sensor_dim"


def filter_exact_lines(
    spark: SparkSession, data_dir: str, word: str = "flood"
) -> DataFrame:
    """Return the operator notes that exactly match ``word``."""
    return filter_lines_equal_to(load(spark, data_dir, "text_lines"), word).select(
        "seq", "line"
    )


FILTER_EXACT_LINES_SQL = "SELECT seq, line FROM text_lines WHERE line = 'flood'"


def split_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route readings above 30 to the ``main`` output and the rest to ``side``, and return both."""
    job = create_one_off_job(spark)
    ingest.split_by_level(job, table_path(data_dir, "readings"))
    return union_with_labels(
        "route", main=job.read("main"), side=job.read("side")
    ).drop("arrived_at")


SPLIT_BY_LEVEL_SQL = f"WITH {sql.USABLE_READINGS_CTE} SELECT seq, id, ts, vc, if(vc > 30, 'main', 'side') AS route FROM usable"


def partition_by_sensor(
    spark: SparkSession, data_dir: str, shards: int = 4
) -> DataFrame:
    """Partition readings by sensor ID and return each reading's shard."""
    sharded_df = batch_jobs.shard_by_sensor(
        spark, table_path(data_dir, "readings"), new_scratch_path(spark), shards
    )
    return sharded_df.select("seq", "id", "shard")


def rebalance_lines(spark: SparkSession, data_dir: str, shards: int = 4) -> DataFrame:
    """Rebalance notes evenly across shards and return each note's shard."""
    sharded_df = batch_jobs.rebalance(
        spark, table_path(data_dir, "text_lines"), new_scratch_path(spark), shards
    )
    return sharded_df.select("seq", "line", "shard")
