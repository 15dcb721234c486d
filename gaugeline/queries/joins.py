"""Queries that join readings with equipment tags, other feeds and the sensor dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import parsing
from gaugeline.operators.joins import (
    lookup_join_as_of,
    window_or_interval_join,
    with_nearest_tag,
)
from gaugeline.operators.lateness import with_joint_progress
from gaugeline.operators.rules import DEFAULT_THRESHOLD
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.inputs import (
    union_with_labels,
    load,
    load_parsed,
    load_valid_readings,
    create_one_off_job,
    table_path,
)
from gaugeline.session import materialize
from gaugeline.streaming import joins
from gaugeline.streaming.two_feeds import filter_by_feed

_BOTH_FEEDS_SQL = f"""{sql.VALID_READINGS_CTE}, {sql.VALID_TAGS_CTE}, line AS (
    SELECT * FROM (SELECT 'reading' AS feed, * FROM reading UNION ALL BY NAME SELECT 'tag' AS feed, * FROM tagging)
    WHERE {sql.TS_SECONDS_IN_RANGE}
)"""

_JOINT_PROGRESS_SQL = f"""{_BOTH_FEEDS_SQL}, progress AS (
    SELECT *, if(reading_ts IS NULL OR tag_ts IS NULL, -1, least(reading_ts, tag_ts)) AS joint_ts
    FROM (
        SELECT *, max(ts) FILTER (feed = 'reading') OVER earlier AS reading_ts,
               max(ts) FILTER (feed = 'tag') OVER earlier AS tag_ts
        FROM line WINDOW earlier AS (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
)"""


def _pairs_sql(lines: str, condition: str, *extra_columns: str) -> str:
    columns = ", ".join(
        ["r.seq AS reading_seq, t.seq AS tag_seq, r.id, t.tag, r.vc", *extra_columns]
    )
    return f"""SELECT {columns}
FROM {lines} r JOIN {lines} t ON r.id = t.id WHERE r.feed = 'reading' AND t.feed = 'tag' AND ({condition})"""


def _load_stored_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    readings = load_parsed(spark, data_dir, "reading_lines", parsing.TIMED_READING)
    return readings, load_parsed(spark, data_dir, "tag_lines", parsing.TIMED_TAG)


def _materialize_parsed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize both feeds' valid rows, labeled by ``feed``, for queries that scan them twice."""
    readings, tags = _load_stored_feeds(spark, data_dir)
    return materialize(union_with_labels("feed", reading=readings, tag=tags))


def tag_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings and tags by sensor and ten-second window, dropping rows that arrive after it closes."""
    job = create_one_off_job(spark)
    joins.join_tags_by_window(
        job, table_path(data_dir, "reading_lines"), table_path(data_dir, "tag_lines")
    )
    return job.read("pairs")


TAG_WINDOW_JOIN_SQL = f"""
WITH {_JOINT_PROGRESS_SQL}, kept AS (SELECT * FROM progress WHERE joint_ts < ts // 10 * 10 + 10)
{_pairs_sql("kept", "r.ts // 10 = t.ts // 10")}
"""


def tag_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sensor's readings and tags that are at most five seconds apart, dropping late rows."""
    job = create_one_off_job(spark)
    joins.join_tags_by_interval(
        job, table_path(data_dir, "reading_lines"), table_path(data_dir, "tag_lines")
    )
    return job.read("pairs")


TAG_INTERVAL_JOIN_SQL = f"""
WITH {_JOINT_PROGRESS_SQL}, kept AS (SELECT * FROM progress WHERE joint_ts <= ts)
{_pairs_sql("kept", "abs(r.ts - t.ts) <= 5")}
"""


def tag_join_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the window and interval tag joins, including pairs that the streaming joins drop as late."""
    feeds_df = _materialize_parsed_feeds(spark, data_dir)
    pairs = window_or_interval_join(
        filter_by_feed(feeds_df, "reading"), filter_by_feed(feeds_df, "tag")
    )
    return pairs.withColumnRenamed("within_reach", "within_5s")


_PAIR_FLAGS_SQL = (
    "r.ts // 10 = t.ts // 10 AS same_window, abs(r.ts - t.ts) <= 5 AS within_5s"
)

TAG_JOIN_BACKFILL_SQL = f"WITH {_BOTH_FEEDS_SQL} {_pairs_sql('line', 'same_window OR within_5s', _PAIR_FLAGS_SQL)}"


def two_feed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings and tags that arrived behind the combined watermark of both feeds."""
    late_df = with_joint_progress(
        _materialize_parsed_feeds(spark, data_dir), ["reading", "tag"]
    ).filter(F.col("ts") < F.col("joint_ts"))
    return late_df.select("feed", "seq", "id", "ts", "joint_ts")


TWO_FEED_LATE_ROWS_SQL = f"""
WITH {_JOINT_PROGRESS_SQL} SELECT feed, seq, id, ts, joint_ts FROM progress WHERE ts < joint_ts
"""


def alerts_with_nearest_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each high reading with its sensor's nearest equipment tag within five seconds, if any."""
    readings, tags = _load_stored_feeds(spark, data_dir)
    return with_nearest_tag(
        readings.filter(F.col("vc") >= DEFAULT_THRESHOLD).drop("arrived_at"), tags
    )


ALERTS_WITH_NEAREST_TAG_SQL = f"""
WITH {_BOTH_FEEDS_SQL}
SELECT r.seq, r.id, r.ts, r.vc, t.tag, t.ts - r.ts AS offset_s
FROM line r LEFT JOIN line t ON t.feed = 'tag' AND r.id = t.id AND t.ts BETWEEN r.ts - 5 AND r.ts + 5
WHERE r.vc >= 30
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY abs(t.ts - r.ts), t.ts, t.seq) = 1
"""


def join_and_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join people and scores by site and look up the site's level in the sensor dimension table."""
    job = create_one_off_job(spark)
    joins.enrich_scores(
        job,
        *(table_path(data_dir, table) for table in ("people", "scores", "sensor_dim")),
    )
    return job.read("pairs")


JOIN_AND_LOOKUP_ENRICH_SQL = """
SELECT id, name, age, cout, score, vc, make_timestamp(epoch_us(people.arrived_at)) AS pt
FROM people JOIN scores USING (id) JOIN sensor_dim USING (id)
"""


def readings_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings with the level from the sensor dimension table, dropping unmatched readings."""
    job = create_one_off_job(spark)
    joins.enrich_readings(
        job, table_path(data_dir, "readings"), table_path(data_dir, "sensor_dim")
    )
    return job.read("readings").drop("arrived_at")


READINGS_LOOKUP_ENRICH_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}
SELECT seq, id, usable.ts, usable.vc, sensor_dim.vc AS stored_vc FROM usable JOIN sensor_dim USING (id)
"""


def readings_temporal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings with the sensor's stored level as of their arrival time, dropping unmatched readings."""
    stored_level = F.col("vc").alias("stored_vc")
    sensor_dim = load(spark, data_dir, "sensor_dim", schemas.SENSORS).select(
        "id", stored_level
    )
    edits = load(spark, data_dir, "sensor_dim_edits", schemas.SENSOR_EDITS).select(
        "*", stored_level
    )
    return lookup_join_as_of(
        load_valid_readings(spark, data_dir), sensor_dim, edits
    ).drop("arrived_at")


READINGS_TEMPORAL_LOOKUP_SQL = f"""
WITH {sql.USABLE_READINGS_CTE}, edit AS (
    SELECT id, {sql.ARRIVAL_TIMESTAMP} AS since, vc, coalesce(deleted, false) AS deleted FROM sensor_dim_edits
    QUALIFY row_number() OVER (PARTITION BY id, arrived_at ORDER BY seq DESC) = 1
)
SELECT r.seq, r.id, r.ts, r.vc, if(edit.id IS NULL, stored.vc, edit.vc) AS stored_vc
FROM usable r ASOF LEFT JOIN edit ON r.id = edit.id AND r.arrived_at >= edit.since
LEFT JOIN sensor_dim stored ON stored.id = r.id
WHERE coalesce(NOT edit.deleted, stored.id IS NOT NULL)
"""
