"""Queries written in Spark SQL over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.functions.sql import query_views
from gaugeline.operators import parsing
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.inputs import (
    load,
    load_parsed,
    load_timed_readings,
    create_one_off_job,
    table_path,
)
from gaugeline.streaming.sql import (
    Declared,
    publish_changelog,
    query_csv_feed,
    query_declared,
    query_readings,
)


def csv_topic_sql_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of a typed table that parses the raw stream as quoted CSV."""
    job = create_one_off_job(spark)
    query_csv_feed(
        job,
        table_path(data_dir, "reading_lines"),
        "SELECT seq, id, ts, vc FROM csv_feed",
    )
    return job.read("result")


_CSV_RECORD = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 3)

CSV_TOPIC_SQL_TABLE_SQL = f"""
WITH raw AS (
    SELECT seq, regexp_extract(line, '^{_CSV_RECORD}$', ['id', 'ts', 'vc']) AS record
    FROM reading_lines WHERE regexp_full_match(line, '{_CSV_RECORD}')
), unquoted AS (
    SELECT seq, [
        nullif(if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text), '')
        FOR text IN [record.id, record.ts, record.vc]
    ] AS field
    FROM raw
)
SELECT seq, field[1] AS id, {sql.parse_integer(sql.trim_whitespace("field[2]"))} AS ts, {sql.parse_decimal("field[3]")} AS vc
FROM unquoted WHERE (field[2] IS NULL OR ts IS NOT NULL) AND (field[3] IS NULL OR vc IS NOT NULL)
"""


def csv_feed_grouped_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final mean level per id from a grouped query over the CSV stream."""
    job = create_one_off_job(spark)
    statement = "SELECT id, avg(vc) AS vc FROM csv_feed GROUP BY id"
    query_csv_feed(job, table_path(data_dir, "reading_lines"), statement, keys=["id"])
    return job.read("result")


CSV_FEED_GROUPED_SQL = (
    f"SELECT id, avg(vc) AS vc FROM ({CSV_TOPIC_SQL_TABLE_SQL}) GROUP BY id"
)

# Salt the join key into 16 buckets so that a skewed site's scores do not overload one task's join state.
SCORE_COMBINATIONS = """
SELECT cout, score, age, vc
FROM (SELECT *, explode(sequence(0, 15)) AS part FROM staff JOIN sites USING (id))
JOIN (SELECT *, CAST(rand(1) * 16 AS INT) AS part FROM results) USING (id, part)
"""

COURSE_REPORT = """
SELECT cout, count(*) AS n, avg(score) AS mean_score, avg(age) AS mean_age, avg(vc) AS mean_vc
FROM combinations GROUP BY cout
"""


def multi_feed_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join people, scores and stored levels by site, then compute per-course means in a second statement."""
    job = create_one_off_job(spark)
    tables = {
        "staff": Declared("feed", table_path(data_dir, "people"), schemas.PEOPLE),
        "results": Declared("feed", table_path(data_dir, "scores"), schemas.SCORES),
        "sites": Declared("table", table_path(data_dir, "sensor_dim"), schemas.SENSORS),
    }
    query_declared(
        job,
        tables,
        COURSE_REPORT,
        keys=["cout"],
        views={"combinations": SCORE_COMBINATIONS},
    )
    return job.read("result")


MULTI_FEED_SQL_REPORT_SQL = """
SELECT cout, count(*) AS n, avg(score) AS mean_score, avg(age) AS mean_age, avg(vc) AS mean_vc
FROM people JOIN scores USING (id) JOIN sensor_dim USING (id) GROUP BY cout
"""


def stream_view_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, level and processing time of every reading."""
    job = create_one_off_job(spark)
    query_readings(
        job,
        table_path(data_dir, "readings"),
        "SELECT id, vc, pt FROM reading_feed",
        columns=["id", "vc"],
    )
    return job.read("result")


def insert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of an append-only query over the whole stream as a changelog of inserts."""
    job = create_one_off_job(spark)
    publish_changelog(job, table_path(data_dir, "readings"))
    return job.read("changelog")


INSERT_CHANGELOG_SQL = "SELECT '+I' AS op, id, ts, vc FROM readings"


def sensor_mean_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final mean level per sensor from a streaming aggregation."""
    job = create_one_off_job(spark)
    statement = "SELECT id, avg(vc) AS vc FROM reading_feed GROUP BY id"
    query_readings(job, table_path(data_dir, "readings"), statement, keys=["id"])
    return job.read("result")


SENSOR_MEAN_SQL = (
    f"WITH {sql.USABLE_READINGS_CTE} SELECT id, avg(vc) AS vc FROM usable GROUP BY id"
)


def sql_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum level per 10-second event-time window, including all late data."""
    statement = """
        SELECT id, window.start AS window_start, window.end AS window_end, max(vc) AS vc
        FROM timed_readings GROUP BY id, window(event_time, '10 seconds')
    """
    return query_views(
        {"timed_readings": load_timed_readings(spark, data_dir)}, statement
    )


SQL_WINDOW_MAX_SQL = f"WITH {sql.TIMED_READINGS_CTE} SELECT id, window_start, window_end, max(vc) AS vc FROM timed GROUP BY ALL"


def upper_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's id and its uppercase form, using a registered SQL function."""
    readings_df = load(spark, data_dir, "readings", schemas.READINGS)
    return query_views(
        {"all_readings": readings_df},
        "SELECT seq, id, upper_case(id) AS id_upper FROM all_readings",
    )


# DuckDB's upper() maps characters one to one, so handle the only expanding character in the ids explicitly.
UPPER_CASE_IDS_SQL = (
    "SELECT seq, id, upper(replace(id, 'ß', 'SS')) AS id_upper FROM readings"
)


def unpack_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each tag into one row per word pair, using a registered SQL table function."""
    tags_df = load_parsed(spark, data_dir, "tag_lines", parsing.TAG)
    statement = (
        "SELECT seq, pos, tag, word1, word2 FROM valid_tags, LATERAL unpack_pairs(tag)"
    )
    return query_views({"valid_tags": tags_df}, statement)


UNPACK_TAG_PAIRS_SQL = f"""
WITH {sql.VALID_TAGS_CTE}, pieces AS (
    SELECT seq, tag, generate_subscripts(list, 1) AS pos, string_split(unnest(list), '_') AS words
    FROM (SELECT *, string_split(rtrim(tag, '-'), '-') AS list FROM tagging WHERE rtrim(tag, '-') <> '')
)
SELECT seq, pos::INT AS pos, tag, words[1] AS word1, words[2] AS word2 FROM pieces
"""
