"""Word count and line count queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.running import running_count
from gaugeline.operators.sketches import frequent_words
from gaugeline.plans.frames import ensure_parallelism
from gaugeline.queries.inputs import load, create_one_off_job, table_path
from gaugeline.streaming import aggregates, traces

WORDS_SQL = """words AS (
    SELECT seq, generate_subscripts(list, 1)::INT AS pos, unnest(list) AS word
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS list FROM text_lines)
    WHERE line = '' OR rtrim(line, ' ') <> ''
)"""


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word occurrence in the operator notes with that word's running count."""
    job = create_one_off_job(spark)
    traces.trace_word_counts(job, table_path(data_dir, "text_lines"))
    return job.read("trace")


RUNNING_WORD_COUNT_SQL = f"""
WITH {WORDS_SQL} SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n FROM words
"""


def feed_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-word totals maintained by a streaming word count over the operator notes."""
    job = create_one_off_job(spark)
    aggregates.keep_word_counts(job, table_path(data_dir, "text_lines"))
    return job.read("words")


FEED_WORD_TOTALS_SQL = (
    f"WITH {WORDS_SQL} SELECT word, count(*) AS n FROM words GROUP BY word"
)


def running_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-null line with the running count of identical lines."""
    lines_df = load(spark, data_dir, "text_lines").filter(F.col("line").isNotNull())
    return running_count(lines_df.select("seq", "line"), key="line")


RUNNING_LINE_COUNT_SQL = """
SELECT seq, line, row_number() OVER (PARTITION BY line ORDER BY seq) AS n FROM text_lines WHERE line IS NOT NULL
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words with a frequency of at least 0.5% across the documents, with approximate counts."""
    return frequent_words(
        ensure_parallelism(load(spark, data_dir, "documents", "text string"))
    )
