"""Ingestion jobs that validate, parse and route a feed. They are stateless apart from source offsets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.functions.times import format_interval
from gaugeline.operators import parsing
from gaugeline.operators.cleaning import filter_valid_readings
from gaugeline.operators.json_parsing import (
    check_json_objects,
    parse_changes,
    parse_json_readings,
)
from gaugeline.operators.parsing import (
    LineFormat,
    Parser,
    get_valid_rows,
    get_rejected_lines,
)
from gaugeline.operators.rules import DEFAULT_THRESHOLD
from gaugeline.plans.frames import ensure_parallelism
from gaugeline.sinks.messages import to_messages
from gaugeline.sources.feeds import FeedSource
from gaugeline.streaming.batch import Batch
from gaugeline.streaming.job import Job

REJECTS = "rejects"


def parse_and_quarantine(batch: Batch, parser: Parser, feed_name: str) -> DataFrame:
    """Parse a batch of lines, write invalid lines to ``rejects`` and return the valid typed rows."""
    parsed_df = batch.reuse(
        parsing.clear_valid_line_text(parser(ensure_parallelism(batch.rows)))
    )
    batch.append(REJECTS, get_rejected_lines(parsed_df, feed_name))
    return get_valid_rows(parsed_df)


def parse_and_quarantine_readings(
    batch: Batch, line_format: LineFormat = parsing.READING
) -> DataFrame:
    return parse_and_quarantine(batch, line_format.parse, "reading")


def ingest_readings(job: Job, lines: FeedSource) -> StreamingQuery:
    """Parse raw reading lines and append them to a typed table. Outputs: ``readings``, ``rejects``."""
    return job.run(
        job.open(lines, schemas.LINES),
        lambda batch: batch.append("readings", parse_and_quarantine_readings(batch)),
    )


def ingest_json_readings(job: Job, lines: FeedSource) -> StreamingQuery:
    """Parse JSON device messages and append them to a typed table. Outputs: ``readings``, ``rejects``."""

    def process_batch(batch: Batch) -> None:
        batch.append(
            "readings", parse_and_quarantine(batch, parse_json_readings, "json")
        )

    return job.run(job.open(lines, schemas.LINES), process_batch)


def publish_readings(job: Job, lines: FeedSource) -> StreamingQuery:
    """Publish raw reading lines as unkeyed JSON messages. Outputs: ``messages``, ``rejects``."""

    def process_batch(batch: Batch) -> None:
        batch.append("messages", to_messages(parse_and_quarantine_readings(batch)))

    return job.run(job.open(lines, schemas.LINES), process_batch)


def load_warehouse(
    job: Job, lines: FeedSource, columns: str = schemas.WAREHOUSE, separator: str = "\t"
) -> StreamingQuery:
    """Load delimited lines into an append-only table. Outputs: ``table``, ``rejects``.

    Each line is validated against the schema in ``columns``. A failed load is retried up to
    the job's retry limit, three times by default.
    """
    line_format = parsing.load_format(columns, separator)

    def process_batch(batch: Batch) -> None:
        batch.append(
            "table",
            parse_and_quarantine(batch, line_format.parse, "warehouse").select(
                *line_format.fields
            ),
        )

    return job.run(job.open(lines, schemas.LINES), process_batch)


def log_changes(job: Job, changes: FeedSource) -> StreamingQuery:
    """Append a table's CDC snapshot and change events to a typed changelog. Outputs: ``changes``, ``rejects``."""

    def process_batch(batch: Batch) -> None:
        batch.append("changes", parse_and_quarantine(batch, parse_changes, "change"))

    return job.run(job.open(changes, schemas.LINES), process_batch)


def clean_json(job: Job, lines: FeedSource) -> StreamingQuery:
    """Separate valid JSON objects from other lines, which are written unchanged. Outputs: ``clean``, ``dirty``."""

    def process_batch(batch: Batch) -> None:
        validated_df = batch.reuse(check_json_objects(ensure_parallelism(batch.rows)))
        is_valid = F.col("status") == parsing.OK
        batch.append("clean", validated_df.filter(is_valid).drop("status"))
        batch.append("dirty", validated_df.filter(~is_valid).drop("status"))

    return job.run(job.open(lines, schemas.LINES), process_batch)


def split_by_level(
    job: Job,
    readings: FeedSource,
    level: float = DEFAULT_THRESHOLD,
    level_is_high: bool = False,
) -> StreamingQuery:
    """Route readings above ``level`` (inclusive if ``level_is_high``) to ``main`` and the rest to ``side``."""

    def process_batch(batch: Batch) -> None:
        is_high = F.col("vc") >= level if level_is_high else F.col("vc") > level
        batch.append("main", batch.rows.filter(is_high))
        batch.append("side", batch.rows.filter(~is_high))

    return job.run(open_readings_stream(job, readings), process_batch)


def open_readings_stream(
    job: Job, readings: FeedSource, retention: timedelta | None = None
) -> DataFrame:
    """Open a typed readings stream, dropping rows without an ID, a timestamp or a finite level.

    ``retention`` sets a watermark: Spark evicts a window's state that long after its end and drops later rows for it.
    """
    valid_df = filter_valid_readings(job.open(readings, schemas.READINGS))
    return (
        valid_df
        if retention is None
        else valid_df.withWatermark("arrived_at", format_interval(retention))
    )
