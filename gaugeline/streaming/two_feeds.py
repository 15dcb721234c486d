"""Align two line feeds by arrival time, so that results never depend on which feed was read first."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.operators.parsing import (
    Parser,
    get_valid_rows,
    get_rejected_lines,
    clear_valid_line_text,
)
from gaugeline.plans.frames import alias_columns, ensure_parallelism
from gaugeline.sources.feeds import FeedSource
from gaugeline.streaming.batch import FEED, Batch
from gaugeline.streaming.ingest import REJECTS
from gaugeline.streaming.job import Job


def run_aligned_feeds(
    job: Job,
    feeds: Mapping[str, tuple[FeedSource, Parser]],
    handler: Callable[[Batch, DataFrame], None],
) -> StreamingQuery:
    """Pass the valid rows of all feeds to ``handler`` once every feed has advanced past their arrival time.

    Rows from a feed that is ahead are buffered in the job's state, while late rows are released
    immediately. Invalid lines go to the ``rejects`` output.
    """
    parsers = {name: parse for name, (_, parse) in feeds.items()}

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        return clear_valid_line_text(
            _parse_by_feed(ensure_parallelism(lines_df), parsers)
        )

    def process_batch(batch: Batch) -> None:
        batch.append(REJECTS, get_rejected_lines(batch.rows, F.col(FEED)))
        handler(batch, batch.due(get_valid_rows(batch.rows)))

    return job.run_clocked(
        {
            name: job.open(source, schemas.LINES, name)
            for name, (source, _) in feeds.items()
        },
        process_batch,
        parse_lines,
    )


def filter_by_feed(df: DataFrame, feed_name: str) -> DataFrame:
    return df.filter(F.col(FEED) == feed_name)


def _parse_by_feed(lines_df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Parse each line with its feed's parser, adding the status and parsed fields. Other feeds' fields are null.

    Filters on a micro-batch are not pushed down to its sources, so a branch per feed would rescan every source.
    Instead, the parsers are applied in sequence, each with the other feeds' lines masked as null.
    """
    df = lines_df.withColumnRenamed("line", "_line")
    fields = {}
    for feed, parse in parsers.items():
        is_current_feed = F.col(FEED) == feed
        masked_df = df.withColumn("line", F.when(is_current_feed, F.col("_line")))
        parsed_df = parse(masked_df)
        aliases = {
            name: f"_{feed}_{name}"
            for name in parsed_df.columns
            if name not in masked_df.columns
        }
        df = parsed_df.withColumnsRenamed(aliases)
        for name, alias in aliases.items():
            fields[name] = F.when(is_current_feed, F.col(alias)).otherwise(
                fields.get(name)
            )
    return df.withColumn("line", F.col("_line")).select(
        *lines_df.columns, *alias_columns(fields)
    )
