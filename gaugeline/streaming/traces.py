"""Streaming jobs that compute a running result for each row of a feed, based on the preceding rows.

They run the same operators as batch jobs, backed by a state store that holds one row per key.
Unlike a per-key state function, this lets a hot key's rows in a micro-batch be spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Literal, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.functions.times import SECOND
from gaugeline.operators import running
from gaugeline.operators.changes import mean_changelog
from gaugeline.operators.cleaning import with_event_time
from gaugeline.operators.lateness import watermarks
from gaugeline.operators.windows import count_window_max
from gaugeline.operators.words import running_word_count, word_count
from gaugeline.plans.frames import join_null_safe, union_all
from gaugeline.plans.memory import KeyedState
from gaugeline.sources.feeds import FeedSource
from gaugeline.streaming.batch import Batch, BatchStateStore
from gaugeline.streaming.ingest import open_readings_stream
from gaugeline.streaming.job import Job


class OrderedOperator(Protocol):
    def __call__(
        self, rows: DataFrame, /, *, memory: KeyedState | None
    ) -> DataFrame: ...


Statistic = Literal[
    "sum", "mean", "max", "maxima", "top", "histogram", "distinct", "mean_changelog"
]

STATISTICS: dict[Statistic, OrderedOperator] = {
    "sum": running.running_sum,
    "mean": running.running_mean,
    "max": running.running_max,
    "maxima": running.running_maxima,
    "top": running.running_top,
    "histogram": running.running_histogram,
    "distinct": running.running_distinct,
    "mean_changelog": mean_changelog,
}


def trace(job: Job, stream: DataFrame, operator: OrderedOperator) -> StreamingQuery:
    """Apply an ordered operator to each micro-batch and append the results. Output: ``trace``."""

    def process_batch(batch: Batch) -> None:
        batch.append(
            "trace", operator(batch.reuse(batch.rows), memory=batch.memory("trace"))
        )

    return job.run(stream, process_batch)


def run_count_operator(
    job: Job, stream: DataFrame, totals_df: DataFrame, operator: OrderedOperator
) -> StreamingQuery:
    """Like :func:`trace`, for an operator that counts rows over an unbounded key space.

    ``totals_df`` is the streaming aggregation of the same counts, in column ``n``. Spark's state store holds them and
    emits only the counts that a micro-batch updated, so the cost per batch does not grow with the number of keys seen.
    """

    def process_batch(batch: Batch) -> None:
        is_total = F.col("total").isNotNull()
        state_store = _CountStateStore(
            batch, "trace", batch.rows.filter(is_total).select("total.*")
        )
        batch.append(
            "trace",
            operator(batch.rows.filter(~is_total).drop("total"), memory=state_store),
        )

    return job.run_stateful(
        union_all([stream, totals_df.select(F.struct("*").alias("total"))]),
        process_batch,
    )


def trace_readings(
    job: Job, readings: FeedSource, statistic: Statistic = "sum"
) -> StreamingQuery:
    """Append a running per-sensor statistic for every reading. Output: ``trace``."""
    return trace(job, open_readings_stream(job, readings), STATISTICS[statistic])


def trace_count_windows(
    job: Job, readings: FeedSource, size: int = 3, slide: int | None = None
) -> StreamingQuery:
    """Append the maximum of each sensor's last ``size`` readings, every ``slide`` readings. Output: ``trace``."""
    return trace(
        job,
        open_readings_stream(job, readings),
        partial(count_window_max, size=size, slide=slide),
    )


def trace_watermarks(
    job: Job, readings: FeedSource, disorder: timedelta = 2 * SECOND
) -> StreamingQuery:
    """Append the feed's watermark after every reading, and how far out of order the reading was. Output: ``trace``."""
    return trace(
        job,
        with_event_time(open_readings_stream(job, readings)),
        partial(watermarks, disorder=disorder),
    )


def trace_word_counts(job: Job, lines: FeedSource) -> StreamingQuery:
    """Append a running occurrence count for every word of a text feed. Output: ``trace``."""
    stream = job.open(lines, schemas.LINES)
    return run_count_operator(job, stream, word_count(stream), running_word_count)


def trace_line_counts(job: Job, lines: FeedSource) -> StreamingQuery:
    """Append a running occurrence count for every non-null line of a text feed. Output: ``trace``."""
    non_null_df = job.open(lines, schemas.LINES).filter(F.col("line").isNotNull())
    totals_df = non_null_df.groupBy("line").agg(F.count("*").alias("n"))
    return run_count_operator(
        job, non_null_df, totals_df, partial(running.running_count, key="line")
    )


def split_first_from_repeats(job: Job, readings: FeedSource) -> StreamingQuery:
    """Route each sensor's first reading to the ``first`` output and all later ones to ``repeat``."""

    def process_batch(batch: Batch) -> None:
        counted_df = batch.reuse(
            running.running_count(batch.rows, memory=batch.memory("counts"))
        )
        batch.append("first", counted_df.filter(F.col("n") == 1).drop("n"))
        batch.append("repeat", counted_df.filter(F.col("n") > 1).drop("n"))

    return job.run(open_readings_stream(job, readings), process_batch)


@dataclass(frozen=True)
class _CountStateStore(BatchStateStore):
    """Derives pre-batch counts by subtracting the batch's row counts from the post-batch ``totals``."""

    totals: DataFrame

    def recall(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        if self.batch.number == 1:
            return None
        joined_df = join_null_safe(
            self.totals, rows.groupBy(*keys).count(), keys, "inner"
        )
        return self.reuse(
            joined_df.select(*keys, (F.col("n") - F.col("count")).alias("n"))
        )

    def store(self, state: DataFrame, keys: Sequence[str]) -> None:
        """No-op: Spark's state store already holds the updated counts."""
