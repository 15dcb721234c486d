"""Track event-time progress and classify late data per row.

Spark's built-in watermark advances between batches and silently drops late rows, so its results depend on
batch boundaries. Here progress is a running maximum in arrival order, which is exact and independent of batching.
Rows need an ``event_time``; see :func:`~gaugeline.operators.cleaning.with_event_time`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import floor_to
from gaugeline.functions.times import (
    MILLISECOND,
    SECOND,
    to_micros,
    add_duration,
    window_start,
)
from gaugeline.plans import folds
from gaugeline.plans.frames import alias_columns, union_all
from gaugeline.plans.memory import KeyedState
from gaugeline.plans.staircase import PrefixMaxima, with_preceding_maxima
from gaugeline.plans.timeline import with_running_aggregates

ON_TIME = "on_time"
ALLOWED_LATE = "allowed_late"
TOO_LATE = "too_late"


@dataclass(frozen=True)
class EventWindows:
    """Tumbling event-time windows.

    Attributes:
        size: The window duration.
        disorder: The out-of-orderness bound. A window fires once progress is this far past its end.
        lateness: The allowed lateness. A window stays open this long after firing and fires again for each late row.
    """

    size: timedelta = 10 * SECOND
    disorder: timedelta = 2 * SECOND
    lateness: timedelta = 2 * SECOND

    def bounds(self) -> dict[str, Column]:
        start = window_start(F.col("event_time"), self.size)
        return {"window_start": start, "window_end": add_duration(start, self.size)}

    def coarse_time(self) -> Column:
        """Return event time in microseconds, floored to the coarsest granularity at which windows fire and expire."""
        granularity_us = math.gcd(
            to_micros(self.size), to_micros(self.disorder), to_micros(self.lateness)
        )
        return floor_to(F.unix_micros("event_time"), granularity_us)

    def has_fired(self, progress: Column) -> Column:
        """Return whether a row's window has fired at ``progress`` (microseconds), or null if progress is null."""
        return progress >= F.unix_micros("window_end") + to_micros(self.disorder)

    def timeliness(self, progress: Column) -> Column:
        has_expired = self.has_fired(progress - to_micros(self.lateness))
        return (
            F.when(has_expired, TOO_LATE)
            .when(self.has_fired(progress), ALLOWED_LATE)
            .otherwise(ON_TIME)
        )


DEFAULT_WINDOWS = EventWindows()


def with_progress(
    rows: DataFrame, *, order: str = "seq", memory: KeyedState | None = None
) -> DataFrame:
    """Add ``progress``, the running maximum event time across all keys, including the current row."""
    return with_running_aggregates(
        rows,
        [],
        [order],
        {"progress": folds.highest(F.col("event_time"))},
        memory=memory,
    )


def lag_ms() -> Column:
    """Return how far a row's event time lags the feed's progress, in milliseconds."""
    return F.unix_millis("progress") - F.unix_millis("event_time")


def watermarks(
    rows: DataFrame,
    disorder: timedelta = 2 * SECOND,
    *,
    memory: KeyedState | None = None,
) -> DataFrame:
    """Add the lag ``behind_ms`` and ``watermark_ms``, the last millisecond considered complete after each row."""
    watermark = F.unix_millis("progress") - (disorder + MILLISECOND) // MILLISECOND
    progress_rows = with_progress(rows, memory=memory)
    return progress_rows.select(
        *rows.columns, watermark.alias("watermark_ms"), lag_ms().alias("behind_ms")
    )


def with_timeliness(
    rows: DataFrame,
    windows: EventWindows = DEFAULT_WINDOWS,
    *,
    memory: KeyedState | None = None,
) -> DataFrame:
    """Add each row's window bounds and ``timeliness``.

    Coarse progress is enough to classify rows, so none are shuffled unless the input spans days of event time.
    """
    progress_rows = with_preceding_maxima(
        rows, ["seq"], {"_progress": windows.coarse_time()}, memory
    )
    timeliness = windows.timeliness(F.col("_progress"))
    return (
        progress_rows.withColumns(windows.bounds())
        .withColumn("timeliness", timeliness)
        .drop("_progress")
    )


def is_timeliness(*statuses: str) -> Column:
    return F.col("timeliness").isin(*statuses)


def lateness_report(
    rows: DataFrame, windows: EventWindows = DEFAULT_WINDOWS, *, key: str = "id"
) -> DataFrame:
    """Return the on-time, allowed-late and too-late row counts and the maximum lag for each key."""
    timeliness = windows.timeliness(F.unix_micros("progress"))
    counts = {
        f"n_{status}": F.count_if(timeliness == status)
        for status in (ON_TIME, ALLOWED_LATE, TOO_LATE)
    }
    progress_rows = with_progress(rows).withColumns(windows.bounds())
    return progress_rows.groupBy(key).agg(
        *alias_columns(counts), F.max(lag_ms()).alias("max_behind_ms")
    )


def sum_emissions(
    rows: DataFrame,
    windows: EventWindows = DEFAULT_WINDOWS,
    *,
    key: str = "id",
    value: str = "vc",
) -> DataFrame:
    """Emit each window's sum of on-time rows, then an updated total after each allowed-late row.

    ``emission`` numbers a window's results, and ``late_seq`` identifies the late row that triggered an update.
    """
    accepted = with_timeliness(rows, windows).filter(
        is_timeliness(ON_TIME, ALLOWED_LATE)
    )
    late_seq = F.when(is_timeliness(ALLOWED_LATE), F.col("seq")).alias("late_seq")
    deltas = accepted.groupBy(key, "window_start", late_seq).agg(
        F.max("seq").alias("seq"), F.sum(value).alias("_sum")
    )
    aggregates = {"emission": folds.count(), value: folds.total(F.col("_sum"))}
    emissions = with_running_aggregates(
        deltas,
        [key, "window_start"],
        ["seq"],
        aggregates,
        like=rows.withColumns(windows.bounds()),
    )
    return emissions.select(key, "window_start", "emission", "late_seq", value)


def with_close_reason(
    results: DataFrame, rows: DataFrame, windows: EventWindows, idle_timeout: timedelta
) -> DataFrame:
    """Add ``deadline`` and ``closed_by`` to window results, based on the arrivals seen in ``rows``.

    The deadline is ``idle_timeout`` after the window would fire on a feed with no delay. ``closed_by`` is
    ``watermark`` if a row that fires the window arrived before the deadline, and otherwise ``timeout``.
    """
    deadlines = results.withColumn(
        "deadline", add_duration(F.col("window_end"), windows.disorder + idle_timeout)
    )
    maxima = PrefixMaxima.of(rows, "arrived_at", {"_progress": windows.coarse_time()})
    progress_rows = (
        maxima.before(deadlines, "deadline")
        if maxima
        else _with_progress_at_deadline(deadlines, rows, windows)
    )
    closed_by = F.when(windows.has_fired(F.col("_progress")), "watermark").otherwise(
        "timeout"
    )
    return progress_rows.select(
        *results.columns, closed_by.alias("closed_by"), "deadline"
    )


def _with_progress_at_deadline(
    results: DataFrame, rows: DataFrame, windows: EventWindows
) -> DataFrame:
    """Add ``_progress`` as of each deadline by merging results with the first arrival of each coarse event time."""
    first_arrivals = rows.groupBy(windows.coarse_time().alias("_reached")).agg(
        F.min("arrived_at").alias("deadline")
    )
    # On equal timestamps, results sort before arrivals. Ordering them by hash lets a skewed window be split.
    tiebreaker = F.xxhash64(*results.columns).bitwiseOR(-(2**63))
    merged = union_all(
        [
            results.withColumn("_turn", tiebreaker),
            first_arrivals.withColumn("_turn", F.lit(0)),
        ]
    )
    progress_rows = with_running_aggregates(
        merged,
        [],
        ["deadline", "_turn"],
        {"_progress": folds.highest(F.col("_reached"))},
    )
    return progress_rows.filter(F.col("_turn") < 0)


def with_joint_progress(
    rows: DataFrame, feeds: Sequence[str], *, memory: KeyedState | None = None
) -> DataFrame:
    """Add ``joint_ts``, the minimum progress so far across the feeds identified by the ``feed`` column.

    It is null until every feed has produced a row. Rows with the same arrival time never make each other late,
    because they are ordered by ``ts``: a ``joint_ts`` above a row's own ``ts`` always comes from earlier arrivals.
    With ``memory``, each feed can be read from the result without repeating a shuffle.
    """
    feed_times = {
        f"_progress_{feed}": F.when(F.col("feed") == feed, F.col("ts"))
        for feed in feeds
    }
    progress_rows = with_preceding_maxima(
        rows, ["arrived_at", "ts", "seq"], feed_times, memory, reused=True
    )
    all_started = reduce(and_, (F.col(name).isNotNull() for name in feed_times))
    return progress_rows.withColumn(
        "joint_ts", F.when(all_started, F.least(*feed_times))
    ).drop(*feed_times)
