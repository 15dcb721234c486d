"""Event-time window aggregation jobs for feeds with late and out-of-order data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.functions.times import SECOND
from gaugeline.operators import parsing
from gaugeline.operators.cleaning import with_event_time
from gaugeline.operators.lateness import (
    DEFAULT_WINDOWS,
    ON_TIME,
    TOO_LATE,
    EventWindows,
    is_timeliness,
    with_close_reason,
    with_timeliness,
)
from gaugeline.operators.windows import BOUNDS, with_text_bounds
from gaugeline.sinks.base import MergeSpec, Rule
from gaugeline.sources.feeds import FeedSource
from gaugeline.streaming.batch import FEED, LATE, Batch
from gaugeline.streaming.ingest import (
    parse_and_quarantine_readings,
    open_readings_stream,
)
from gaugeline.streaming.job import Job

_WINDOW_KEY = ("id", *BOUNDS)


def keep_on_time_maxima(
    job: Job, readings: FeedSource, windows: EventWindows = DEFAULT_WINDOWS
) -> StreamingQuery:
    """Maintain the maximum level per sensor and window, dropping rows that arrive after it fires. Output: ``windows``."""

    def process_batch(batch: Batch) -> None:
        on_time_df = _classify_timeliness(batch, batch.rows, windows).filter(
            is_timeliness(ON_TIME)
        )
        batch.upsert(
            "windows",
            _aggregate_by_window(on_time_df, F.max("vc")),
            _window_merge_spec(Rule.HIGHER),
        )

    return job.run(with_event_time(open_readings_stream(job, readings)), process_batch)


def divert_too_late(
    job: Job, readings: FeedSource, windows: EventWindows = DEFAULT_WINDOWS
) -> StreamingQuery:
    """Append readings that arrive after their window expires, with the window bounds. Output: ``too_late``."""

    def process_batch(batch: Batch) -> None:
        batch.append(
            "too_late",
            _select_too_late(_classify_timeliness(batch, batch.rows, windows)),
        )

    return job.run(with_event_time(open_readings_stream(job, readings)), process_batch)


def sum_with_allowed_lateness(
    job: Job, readings: FeedSource, windows: EventWindows = DEFAULT_WINDOWS
) -> StreamingQuery:
    """Maintain window sums, accepting late readings until the window expires. Outputs: ``windows``, ``too_late``."""

    def process_batch(batch: Batch) -> None:
        classified_df = _classify_timeliness(batch, batch.rows, windows)
        accepted_df = classified_df.filter(~is_timeliness(TOO_LATE))
        batch.upsert(
            "windows",
            _aggregate_by_window(accepted_df, F.sum("vc")),
            _window_merge_spec(Rule.ADD),
        )
        batch.append("too_late", _select_too_late(classified_df))

    return job.run(with_event_time(open_readings_stream(job, readings)), process_batch)


def repair_sums(
    job: Job, lines: FeedSource, windows: EventWindows = DEFAULT_WINDOWS
) -> StreamingQuery:
    """Maintain window sums over all readings, regardless of lateness. Outputs: ``windows``, ``too_late``, ``rejects``.

    A single writer merges both on-time and late readings, which prevents lost updates.
    """

    def process_batch(batch: Batch) -> None:
        readings_df = with_event_time(
            parse_and_quarantine_readings(batch, parsing.TIMED_READING), SECOND
        )
        sums_df = _aggregate_by_window(
            readings_df.withColumns(windows.bounds()), F.sum("vc")
        )
        batch.upsert("windows", with_text_bounds(sums_df), _window_merge_spec(Rule.ADD))
        batch.append(
            "too_late",
            _select_too_late(_classify_timeliness(batch, readings_df, windows)),
        )

    return job.run(job.open(lines, schemas.LINES), process_batch)


def repair_maxima(
    job: Job, lines: FeedSource, windows: EventWindows = DEFAULT_WINDOWS
) -> StreamingQuery:
    """Maintain window maxima over all readings, regardless of lateness. Outputs: ``windows``, ``rejects``.

    The maximum is independent of arrival order, so the job needs no watermark and no state beyond the output table.
    """

    def process_batch(batch: Batch) -> None:
        readings_df = with_event_time(
            parse_and_quarantine_readings(batch, parsing.TIMED_READING), SECOND
        )
        maxima_df = _aggregate_by_window(
            readings_df.withColumns(windows.bounds()), F.max("vc")
        )
        batch.upsert(
            "windows", with_text_bounds(maxima_df), _window_merge_spec(Rule.HIGHER)
        )

    return job.run(job.open(lines, schemas.LINES), process_batch)


def sum_with_idle_close(
    job: Job,
    readings: FeedSource,
    windows: EventWindows = DEFAULT_WINDOWS,
    idle: timedelta = 30 * SECOND,
) -> StreamingQuery:
    """Emit each window's sum when the watermark or an idle timeout closes it. Outputs: ``windows``, ``late``.

    A window times out ``idle`` after its expected firing time, even without new input if the job sets ``max_delay``.
    Rows that are still on time after a timeout are added to the emitted sum. Readings behind the arrival clock
    are also included and are written to ``late``, but cannot change a window's close reason.
    """

    def process_batch(batch: Batch) -> None:
        on_time_df = _classify_timeliness(batch, batch.rows, windows).filter(
            is_timeliness(ON_TIME)
        )
        batch.append(
            LATE,
            batch.rows.filter(batch.had_passed(F.col("arrived_at"))).drop(
                FEED, "event_time"
            ),
        )
        pending_df = batch.with_held(
            "open_windows", on_time_df.select(*_WINDOW_KEY, "vc")
        )
        sums_df = with_close_reason(
            batch.reuse(_aggregate_by_window(pending_df, F.sum("vc"))),
            batch.rows,
            windows,
            idle,
        )
        is_closed = (F.col("closed_by") == "watermark") | batch.has_passed(
            F.col("deadline")
        )
        closed_df = batch.release("open_windows", sums_df, is_closed).drop("deadline")
        batch.upsert("windows", closed_df, _window_merge_spec(Rule.ADD))

    return job.run_clocked(
        {"reading": with_event_time(open_readings_stream(job, readings))}, process_batch
    )


def _classify_timeliness(
    batch: Batch, readings: DataFrame, windows: EventWindows
) -> DataFrame:
    return with_timeliness(readings, windows, memory=batch.memory("progress"))


def _select_too_late(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(is_timeliness(TOO_LATE)).select(
        "seq", "id", "ts", "vc", *BOUNDS
    )


def _aggregate_by_window(df: DataFrame, level: Column) -> DataFrame:
    return df.groupBy(*_WINDOW_KEY).agg(level.alias("vc"))


def _window_merge_spec(rule: Rule) -> MergeSpec:
    return MergeSpec(_WINDOW_KEY, {"vc": rule})
