"""Reporting jobs that aggregate over arrival-time windows and sessions.

The peak report appends each window once, after the clock has passed its end. The other reports are keyed tables
that are upserted on every batch, so they can accept arbitrarily late rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.functions.times import (
    MINUTE,
    SECOND,
    format_interval,
    add_duration,
    window_start,
)
from gaugeline.operators.ranking import most_frequent
from gaugeline.operators.windows import (
    BOUNDS,
    as_spans,
    merge_spans,
    max_with_first_timestamp,
    time_windows,
    with_text_bounds,
    with_windows,
)
from gaugeline.plans.frames import union_all
from gaugeline.sinks.base import MergeSpec, Rule
from gaugeline.sources.feeds import FeedSource
from gaugeline.streaming.batch import FEED, Batch
from gaugeline.streaming.ingest import (
    parse_and_quarantine_readings,
    open_readings_stream,
)
from gaugeline.streaming.job import Job


def report_window_peaks(
    job: Job, lines: FeedSource, size: timedelta = 10 * SECOND
) -> StreamingQuery:
    """Append each sensor's latest event time and maximum level per window. Outputs: ``report``, ``rejects``, ``late``.

    Readings for a window that has already been emitted are routed to ``late``.
    """

    def process_batch(batch: Batch) -> None:
        window_end = add_duration(window_start(F.col("arrived_at"), size), size)
        ready_df = batch.due(
            batch.divert_late(
                parse_and_quarantine_readings(batch).drop(FEED), window_end
            )
        )
        windowed_df = batch.with_held(
            "open_windows",
            with_windows(ready_df, size).select("id", *BOUNDS, "ts", "vc"),
        )
        peaks_df = windowed_df.groupBy("id", *BOUNDS).agg(
            F.max("ts").alias("ts"), F.max("vc").alias("vc")
        )
        closed_df = batch.release(
            "open_windows", peaks_df, batch.has_passed(F.col("window_end"))
        )
        batch.append(
            "report", with_text_bounds(closed_df).select("id", "ts", "vc", *BOUNDS)
        )

    return job.run_clocked({"reading": job.open(lines, schemas.LINES)}, process_batch)


def report_sensor_counts(
    job: Job,
    readings: FeedSource,
    size: timedelta = MINUTE,
    retention: timedelta | None = None,
) -> StreamingQuery:
    """Maintain an exact count of distinct sensors per window. Output: ``report``.

    Deduplication state is kept indefinitely unless ``retention`` is set. Rows for expired windows are ignored.
    """

    def process_batch(batch: Batch) -> None:
        new_counts_df = (
            batch.rows.groupBy("window.start", "window.end")
            .count()
            .toDF(*BOUNDS, "n_sensors")
        )
        batch.upsert(
            "report", new_counts_df, MergeSpec(BOUNDS, {"n_sensors": Rule.ADD})
        )

    sensor_windows_df = open_readings_stream(job, readings, retention).select(
        "id", F.window("arrived_at", format_interval(size))
    )
    return job.run_stateful(sensor_windows_df.dropDuplicates(), process_batch)


def report_frequent_levels(
    job: Job,
    readings: FeedSource,
    places: int = 2,
    size: timedelta = 10 * SECOND,
    slide: timedelta = 5 * SECOND,
    retention: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the top N most frequent levels per sliding window, across all sensors. Output: ``report``.

    Window counts stay in state indefinitely unless ``retention`` is set. Rows for expired windows are ignored.
    """

    def process_batch(batch: Batch) -> None:
        # Counts only increase, so a window's top N must come from its previous top N and the levels updated in this batch.
        candidates_df = batch.rows
        previous_top_df = batch.memory("leaders").recall(candidates_df, BOUNDS)
        if previous_top_df is not None:
            candidates_df = (
                candidates_df.unionByName(previous_top_df.drop("place"))
                .groupBy("vc", *BOUNDS)
                .agg(F.max("n").alias("n"))
            )
        top_df = batch.reuse(most_frequent(candidates_df, places))
        batch.remember("leaders", top_df, [*BOUNDS, "place"])
        batch.upsert("report", top_df, MergeSpec(["window_start", "place"]))

    counts_df = time_windows(
        open_readings_stream(job, readings, retention),
        {"n": F.count("*")},
        size,
        slide,
        keys=["vc"],
    )
    return job.run_stateful(counts_df, process_batch)


def report_sessions(
    job: Job, readings: FeedSource, gap: timedelta = 3 * SECOND
) -> StreamingQuery:
    """Sessionize each sensor's readings and maintain the maximum level per session. Output: ``report``.

    A reading may extend a stored session at either end or merge two sessions. Superseded rows are deleted.
    """
    key_columns = ["id", "window_start"]

    def process_batch(batch: Batch) -> None:
        spans_df = as_spans(batch.rows, gap).select("id", *BOUNDS, "seq", "ts", "vc")
        candidates_df = _load_candidate_sessions(batch, spans_df)
        session_aggs = {
            "seq": F.min("seq"),
            **max_with_first_timestamp(),
            "is_new": F.max("is_new"),
        }
        sessions_df = batch.reuse(
            merge_spans(
                union_all([spans_df.withColumn("is_new", F.lit(True)), candidates_df]),
                session_aggs,
            )
        )
        changed_df = sessions_df.filter("is_new").drop("is_new")
        batch.remember("sessions", changed_df, ["id", *BOUNDS])
        deletes_df = (
            candidates_df.select(*key_columns)
            .distinct()
            .join(sessions_df, key_columns, "left_anti")
            .withColumn("outdated", F.lit(True))
        )
        upserts_df = changed_df.drop("seq").withColumn("outdated", F.lit(False))
        batch.upsert(
            "report",
            union_all([upserts_df, deletes_df]),
            MergeSpec(key_columns, deleted="outdated"),
        )

    return job.run(open_readings_stream(job, readings), process_batch)


def _load_candidate_sessions(batch: Batch, spans_df: DataFrame) -> DataFrame:
    """Load stored sessions that may overlap or adjoin ``spans_df``.

    Superseded sessions are contained in their replacements, so including them does not affect the result.
    """
    stored_df = batch.memory("sessions").recall(spans_df, ["id"])
    if stored_df is None:
        return spans_df.limit(0)
    time_range = spans_df.agg(
        F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_end"))
    ).first()
    start, end = (
        F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in time_range
    )
    return batch.reuse(
        stored_df.filter(
            (F.col("window_end") >= start) & (F.col("window_start") <= end)
        )
    )
