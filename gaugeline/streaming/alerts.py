"""Streaming jobs that forward readings and emit alerts or notices as side outputs."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import SECOND, add_duration
from gaugeline.operators.alerts import (
    WARNING_LEVEL,
    detect_inactivity,
    change_alerts,
    consecutive_high_alerts,
    schedule_followups,
)
from gaugeline.sources.feeds import FeedSource
from gaugeline.streaming.batch import FEED, LATE, Batch
from gaugeline.streaming.ingest import open_readings_stream
from gaugeline.streaming.job import Job
from gaugeline.streaming.traces import OrderedOperator


def alert_on_changes(
    job: Job, readings: FeedSource, delta: float = 0.0
) -> StreamingQuery:
    """Alert when a sensor's level changes by more than ``delta``. Outputs: ``readings``, ``alerts``."""
    return _forward_readings_and_alert(
        job, readings, partial(change_alerts, delta=delta)
    )


def alert_on_consecutive_highs(
    job: Job,
    readings: FeedSource,
    level: float = WARNING_LEVEL,
    expiry: timedelta | None = None,
) -> StreamingQuery:
    """Alert on two consecutive high readings less than ``expiry`` apart. Outputs: ``readings``, ``alerts``."""
    return _forward_readings_and_alert(
        job, readings, partial(consecutive_high_alerts, level=level, expiry=expiry)
    )


def send_followups(
    job: Job, readings: FeedSource, delay: timedelta = 5 * SECOND
) -> StreamingQuery:
    """Emit a follow-up notice ``delay`` after a sensor's reading. Outputs: ``readings``, ``notices``, ``late``.

    A reading whose notice is already overdue is forwarded and written to ``late``, but produces no notice.
    """

    def process_batch(batch: Batch) -> None:
        df = batch.rows.drop(FEED)
        batch.append("readings", df)
        on_time_df = batch.divert_late(
            df, add_duration(F.col("arrived_at"), delay)
        ).select("id", "arrived_at")
        pending_df = batch.with_held(
            "pending", schedule_followups(batch.due(on_time_df), delay)
        ).distinct()
        batch.append(
            "notices",
            batch.release("pending", pending_df, batch.has_passed(F.col("due_at"))),
        )

    return job.run_clocked(
        {"reading": open_readings_stream(job, readings)}, process_batch
    )


def alert_on_silence(
    job: Job, readings: FeedSource, patience: timedelta = 30 * SECOND
) -> StreamingQuery:
    """Alert once, with the last level, when a sensor is inactive for ``patience``. Outputs: ``alerts``, ``late``.

    The arrival clock stops at end of input, so later deadlines stay pending. A reading behind the clock cannot
    retract an alert. It is written to ``late`` and still counts as activity unless its own deadline has passed.
    """

    def process_batch(batch: Batch) -> None:
        df = batch.rows.drop(FEED)
        arrival_time = F.col("arrived_at")
        batch.append(LATE, df.filter(batch.had_passed(arrival_time)))
        activity_df = df.filter(
            ~batch.had_passed(add_duration(arrival_time, patience))
        ).drop("ts")
        timeouts_df = batch.reuse(
            detect_inactivity(
                batch.with_held("deadlines", batch.due(activity_df)), patience
            )
        )
        is_due = batch.has_passed(F.col("due_at"))
        batch.hold("deadlines", timeouts_df.filter(~is_due))
        alerts_df = timeouts_df.filter(is_due).withColumnsRenamed(
            {"arrived_at": "last_seen", "vc": "last_vc"}
        )
        batch.append("alerts", alerts_df.select("id", "last_seen", "due_at", "last_vc"))

    return job.run_clocked(
        {"reading": open_readings_stream(job, readings)}, process_batch
    )


def _forward_readings_and_alert(
    job: Job, readings: FeedSource, detect_alerts: OrderedOperator
) -> StreamingQuery:
    def process_batch(batch: Batch) -> None:
        batch.append("readings", batch.rows)
        batch.append(
            "alerts", detect_alerts(batch.rows, memory=batch.memory("previous"))
        )

    return job.run(open_readings_stream(job, readings), process_batch)
