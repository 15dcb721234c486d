"""Alerts derived from each sensor's own readings. Operators given a ``memory`` keep state across batches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import add_duration
from gaugeline.plans import folds
from gaugeline.plans.memory import KeyedState
from gaugeline.plans.timeline import with_running_aggregates

WARNING_LEVEL = 10.0


def change_alerts(
    rows: DataFrame,
    delta: float = 0.0,
    *,
    key: str = "id",
    value: str = "vc",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Return rows whose value differs by more than ``delta`` from the key's ``previous_<value>``."""
    previous = f"previous_{value}"
    lagged = with_running_aggregates(
        rows, [key], [order], {previous: folds.previous(F.col(value))}, memory=memory
    )
    return lagged.filter(F.abs(F.col(value) - F.col(previous)) > delta).select(
        order, key, previous, value
    )


def consecutive_high_alerts(
    rows: DataFrame,
    level: float = WARNING_LEVEL,
    expiry: timedelta | None = None,
    *,
    key: str = "id",
    value: str = "vc",
    time: str = "arrived_at",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Return rows whose value and ``previous_<value>`` are both at least ``level``.

    If set, ``expiry`` is the time to live (TTL) of the previous value, measured from its arrival.
    """
    previous = f"previous_{value}"
    lags = {previous: folds.previous(F.col(value))}
    is_alert = (F.col(value) >= level) & (F.col(previous) >= level)
    if expiry is not None:
        lags["_previous_time"] = folds.previous(F.col(time))
        is_alert &= F.col(time) < add_duration(F.col("_previous_time"), expiry)
    return (
        with_running_aggregates(rows, [key], [order], lags, memory=memory)
        .filter(is_alert)
        .select(order, key, previous, value)
    )


def schedule_followups(
    rows: DataFrame, delay: timedelta, *, key: str = "id", time: str = "arrived_at"
) -> DataFrame:
    """Schedule a follow-up ``delay`` after each row, deduplicated by key and ``due_at``."""
    return rows.select(key, add_duration(F.col(time), delay).alias("due_at")).distinct()


def detect_inactivity(
    rows: DataFrame,
    timeout: timedelta,
    *,
    key: str = "id",
    time: str = "arrived_at",
    order: str = "seq",
) -> DataFrame:
    """Return rows with no subsequent row for the same key by ``due_at``, the row's time plus ``timeout``.

    This includes each key's last row, so treat a row as an alert only once its ``due_at`` has passed.
    """
    with_next = with_running_aggregates(
        rows, [key], [time, order], {"_next_time": folds.following(F.col(time))}
    )
    deadlines = with_next.withColumn("due_at", add_duration(F.col(time), timeout))
    return deadlines.filter(
        F.col("_next_time").isNull() | (F.col("_next_time") > F.col("due_at"))
    ).drop("_next_time")
