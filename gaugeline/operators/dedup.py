"""Deduplicate rows, keeping the first for each key.

These operators aggregate rather than rank, so partial aggregation reduces a hot key's duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import window_start
from gaugeline.session import materialize


def first_per_key(
    rows: DataFrame, keys: Sequence[str] = ("id",), *, order: str = "seq"
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Values of ``order`` must be unique."""
    return rows.groupBy(*keys).agg(*_first_row(rows, keys, order)).select(*rows.columns)


def first_per_window(
    rows: DataFrame,
    size: timedelta,
    keys: Sequence[str] = ("id",),
    *,
    time: str = "arrived_at",
    order: str = "seq",
) -> DataFrame:
    """Return the first row for each key and tumbling window, adding ``window_start``."""
    windowed = rows.withColumn("window_start", window_start(F.col(time), size))
    return first_per_key(windowed, [*keys, "window_start"], order=order)


def first_per_key_in_stream(
    stream: DataFrame, keys: Sequence[str] = ("id",), *, order: str = "seq"
) -> DataFrame:
    """Deduplicate an update-mode stream like :func:`first_per_key`, emitting each key once, in its first batch.

    ``dropDuplicates`` would keep an arbitrary row from that batch and shuffle every duplicate. This aggregation
    outputs a key in every batch that contains it, so it also tracks batch timestamps to filter out later updates.
    """
    is_first_batch = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    first_rows = timestamped.groupBy(*keys).agg(
        *_first_row(stream, keys, order), is_first_batch
    )
    return first_rows.filter("_is_new").select(*stream.columns)


def mark_first(
    rows: DataFrame,
    keys: Sequence[str] = ("id",),
    *,
    order: str = "seq",
    max_broadcast_keys: int = 2_000_000,
) -> DataFrame:
    """Add a ``route`` column: ``first`` for each key's first row and ``repeat`` for its duplicates.

    The minimum ``order`` values, one integer per key, are broadcast if there are at most ``max_broadcast_keys``.
    Otherwise the rows are shuffled on ``order``, which is unique and therefore has no skew.
    """
    first_positions = materialize(
        rows.groupBy(*keys).agg(F.min(order).alias("_first")).select("_first")
    )
    if first_positions.count() <= max_broadcast_keys:
        first_positions = F.broadcast(first_positions)
    route = F.when(F.col("_first").isNotNull(), "first").otherwise("repeat")
    return rows.join(first_positions, F.col(order) == F.col("_first"), "left").select(
        *rows.columns, route.alias("route")
    )


def _first_row(rows: DataFrame, keys: Sequence[str], order: str) -> list[Column]:
    value_cols = [column for column in rows.columns if column not in (*keys, order)]
    return [
        F.min(order).alias(order),
        *(F.min_by(column, order).alias(column) for column in value_cols),
    ]
