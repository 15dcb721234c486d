"""Tumbling, sliding, session and count windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import floor_div
from gaugeline.functions.times import (
    SECOND,
    format_interval,
    add_duration,
    format_utc,
    window_start,
)
from gaugeline.plans import folds
from gaugeline.plans.frames import alias_columns, union_all
from gaugeline.plans.memory import KeyedState
from gaugeline.plans.timeline import with_running_aggregates

BOUNDS = ("window_start", "window_end")

Aggregates = Mapping[str, Column]


def max_with_first_timestamp(
    *, value: str = "vc", stamp: str = "ts", order: str = "seq"
) -> dict[str, Column]:
    """Return aggregate expressions for a group's maximum value and the timestamp of its first row."""
    return {stamp: F.min_by(stamp, order), value: F.max(value)}


def time_windows(
    rows: DataFrame,
    aggregates: Aggregates,
    size: timedelta,
    slide: timedelta | None = None,
    *,
    keys: Sequence[str] = ("id",),
    time: str = "arrived_at",
) -> DataFrame:
    """Aggregate per key and epoch-aligned ``[start, end)`` window. Supports batch and streaming input.

    Windows are tumbling unless ``slide`` is given. ``time`` chooses between arrival and event time.
    """
    grouped = rows.groupBy(*keys, _window(time, size, slide)).agg(
        *alias_columns(aggregates)
    )
    return grouped.select(*keys, *_bounds(), *aggregates)


def with_windows(
    rows: DataFrame,
    size: timedelta,
    slide: timedelta | None = None,
    *,
    time: str = "arrived_at",
) -> DataFrame:
    """Return each row once per window that contains it, with that window's bounds."""
    return rows.select("*", _window(time, size, slide)).select(
        *rows.columns, *_bounds()
    )


def with_text_bounds(windows: DataFrame, *, seconds: bool = True) -> DataFrame:
    """Format window bounds as UTC strings, as stored in report tables."""
    return windows.withColumns(
        {bound: format_utc(F.col(bound), seconds=seconds) for bound in BOUNDS}
    )


def distinct_per_window(
    rows: DataFrame, size: timedelta, *, key: str = "id", time: str = "arrived_at"
) -> DataFrame:
    """Return ``n``, the exact count of distinct keys in each window.

    Spark first shuffles by window and key, so a large window is not counted in a single task.
    """
    return time_windows(rows, {"n": F.count_distinct(key)}, size, keys=(), time=time)


def as_spans(rows: DataFrame, gap: timedelta, *, time: str = "arrived_at") -> DataFrame:
    """Assign each row its own session window, from ``time`` to ``time + gap``."""
    return rows.withColumns(
        {"window_start": F.col(time), "window_end": add_duration(F.col(time), gap)}
    )


def merge_spans(
    spans: DataFrame,
    aggregates: Aggregates,
    *,
    keys: Sequence[str] = ("id",),
    order: str = "seq",
) -> DataFrame:
    """Merge each key's overlapping or adjacent spans into sessions and aggregate them.

    Spark's ``session_window`` would sort all rows of a key in one task. Instead, two running maxima
    give each span its session start, which is then used as a grouping key.
    """
    start, end = (F.col(bound) for bound in BOUNDS)
    is_session_start = F.col("_reach").isNull() | (start > F.col("_reach"))
    steps = {"_reach": folds.highest(end).before()}, {
        "_run": folds.highest(F.when(is_session_start, start))
    }
    sessionized = with_running_aggregates(spans, keys, ["window_start", order], *steps)
    merged = sessionized.groupBy(*keys, "_run").agg(
        F.max(end).alias("window_end"), *alias_columns(aggregates)
    )
    return merged.withColumnRenamed("_run", "window_start")


def session_windows(
    rows: DataFrame,
    aggregates: Aggregates,
    gap: timedelta,
    *,
    keys: Sequence[str] = ("id",),
    time: str = "arrived_at",
    order: str = "seq",
) -> DataFrame:
    """Aggregate per key and session of rows at most ``gap`` apart. A session ends ``gap`` after its last row."""
    return merge_spans(
        as_spans(rows, gap, time=time), aggregates, keys=keys, order=order
    )


def count_window_max(
    rows: DataFrame,
    size: int = 3,
    slide: int | None = None,
    *,
    key: str = "id",
    value: str = "vc",
    stamp: str = "ts",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Emit the maximum value of a key's last ``size`` rows once every ``slide`` rows.

    Windows are tumbling unless ``slide`` is given. ``window_no`` numbers a key's windows from 1,
    ``last_seq`` is the position of the row that completes a window, and ``stamp`` comes from its first row.
    Incomplete windows are not emitted; if ``memory`` is given, they are saved for the next batch.
    """
    slide = slide or size
    count_state = memory and memory.part("counts")
    numbered = with_running_aggregates(
        rows, [key], [order], {"_number": folds.count()}, memory=count_state
    )
    first_window = floor_div(F.col("_number") + (slide - 1), slide)
    last_window = floor_div(F.col("_number") + (size - 1), slide)
    window_rows = numbered.select(
        key,
        F.explode(
            F.when(first_window <= last_window, F.sequence(first_window, last_window))
        ).alias("window_no"),
        "_number",
        F.col(order).alias("last_seq"),
        stamp,
        value,
    )
    prior_windows = memory.part("unfinished").recall(rows, [key]) if memory else None
    if prior_windows is not None:
        window_rows = window_rows.unionByName(
            prior_windows.select(key, F.inline("windows"))
        )

    aggregates = {
        "_number": F.max("_number"),
        "last_seq": F.max_by("last_seq", "_number"),
        **max_with_first_timestamp(value=value, stamp=stamp, order="_number"),
    }
    windows = window_rows.groupBy(key, "window_no").agg(*alias_columns(aggregates))
    is_complete = F.col("_number") == F.col("window_no") * slide
    if memory:
        windows = memory.reuse(windows)
        # A key has at most size / slide open windows, so the collected list stays small.
        open_windows = F.collect_list(
            F.when(~is_complete, F.struct("window_no", *aggregates))
        )
        memory.part("unfinished").store(
            windows.groupBy(key).agg(open_windows.alias("windows")), [key]
        )
    return windows.filter(is_complete).drop("_number")


def rollup_tiers(
    rows: DataFrame,
    sizes: Sequence[timedelta],
    *,
    key: str = "id",
    value: str = "vc",
    time: str = "event_time",
) -> DataFrame:
    """Compute count, min, max and mean per key at several window sizes, identified by ``size_s``.

    Only the finest tier is aggregated from the input; each coarser tier is rolled up from the previous one.
    """
    sizes = sorted(sizes)
    if any(coarse % fine for fine, coarse in pairwise([SECOND, *sizes])):
        raise ValueError(
            "Each window size must be whole seconds and a multiple of the next smaller one"
        )
    min_col, max_col = f"min_{value}", f"max_{value}"
    aggregates = {
        "n": F.sum("n"),
        min_col: F.min(min_col),
        max_col: F.max(max_col),
        "_total": F.sum("_total"),
    }
    initial_values = {
        "n": F.lit(1),
        min_col: F.col(value),
        max_col: F.col(value),
        "_total": F.col(value),
    }
    tier = rows.select(
        key, F.col(time).alias("window_start"), *alias_columns(initial_values)
    )
    tiers = []
    for size in sizes:
        tier = tier.groupBy(
            key, window_start(F.col("window_start"), size).alias("window_start")
        ).agg(*alias_columns(aggregates))
        tiers.append(tier.select(F.lit(size // SECOND).alias("size_s"), "*"))
    return (
        union_all(tiers)
        .withColumn(f"mean_{value}", F.col("_total") / F.col("n"))
        .drop("_total")
    )


def _window(time: str, size: timedelta, slide: timedelta | None) -> Column:
    return F.window(time, format_interval(size), format_interval(slide or size))


def _bounds() -> list[Column]:
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
