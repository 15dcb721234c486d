"""Top-N per group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.times import MINUTE
from gaugeline.operators.windows import BOUNDS, time_windows


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group sorted by ``order_by``, with a 1-based rank in ``place``.

    Spark applies the limit before the shuffle as well, so no task receives a whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= top_n)


def most_frequent(counts: DataFrame, top_n: int, *, value: str = "vc") -> DataFrame:
    """Return each window's ``top_n`` values by count ``n``; ties go to the lower value."""
    ranked = top_per_group(counts, BOUNDS, [F.desc("n"), F.asc(value)], top_n)
    return ranked.select(*BOUNDS, "place", value, "n")


def window_top_values(
    rows: DataFrame,
    top_n: int,
    size: timedelta,
    slide: timedelta | None = None,
    *,
    value: str = "vc",
    time: str = "arrived_at",
) -> DataFrame:
    """Return the ``top_n`` most frequent values in each time window of a table, across all keys."""
    counts = time_windows(
        rows, {"n": F.count("*")}, size, slide, keys=[value], time=time
    )
    return most_frequent(counts, top_n, value=value)


def top_alerting(
    alerts: DataFrame, top_n: int = 3, size: timedelta = MINUTE
) -> DataFrame:
    """Return each window's ``top_n`` sensors by alert count; ties go to the sensor that alerted first."""
    aggregates = {
        "n_alerts": F.count("*"),
        "peak_vc": F.max("vc"),
        "_first": F.min("seq"),
    }
    counts = time_windows(alerts, aggregates, size)
    return top_per_group(
        counts, BOUNDS, [F.desc("n_alerts"), F.asc("_first")], top_n
    ).drop("_first")
