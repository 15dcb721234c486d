"""Row filters for typed feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import is_finite
from gaugeline.functions.times import MILLISECOND, from_epoch, is_plausible_epoch


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings that have an id, a device time and a finite level."""
    return readings.filter(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & is_finite(F.col("vc"))
    )


def with_event_time(
    rows: DataFrame, unit: timedelta = MILLISECOND, epoch_col: str = "ts"
) -> DataFrame:
    """Keep rows with a plausible device time and add it as the ``event_time`` timestamp."""
    valid_rows = rows.filter(is_plausible_epoch(F.col(epoch_col), unit))
    return valid_rows.withColumn("event_time", from_epoch(F.col(epoch_col), unit))


def filter_lines_equal_to(lines: DataFrame, text: str) -> DataFrame:
    """Keep rows whose entire line equals ``text``."""
    return lines.filter(F.col("line") == text)
