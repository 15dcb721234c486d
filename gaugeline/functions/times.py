"""Helpers for device timestamps, durations and window bounds, all independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.functions.numbers import floor_to

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# Device timestamps are considered valid from the start of 1970 to the end of 2099.
_EPOCH_TO_YEAR_2100 = timedelta(seconds=4_102_444_800)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def is_plausible_epoch(ticks: Column, unit: timedelta) -> Column:
    """Check whether an epoch time, measured in ``unit``, falls in the years 1970 to 2099."""
    return (ticks >= 0) & (ticks < _EPOCH_TO_YEAR_2100 // unit)


def from_epoch(ticks: Column, unit: timedelta) -> Column:
    """Convert an epoch time, measured in ``unit``, to a timestamp; return null if it is outside the valid range."""
    return F.timestamp_micros(
        F.when(is_plausible_epoch(ticks, unit), ticks.cast("bigint")) * to_micros(unit)
    )


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def window_start(timestamp: Column, size: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), to_micros(size)))


def format_utc(timestamp: Column, *, seconds: bool = True) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd HH:mm:ss``, or ``yyyy-MM-dd HH:mm`` if ``seconds`` is false."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    text = utc_ntz.cast("string")
    return text if seconds else F.substring_index(text, ":", 2)
