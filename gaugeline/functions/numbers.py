"""Strict conversions from text to numbers.

Spark's casts also accept padding, ``NaN``, ``1d`` and hexadecimal floats, so the text is validated with a regex first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDING = r"\s*+"


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN, which Spark orders above infinity. Supports Parquet predicate pushdown."""
    return (number > -math.inf) & (number < math.inf)


def to_integer(
    text: Column, data_type: str = "bigint", *, padded: bool = False
) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; return null if invalid or out of range."""
    padding = _PADDING if padded else ""
    return F.when(
        text.rlike(rf"\A{padding}{_INTEGER}{padding}\z"), text.try_cast(data_type)
    )


def to_double(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding whitespace; return null if invalid."""
    number = text.try_cast("double")
    return F.when(
        is_finite(number) & text.rlike(rf"\A{_PADDING}{_DECIMAL}{_PADDING}\z"), number
    )


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def floor_div(number: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", floor_to(number, divisor), F.lit(divisor))
