"""Aggregate definitions for :func:`~gaugeline.plans.timeline.with_running_aggregates`.

Each fold is associative, so it can be computed across segments and batches. All folds ignore nulls.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fold:
    """The definition of a running aggregate.

    Attributes:
        value: The input expression, evaluated per row.
        reduce: Reduces a range of values, given their positions, to one partial aggregate.
        over: Computes the aggregate over an ordered window, excluding the current row.
        combine: Merges two partial aggregates; the second is the one nearer to the current row.
        inclusive: Whether a row's result includes its own value.
    """

    value: Column
    reduce: Callable[[Column, Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True

    def before(self) -> Fold:
        """Return a copy of this fold that excludes the current row."""
        return replace(self, inclusive=False)


def total(value: Column) -> Fold:
    return Fold(
        value,
        reduce=lambda values, _: F.sum(values),
        over=lambda values, window: F.sum(values).over(_preceding(window)),
        combine=lambda far, near: F.coalesce(far + near, far, near),
    )


def count(value: Column | None = None) -> Fold:
    """Count all rows or, if ``value`` is given, the rows where it is not null."""
    return total((F.lit(True) if value is None else value.isNotNull()).cast("bigint"))


def highest(value: Column) -> Fold:
    return Fold(
        value,
        reduce=lambda values, _: F.max(values),
        over=lambda values, window: F.max(values).over(_preceding(window)),
        combine=F.greatest,
    )


def first(value: Column) -> Fold:
    return Fold(
        value,
        reduce=_first_non_null,
        over=lambda values, window: F.first(values, ignorenulls=True).over(
            _preceding(window)
        ),
        combine=F.coalesce,
    )


def latest(value: Column) -> Fold:
    return Fold(
        value,
        reduce=_last_non_null,
        over=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding(window)
        ),
        combine=_coalesce_nearest,
    )


def previous(value: Column) -> Fold:
    return latest(value).before()


def following(value: Column) -> Fold:
    """Take ``value`` from the key's next row, like ``lead``. It must be non-null and cannot come from a later batch."""
    return Fold(
        value,
        reduce=_first_non_null,
        over=lambda values, window: F.lead(values).over(window),
        combine=_coalesce_nearest,
        inclusive=False,
    )


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _first_non_null(values: Column, position: Column) -> Column:
    return F.min_by(values, F.when(values.isNotNull(), position))


def _last_non_null(values: Column, position: Column) -> Column:
    return F.max_by(values, F.when(values.isNotNull(), position))


def _coalesce_nearest(far: Column, near: Column) -> Column:
    return F.coalesce(near, far)
