"""Global running maxima, computed without sorting or shuffling the input rows.

A running maximum can only increase at the first occurrence of a value. For low-cardinality values, such as
the seconds in a day, an aggregation yields a short list of those positions regardless of the row count.
Each row then looks up its maximum in that list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.plans import folds
from gaugeline.plans.frames import alias_columns
from gaugeline.plans.memory import KeyedState
from gaugeline.plans.sorted_list import (
    as_integer,
    embedded_array,
    collect_if_small,
    with_rank,
)
from gaugeline.plans.timeline import with_running_aggregates

MaximaByColumn = dict[str, int | None]

_MAX_POSITION = 2**63 - 1


@dataclass(frozen=True)
class PrefixMaxima:
    """A lookup table where ``heights[i]`` holds the maxima before ``positions[i]``, and ``heights[-1]`` the final maxima."""

    positions: Sequence[int]
    heights: Sequence[MaximaByColumn]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: str,
        values: Mapping[str, Column],
        memory: KeyedState | None = None,
    ) -> PrefixMaxima | None:
        """Compute running maxima of integer ``values`` by ``order``, or return None if cardinality is too high."""
        first_occurrences = collect_if_small(
            rows.groupBy(*alias_columns(values)).agg(F.min(as_integer(rows, order)))
        )
        if first_occurrences is None:
            return None
        prior_state = memory.recall(rows, []) if memory else None
        positions = []
        maxima = [
            (
                dict.fromkeys(values)
                if prior_state is None
                else prior_state.first().asDict()
            )
        ]
        for *row_values, position in sorted(first_occurrences, key=lambda row: row[-1]):
            current = maxima[-1]
            updates = {
                name: value
                for name, value in zip(values, row_values, strict=True)
                if _exceeds(value, current[name])
            }
            if updates:
                positions.append(position)
                maxima.append(current | updates)
        if memory:
            final_maxima = {
                name: F.lit(maximum).cast("bigint")
                for name, maximum in maxima[-1].items()
            }
            memory.store(
                rows.sparkSession.range(0, 1, numPartitions=1).select(
                    *alias_columns(final_maxima)
                ),
                [],
            )
        return cls(positions, maxima)

    def before(self, rows: DataFrame, position: str) -> DataFrame:
        """Add the maxima strictly before each row's ``position``. ``rows`` need not be the original input."""
        effective_positions = [
            (start + 1,) for start in self.positions if start < _MAX_POSITION
        ]
        ranked = with_rank(
            rows, "_steps", [as_integer(rows, position)], effective_positions
        )
        columns = {
            name: F.get(
                embedded_array(
                    rows.sparkSession,
                    [maxima[name] for maxima in self.heights],
                    "bigint",
                ),
                "_steps",
            )
            for name in self.heights[0]
        }
        return ranked.withColumns(columns).drop("_steps")


def with_preceding_maxima(
    rows: DataFrame,
    order: Sequence[str],
    values: Mapping[str, Column],
    memory: KeyedState | None = None,
    *,
    reused: bool = False,
) -> DataFrame:
    """Add the maxima of integer ``values`` over all preceding rows.

    Rows that tie on the first order column may or may not be included in each other's maxima. If there are
    too many distinct values for a lookup table, the rows are shuffled by ranges of ``order`` instead. With
    ``reused``, ``memory`` caches that fallback result; the lookup is cheaper to recompute than to cache.
    """
    prefix_maxima = PrefixMaxima.of(rows, order[0], values, memory)
    if prefix_maxima:
        return prefix_maxima.before(rows, order[0])
    step = {
        name: folds.highest(value.cast("bigint")).before()
        for name, value in values.items()
    }
    aggregated = with_running_aggregates(rows, [], order, step, memory=memory)
    return memory.reuse(aggregated) if memory and reused else aggregated


def _exceeds(new: int | None, old: int | None) -> bool:
    return new is not None and (old is None or new > old)
