"""Per-key running aggregates that stay parallel under key skew.

A plain window function sorts all rows of a key in one task. This module first splits each hot key into
segments. Each segment is pre-aggregated to one row before any shuffle, a window over those partial
aggregates gives each segment's carry-in from the others, and the regular window then runs per segment.
The rows are shuffled once, and without hot keys the plan is just the plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.plans.folds import Fold
from gaugeline.plans.frames import join_null_safe, alias_columns, union_all
from gaugeline.plans.memory import KeyedState
from gaugeline.plans.segments import find_segments
from gaugeline.session import materialize

_SEGMENT = "_segment"
_PRIOR_STATE = "_recalled"
_CARRY_IN = "_carried"

Folds = Mapping[str, Fold]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: Folds,
    memory: KeyedState | None = None,
    like: DataFrame | None = None,
    decisive: tuple[Column, int] | None = None,
) -> DataFrame:
    """Add one running aggregate column per fold, partitioned by ``keys`` and ordered by ``order``.

    Args:
        rows: The input. It is scanned more than once, so cache it or pass ``like`` if it is expensive.
        keys: Partition columns; empty for a global aggregate over all rows.
        order: Integer or timestamp columns that order a key's rows. They must not be null.
        steps: Folds by output column name. A step may use the columns of earlier steps without an extra shuffle.
        memory: Keyed state used to resume from the previous batch and save the aggregates for the next.
        like: A cheaper DataFrame with the same keys and order, sampled instead of ``rows`` to detect hot keys.
        decisive: A sort expression and a limit N, for when only the top N rows of any range affect later rows.
            Every step's carry-in is then computed from those rows instead of rescanning the input per step.
    """
    all_folds = {name: fold for folds in steps for name, fold in folds.items()}
    output_columns = [*rows.columns, *all_folds]
    segments = find_segments(rows if like is None else like, keys, order)

    # Prior state is added as one extra row per key. Its order columns are null, so it sorts first, even in a struct.
    state = memory.recall(rows, keys) if memory else None
    has_state = state is not None
    if has_state:
        rows = union_all(
            [rows, state.select(*keys, F.struct(*all_folds).alias(_PRIOR_STATE))]
        )
    position = F.struct(*order) if has_state or len(order) > 1 else F.col(order[0])

    partition_keys = [*keys, _SEGMENT] if segments else list(keys)
    window = Window.partitionBy(*partition_keys).orderBy(*order)
    if segments:
        rows = segments.numbered(rows, _SEGMENT)

    def with_inputs(df: DataFrame, folds: Folds) -> DataFrame:
        return df.withColumns(
            {
                _input_column_name(name): _fold_input(name, folds, has_state)
                for name in folds
            }
        )

    def with_results(
        inputs: DataFrame, folds: Folds, carry_in: DataFrame | None
    ) -> DataFrame:
        df = inputs.withColumns(
            {
                name: fold.over(F.col(_input_column_name(name)), window)
                for name, fold in folds.items()
            }
        )
        if carry_in is not None:
            df = join_null_safe(df, F.broadcast(carry_in), partition_keys, "left")
        return df.withColumns(
            {
                name: _build_result_column(name, folds, carry_in is not None)
                for name in folds
            }
        ).drop(_CARRY_IN)

    hot_rows, carry_in = segments and rows.filter(segments.is_cut), None
    if segments and decisive:
        sort_expr, top_n = decisive
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(
                F.col(order[0]).isNotNull(), sort_expr
            )
        )
        hot_rows = materialize(
            hot_rows.withColumn("_place", row_number)
            .filter(F.col("_place") <= top_n + has_state)
            .drop("_place")
        )

    for folds in steps:
        is_last = folds is steps[-1]
        if segments:
            carry_in = _compute_segment_carry_in(
                with_inputs(hot_rows, folds), keys, position, folds
            )
            # Materialize the carry-in so later steps do not recompute it. It has at most two rows per
            # split point, and the number of split points is bounded, so it is safe to broadcast.
            carry_in = carry_in if is_last else materialize(carry_in)
            hot_rows = with_results(with_inputs(hot_rows, folds), folds, carry_in)
        inputs = with_inputs(rows, folds)
        rows = with_results(inputs, folds, carry_in)
        if memory and is_last:
            memory.store(
                inputs.groupBy(*keys).agg(*_build_reduce_columns(position, all_folds)),
                keys,
            )

    return (rows.filter(F.col(_PRIOR_STATE).isNull()) if has_state else rows).select(
        *output_columns
    )


def _input_column_name(name: str) -> str:
    return f"_input_{name}"


def _fold_input(name: str, folds: Folds, has_state: bool) -> Column:
    if not has_state:
        return folds[name].value
    return F.when(F.col(_PRIOR_STATE).isNull(), folds[name].value).otherwise(
        F.col(_PRIOR_STATE)[name]
    )


def _build_reduce_columns(position: Column, folds: Folds) -> list[Column]:
    return alias_columns(
        {
            name: fold.reduce(F.col(_input_column_name(name)), position)
            for name, fold in folds.items()
        }
    )


def _compute_segment_carry_in(
    hot_rows: DataFrame, keys: Sequence[str], position: Column, folds: Folds
) -> DataFrame:
    """Compute each segment's carry-in from the partial aggregates of its key's other segments."""
    partial_aggregates = hot_rows.groupBy(*keys, _SEGMENT).agg(
        *_build_reduce_columns(position, folds)
    )
    window = Window.partitionBy(*keys).orderBy(_SEGMENT)
    carry_in_columns = alias_columns(
        {name: fold.over(F.col(name), window) for name, fold in folds.items()}
    )
    return partial_aggregates.select(
        *keys, _SEGMENT, F.struct(*carry_in_columns).alias(_CARRY_IN)
    )


def _build_result_column(name: str, folds: Folds, is_segmented: bool) -> Column:
    fold = folds[name]
    exclusive_result = (
        fold.combine(F.col(_CARRY_IN)[name], F.col(name))
        if is_segmented
        else F.col(name)
    )
    return (
        fold.combine(exclusive_result, F.col(_input_column_name(name)))
        if fold.inclusive
        else exclusive_result
    )
