"""Running aggregates: one result per input row, computed over its key's rows up to and including it.

Each operator accepts keyed state as ``memory`` to continue across streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.plans import folds
from gaugeline.plans.frames import join_null_safe, alias_columns
from gaugeline.plans.memory import KeyedState
from gaugeline.plans.timeline import with_running_aggregates
from gaugeline.session import materialize


def running_count(
    rows: DataFrame,
    *,
    key: str = "id",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Add ``n``, the running row count per key."""
    return with_running_aggregates(
        rows, [key], [order], {"n": folds.count()}, memory=memory
    )


def running_sum(
    rows: DataFrame,
    *,
    key: str = "id",
    value: str = "vc",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Replace ``value`` with its running sum per key."""
    aggregated = with_running_aggregates(
        rows, [key], [order], {"_total": folds.total(F.col(value))}, memory=memory
    )
    return aggregated.withColumn(value, F.col("_total")).select(*rows.columns)


def running_mean(
    rows: DataFrame,
    *,
    key: str = "id",
    value: str = "vc",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Replace ``value`` with its running mean per key."""
    step = {"_total": folds.total(F.col(value)), "_count": folds.count(F.col(value))}
    aggregated = with_running_aggregates(rows, [key], [order], step, memory=memory)
    return aggregated.withColumn(value, F.try_divide("_total", "_count")).select(
        *rows.columns
    )


def running_max(
    rows: DataFrame,
    *,
    key: str = "id",
    value: str = "vc",
    stamp: str = "ts",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Replace ``value`` with its running maximum per key, and ``stamp`` with the key's first timestamp."""
    step = {"_peak": folds.highest(F.col(value)), "_stamp": folds.first(F.col(stamp))}
    aggregated = with_running_aggregates(rows, [key], [order], step, memory=memory)
    return aggregated.withColumns(
        {value: F.col("_peak"), stamp: F.col("_stamp")}
    ).select(*rows.columns)


def running_maxima(
    rows: DataFrame,
    *,
    key: str = "id",
    values: tuple[str, ...] = ("ts", "vc"),
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Replace each column in ``values`` with its own running maximum per key."""
    step = {f"_peak_{value}": folds.highest(F.col(value)) for value in values}
    aggregated = with_running_aggregates(rows, [key], [order], step, memory=memory)
    return aggregated.withColumns(
        {value: F.col(f"_peak_{value}") for value in values}
    ).select(*rows.columns)


def running_top(
    rows: DataFrame,
    places: int = 3,
    *,
    key: str = "id",
    value: str = "vc",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Add ``top1``, ``top2``, etc.: the running top ``places`` values per key, including duplicates.

    Each value is compared with the current value at a rank, and the smaller one becomes the candidate for
    the next rank. Every rank is thus a running maximum of its candidates, so no array of values is built.
    """
    steps, top_columns = [], {}
    candidate = F.col(value)
    for rank in range(1, places + 1):
        previous_max = F.col(f"_holder{rank}")
        steps.append({f"_holder{rank}": folds.highest(candidate).before()})
        top_columns[f"top{rank}"] = F.greatest(previous_max, candidate)
        candidate = F.when(
            previous_max.isNotNull() & F.col(value).isNotNull(),
            F.least(previous_max, F.col(value)),
        )
    ranked = with_running_aggregates(
        rows, [key], [order], *steps, memory=memory, decisive=(F.desc(value), places)
    )
    return ranked.select(*rows.columns, *alias_columns(top_columns))


def running_histogram(
    rows: DataFrame,
    *,
    key: str = "id",
    value: str = "vc",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Add the per-key histogram entry that each row updates.

    ``n`` is the running count of this value for the key, and ``n_levels`` is the key's running distinct count.
    """
    counted = with_running_aggregates(
        rows,
        [key, value],
        [order],
        {"n": folds.count()},
        memory=memory and memory.part("counts"),
    )
    if memory:
        counted = memory.reuse(counted)
    step = {"n_levels": folds.total((F.col("n") == 1).cast("bigint"))}
    return with_running_aggregates(
        counted,
        [key],
        [order],
        step,
        memory=memory and memory.part("levels"),
        like=rows,
    )


def running_distinct(
    rows: DataFrame,
    *,
    key: str = "id",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Return the first occurrence of each key with ``n``, the running count of distinct keys."""
    new_keys = rows.groupBy(key).agg(F.min(order).alias(order))
    seen_keys = memory.part("keys").recall(rows, [key]) if memory else None
    if seen_keys is not None:
        new_keys = join_null_safe(new_keys, seen_keys, [key], "left_anti")
    new_keys = materialize(new_keys)
    if memory:
        memory.part("keys").store(new_keys, [key])
    return with_running_aggregates(
        new_keys,
        [],
        [order],
        {"n": folds.count()},
        memory=memory and memory.part("count"),
    )
