"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def union_all(dataframes: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        dataframes,
    )


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    A projection shares common subexpressions, but Catalyst inlines them into every downstream filter that
    references the column. Passing the results through a single-row generator prevents this.
    """
    if not columns:
        return rows
    return rows.withColumns(dict(columns)).select(
        *rows.columns, F.inline(F.array(F.struct(*columns)))
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Rebalance a scan of a few unsplittable files so that expensive per-row work uses more cores.

    A scan with enough partitions is unchanged, and adaptive query execution keeps a tiny one in one partition.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.hint("rebalance") if 0 < 2 * rows.rdd.getNumPartitions() <= cores else rows
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every row by writing to the ``noop`` sink."""
    rows.write.format("noop").mode("append").save()
