"""Small lookup arrays embedded in the query plan so that they can be searched without a shuffle."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from gaugeline.plans.frames import with_columns_once
from gaugeline.session import temporary_settings

MAX_EMBEDDED_SETTING = "spark.gaugeline.embed.maxRows"

_DEFAULT_MAX_EMBEDDED = 100_000
_MAX_LITERAL_LENGTH = 256
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<bigint>": pa.list_(pa.int64()),
}


def collect_limited(rows: DataFrame, limit: int) -> list[tuple]:
    """Collect at most ``limit`` rows, starting the scan on all cores instead of Spark's default single partition."""
    spark = rows.sparkSession
    settings = {
        "spark.sql.limit.initialNumPartitions": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with temporary_settings(spark, settings):
        return [tuple(row) for row in rows.take(limit)]


def collect_if_small(rows: DataFrame) -> list[tuple] | None:
    """Collect ``rows``, or return None if there are too many to embed in a plan. Assumes a few numeric columns."""
    limit = int(
        rows.sparkSession.conf.get(MAX_EMBEDDED_SETTING, str(_DEFAULT_MAX_EMBEDDED))
    )
    collected = collect_limited(rows, limit + 1)
    return collected if len(collected) <= limit else None


def as_integer(rows: DataFrame, name: str) -> Column:
    """Convert an integer or timestamp column to a ``bigint`` search key for :func:`with_rank`."""
    data_type = rows.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(name)
    if isinstance(data_type, IntegralType):
        return F.col(name).cast("bigint")
    raise TypeError(
        f"Rows are ordered by integers or timestamps, but {name} is {data_type.simpleString()}"
    )


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal from one JSON string, because ``lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def embedded_array(
    spark: SparkSession, values: Sequence[object], element_type: str
) -> Column:
    """Build a constant array. A long array becomes a scalar subquery to keep it out of plan strings."""
    if len(values) <= _MAX_LITERAL_LENGTH:
        return constant_array(values, element_type)
    column = pa.array([list(values)], pa.list_(_ARROW_TYPES[element_type]))
    return spark.createDataFrame(pa.table({"entries": column})).scalar()


def with_rank(
    rows: DataFrame,
    name: str,
    key_columns: Sequence[Column],
    entries: Sequence[Sequence[int]],
) -> DataFrame:
    """Add a column counting the sorted ``entries`` less than or equal to the tuple of integer ``key_columns``.

    Uses a binary search unrolled into one projection per step, so it stays in generated code. Nulls rank lowest.
    """
    if len(key_columns) == 1 and entries:
        ranked = _search_numbers(
            rows.withColumn("_sought", key_columns[0]),
            [number for (number,) in entries],
        )
    else:
        ranked = _search_tuples(
            rows.withColumn("_sought", F.array(*key_columns)), entries
        )
    return with_columns_once(ranked, {name: F.col("_rank")}).drop("_sought", "_rank")


def _search_numbers(rows: DataFrame, numbers: Sequence[int]) -> DataFrame:
    """Look up the search key's equal-width bucket, then binary search only the numbers in that bucket."""
    low, high = numbers[0], numbers[-1]
    shift = ((high - low) // (2 * len(numbers))).bit_length()
    bucket_offsets = [
        bisect_left(numbers, bucket << shift)
        for bucket in range(low >> shift, (high >> shift) + 2)
    ]
    max_bucket_size = max(end - start for start, end in pairwise(bucket_offsets))

    search_key = F.col("_sought")
    rank = F.col("_rank")
    bucket = F.shiftright(
        F.least(F.greatest(search_key, F.lit(low)), F.lit(high)), shift
    ) - (low >> shift)
    rows = rows.withColumn(
        "_rank",
        F.get(
            embedded_array(rows.sparkSession, bucket_offsets, "int"), bucket.cast("int")
        ),
    )
    array = embedded_array(rows.sparkSession, numbers, "bigint")
    for stride in _strides(max_bucket_size):
        should_advance = F.get(array, rank + (stride - 1)) <= search_key
        rows = rows.withColumn(
            "_rank", F.when(should_advance, rank + stride).otherwise(rank)
        )
    return rows


def _search_tuples(rows: DataFrame, entries: Sequence[Sequence[int]]) -> DataFrame:
    """Binary search for the rank one bit per step, embedding only the pivots that each step can compare against."""
    rank = F.col("_rank")
    rows = rows.withColumn("_rank", F.lit(0))
    for stride in _strides(len(entries)):
        pivots = embedded_array(
            rows.sparkSession, entries[stride - 1 :: 2 * stride], "array<bigint>"
        )
        next_bit = F.when(F.get(pivots, rank) <= F.col("_sought"), 1).otherwise(0)
        rows = rows.withColumn("_rank", F.shiftleft(rank, 1).bitwiseOR(next_bit))
    return rows


def _strides(length: int) -> list[int]:
    return [2**power for power in reversed(range(length.bit_length()))]
