"""Route rows to level bands or shards."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_PARTITION = 2**33


class Band(NamedTuple):
    """A named value range from ``low`` (inclusive) to ``high`` (exclusive)."""

    name: str
    low: float = -math.inf
    high: float = math.inf


LEVEL_BANDS = (
    Band("low", high=10.0),
    Band("raised", 10.0, 30.0),
    Band("high", low=30.0),
)


def band_of(
    value: Column, bands: Iterable[tuple[str, float, float]] = LEVEL_BANDS
) -> Column:
    """Return the name of the band containing ``value``, or null, using CASE expressions rather than a join."""
    sorted_bands = sorted((Band(*band) for band in bands), key=lambda band: band.low)
    for lower, upper in pairwise(sorted_bands):
        if lower.high > upper.low:
            raise ValueError(f"The bands {lower.name!r} and {upper.name!r} overlap")
    cases = (
        F.when((value >= band.low) & (value < band.high), band.name)
        for band in sorted_bands
    )
    return F.coalesce(*cases, F.lit(None).cast("string"))


def band_counts(
    rows: DataFrame,
    bands: Iterable[tuple[str, float, float]] = LEVEL_BANDS,
    *,
    key: str = "id",
    value: str = "vc",
) -> DataFrame:
    """Return the row count ``n`` for each key and ``band``."""
    return rows.groupBy(key, band_of(F.col(value), bands).alias("band")).agg(
        F.count("*").alias("n")
    )


def shard_by_key(
    rows: DataFrame, num_shards: int, *, key: str = "id", order: str = "seq"
) -> DataFrame:
    """Assign a ``shard`` by hashing the key, and cluster the rows by shard and key.

    A shard maps to a directory, not a task. Range partitioning includes ``order``, so a hot key spans
    several files within its shard.
    """
    sharded = rows.withColumn(
        "shard", F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")
    )
    return sharded.repartitionByRange("shard", key, order).sortWithinPartitions(
        "shard", key, order
    )


def shard_round_robin(rows: DataFrame, num_shards: int) -> DataFrame:
    """Assign a ``shard`` in round-robin order, without a shuffle.

    Each partition starts at a shard offset by its id, and its per-shard row counts differ by at most one.
    """
    position = (
        F.monotonically_increasing_id() % _ROWS_PER_PARTITION + F.spark_partition_id()
    )
    return rows.withColumn("shard", (position % num_shards).cast("int"))
