"""Hot key salting for many-to-many inner joins.

Adaptive query execution is not enough for these joins: it detects skew from a partition's compressed size,
not from the number of rows that the join will produce.

Each hot key gets a grid of salt values. A left row is assigned one left bucket and replicated across all
right buckets, and vice versa, so every pair matches on exactly one salt. Other keys are not replicated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.plans.segments import find_split_points, min_hot_rows
from gaugeline.plans.sorted_list import constant_array

SALT = "salt"

HotKeySplits = Sequence[Sequence[int]]


@dataclass(frozen=True)
class SaltGrid:
    """Adds a ``salt`` column to use as a join key alongside ``keys``.

    ``lines`` and ``columns`` list the hot keys of the left and right side, respectively, as ``(hash, bucket count)``.
    """

    keys: Sequence[str]
    lines: HotKeySplits
    columns: HotKeySplits

    @classmethod
    def fit(
        cls,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        min_rows: int | None = None,
    ) -> SaltGrid:
        """Build a grid that splits keys whose rows on one side exceed both ``min_rows`` and a partition's share."""
        spark = left.sparkSession
        key_hashes = left.select(F.lit(0), F.xxhash64(*keys)).union(
            right.select(F.lit(1), F.xxhash64(*keys))
        )
        bucket_counts = Counter(
            find_split_points(
                key_hashes, key_width=2, min_rows=min_rows or min_hot_rows(spark)
            )
        )
        left_splits, right_splits = (
            [
                (key, n)
                for (side, key), n in bucket_counts.items()
                if side == target_side
            ]
            for target_side in (0, 1)
        )
        return cls(keys, left_splits, right_splits)

    def left(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        """Salt the left side of the join.

        ``salt_source`` must be a uniformly distributed integer that is deterministic across task retries.
        The choice of expression does not affect the join result.
        """
        return self._salted(
            rows,
            F.pmod(salt_source, self._parts(self.lines)),
            self._each_of(self.columns),
        )

    def right(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        return self._salted(
            rows,
            self._each_of(self.lines),
            F.pmod(salt_source, self._parts(self.columns)),
        )

    def _salted(
        self, rows: DataFrame, left_bucket: Column, right_bucket: Column
    ) -> DataFrame:
        if not self.lines and not self.columns:
            return rows.withColumn(SALT, F.lit(0))
        bucketed = (
            rows.dropna(subset=list(self.keys))
            .withColumn("_line", left_bucket)
            .withColumn("_column", right_bucket)
        )
        salt = F.col("_line").cast("bigint") * self._parts(self.columns) + F.col(
            "_column"
        )
        return bucketed.select(*rows.columns, salt.alias(SALT))

    def _each_of(self, hot_keys: HotKeySplits) -> Column:
        return F.explode(F.sequence(F.lit(0), self._parts(hot_keys) - 1))

    def _parts(self, hot_keys: HotKeySplits) -> Column:
        hashes, counts = (
            constant_array([hot_key[index] for hot_key in hot_keys], "bigint")
            for index in (0, 1)
        )
        return F.coalesce(
            F.try_element_at(F.map_from_arrays(hashes, counts), F.xxhash64(*self.keys)),
            F.lit(1),
        )
