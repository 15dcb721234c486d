"""Compute cumulative row offsets within groups without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.plans.frames import join_null_safe
from gaugeline.session import store

_BUCKETS_PER_PARTITION = 4


class BucketLayout:
    """A bucketed ordering of each group's rows by ``draw``, a roughly uniform value in [0, 1).

    Each group is split into equal-width buckets of ``draw``. Only the bucket totals are summed across a whole
    group; rows are sorted within each bucket, in parallel. The bucket count scales with the session's shuffle
    partitions and does not affect the results.

    ``rows`` is read once for the totals and once by :meth:`with_offsets`, so it must be deterministic.
    """

    def __init__(self, rows: DataFrame, groups: Sequence[str], size: Column) -> None:
        n_buckets = _BUCKETS_PER_PARTITION * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._groups, self._size = list(groups), size
        self._rows = rows.withColumn("stretch", F.floor(F.col("draw") * n_buckets))
        totals = self._rows.groupBy(*groups, "stretch").agg(F.sum(size).alias("total"))
        group_window = Window.partitionBy(*groups).orderBy("stretch")
        self._stretches = store(
            totals.withColumn(
                "before", F.sum("total").over(group_window) - F.col("total")
            )
        )

    def totals(self, output_col: str) -> DataFrame:
        """Return one row per group, with its total size in ``output_col``."""
        return self._stretches.groupBy(*self._groups).agg(
            F.sum("total").alias(output_col)
        )

    def with_offsets(
        self,
        output_col: str,
        tie_breakers: Sequence[Column | str],
        per_group: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``output_col``, the total size of the preceding rows in each row's group.

        ``tie_breakers`` orders rows with the same ``draw``. ``per_group`` has one row per group; its columns are
        added through the bucket totals to avoid joining on a hot key.
        """
        bucket_key = F.struct(*self._groups, "stretch")
        bucket_offsets = self._stretches
        if per_group is not None:
            bucket_offsets = join_null_safe(
                bucket_offsets, per_group, self._groups, "inner"
            )
        # The join and the window share one non-null key, so the rows are shuffled only once.
        bucket_offsets = bucket_offsets.withColumn("stretch", bucket_key).drop(
            *self._groups, "total"
        )
        rows = self._rows.withColumn("stretch", bucket_key).join(
            bucket_offsets.hint("shuffle_hash"), "stretch"
        )
        bucket_window = (
            Window.partitionBy("stretch")
            .orderBy("draw", *tie_breakers)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        offset = F.col("before") + F.sum(self._size).over(bucket_window) - self._size
        return rows.withColumn(output_col, offset).drop("stretch", "before")
