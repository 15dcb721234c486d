"""Snapshot-based change data capture (CDC) for tables without a native change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.changes import changes_between
from gaugeline.plans import folds
from gaugeline.plans.frames import cached
from gaugeline.plans.timeline import with_running_aggregates
from gaugeline.sinks.parquet import ParquetTable
from gaugeline.sources.tables import TableSource, read_source


def capture_changes(
    spark: SparkSession, table: TableSource, output: str, key: str = "id"
) -> DataFrame:
    """Append a keyed table's changes since the last run to ``<output>/changes`` and return the full change feed.

    The first run emits the initial snapshot. Changes that are reverted between two runs are not captured.
    Each snapshot is written before its changes, so the next run recovers from a failure between the two writes.
    """
    snapshots = ParquetTable(spark, f"{output}/snapshots")
    feed = ParquetTable(spark, f"{output}/changes")

    def publish_pending_changes() -> None:
        version = snapshots.last_batch()
        if version is None or feed.has_appended(version):
            return
        last_seq = feed.read().agg(F.max("seq")).first()[0] if version else None
        diff_df = changes_between(
            snapshots.read_before(version), snapshots.read(), key=key
        )
        # Each key changes at most once per run, so the order within a run does not matter.
        with cached(diff_df.withColumn("turn", F.xxhash64("line"))) as changes_df:
            numbered_df = with_running_aggregates(
                changes_df, [], ["turn"], {"n": folds.count()}
            )
            seq = (F.col("n") + (last_seq or 0)).alias("seq")
            feed.append(
                numbered_df.select(
                    seq, F.current_timestamp().alias("arrived_at"), "line"
                ),
                version,
            )

    publish_pending_changes()
    snapshots.replace(read_source(spark, table))
    publish_pending_changes()
    return feed.read()
