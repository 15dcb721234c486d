"""Data skew tests: a group holding a third of the rows must never be processed by a single task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaugeline.llm.columns import seeded_uniform
from gaugeline.llm.offsets import BucketLayout
from gaugeline.llm.sharding import edges_within_groups
from gaugeline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from gaugeline.session import temporary_settings
from tests.llm.corpus import get_query_plan
from tests.test_skewed_joins import LARGE_JOIN_SETTINGS

NUM_ROWS = 12_000


@pytest.fixture
def skewed(spark):
    text = F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string"))
    with temporary_settings(
        spark,
        LARGE_JOIN_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        yield spark.range(0, NUM_ROWS, 1, 8).select(
            F.col("id").alias("doc_id"), text.alias("text")
        )


def test_hot_group_gets_contiguous_offsets_across_tasks(skewed):
    df = skewed.select(
        (F.col("text") == "copy").alias("is_hot"),
        seeded_uniform(0, "doc_id").alias("draw"),
    )
    offsets_df = (
        BucketLayout(df, ["is_hot"], F.lit(2))
        .with_offsets("offset", [])
        .withColumn("task", F.spark_partition_id())
    )
    hot_pdf = offsets_df.toPandas().query("is_hot")
    assert hot_pdf.sort_values("draw")["offset"].tolist() == list(
        range(0, 2 * NUM_ROWS // 3, 2)
    )
    assert hot_pdf["task"].value_counts().max() < len(hot_pdf) / 5


def test_near_duplicate_groups_uses_skew_join(skewed, capsys):
    groups_df = near_duplicate_groups(skewed)
    assert sum(row.component_id == 0 for row in groups_df.collect()) == NUM_ROWS // 3
    assert "skew=true" in get_query_plan(groups_df, capsys)


def test_drop_near_duplicates_uses_skew_joins(skewed, capsys):
    # Skew is measured in compressed bytes, so pad the rows with an incompressible column.
    padded_df = skewed.withColumn("fetch", F.sha2(F.col("doc_id").cast("string"), 512))
    deduped_df = drop_near_duplicates(
        padded_df.withColumn("doc_id", F.when(F.col("text") != "copy", F.col("doc_id")))
    )
    rows = deduped_df.collect()
    assert len(rows) == len(set(rows)) == 2 * NUM_ROWS // 3 + 1
    final_plan = get_query_plan(deduped_df, capsys).split("Initial Plan")[0]
    assert final_plan.count("skew=true") == 2 and "ReusedExchange" in final_plan


def test_edges_within_groups_uses_skew_join(skewed, capsys):
    edges_df = edges_within_groups(skewed, "text")
    assert len(edges_df.collect()) == NUM_ROWS // 3 - 1
    assert "skew=true" in get_query_plan(edges_df, capsys)
