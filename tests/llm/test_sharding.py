"""Tests for shard assignment using balanced label propagation."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from gaugeline.llm.sharding import assign_shards, edges_within_groups, write_shards
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_df, with_conflicting_columns

SIZED_DOCS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "size": pa.int64(), "group": pa.int64()}
)
LINKS_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def validate_and_get_shard_sizes(assignments, num_shards):
    """Assert that shard IDs are in range and slots are contiguous, then return each shard's total size."""
    shard_sizes = Counter()
    for shard in range(num_shards):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        shard_sizes[shard] = sum(max(row.size or 0, 0) for row in shard_rows)
    assert {row.shard for row in assignments} <= shard_sizes.keys()
    return list(shard_sizes.values())


def test_groups_are_colocated_and_hot_group_does_not_skew_shards(spark):
    groups = [0] * 1000 + [1 + i // 3 for i in range(600)] + [None] * 1400
    docs_df = make_df(
        spark,
        SIZED_DOCS_SCHEMA,
        ((doc_id, 10 + doc_id % 90, group) for doc_id, group in enumerate(groups)),
    )
    assignments = assign_shards(
        docs_df, edges_within_groups(docs_df, "group"), 8
    ).collect()
    shard_sizes = validate_and_get_shard_sizes(assignments, 8)
    assert len(assignments) == 3000 and max(shard_sizes) < 1.03 * min(shard_sizes)
    shards_per_group = Counter(
        group
        for group, _ in {(row.group, row.shard) for row in assignments if row.group}
    )
    assert sum(count == 1 for count in shards_per_group.values()) >= 0.95 * len(
        shards_per_group
    )


def test_swaps_reduce_edge_cut_when_all_documents_have_edges(spark):
    rng = random.Random(1)
    edges = [
        (doc_id, doc_id // 10 * 10 + offset)
        for doc_id in range(1200)
        for offset in rng.sample(range(10), 4)
    ]
    docs_df = make_df(spark, SIZED_DOCS_SCHEMA, ((doc_id, 1) for doc_id in range(1200)))
    assignments = assign_shards(
        docs_df, make_df(spark, LINKS_SCHEMA, edges), 4
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert max(validate_and_get_shard_sizes(assignments, 4)) <= 303
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.1 * len(edges)


def test_assigns_and_writes_shards_for_edge_case_inputs(spark, tmp_path):
    rows = [
        (1, 5),
        (1, 5),
        (2, None),
        (None, 7),
        (None, 7),
        (3, 10**12),
        (4, 0),
        (5, -3),
    ]
    edges_df = make_df(
        spark, LINKS_SCHEMA, [(1, 2), (2, 1), (1, 1), (1, None), (4, 99)]
    )
    assignments_df = assign_shards(
        with_conflicting_columns(make_df(spark, SIZED_DOCS_SCHEMA, rows)),
        with_conflicting_columns(edges_df),
        3,
    )
    validate_and_get_shard_sizes(assignments_df.collect(), 3)
    assert_rows_equal(
        assignments_df.select("doc_id", "size", "draw"),
        [(*row, "mine") for row in rows],
    )

    write_shards(
        make_df(spark, SIZED_DOCS_SCHEMA, rows[-3:]),
        assignments_df,
        str(tmp_path / "shards"),
    )
    columns = ["doc_id", "shard", "slot"]
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        written_df.select(columns), assignments_df.filter("doc_id > 2").select(columns)
    )
