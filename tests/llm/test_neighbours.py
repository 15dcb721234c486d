"""Tests for nearest-neighbour search over learned partitions, verified against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.cosine import l2_normalize
from gaugeline.llm.neighbours import IndexSettings, PartitionIndex, nearest_neighbours
from gaugeline.llm.router import partition_graph, neighbour_graph
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import make_df, with_conflicting_columns

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def make_clustered_vectors(num_vectors, num_clusters, cluster_std):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(num_clusters, 16))
    return centres[rng.integers(num_clusters, size=num_vectors)] + rng.normal(
        0, cluster_std, (num_vectors, 16)
    )


def expected_neighbours(vectors, query_ids, k):
    nearest = {
        query_id: brute_force.nearest(vectors, query_id, k) for query_id in query_ids
    }
    return [
        (query_id, rank, *match)
        for query_id in query_ids
        for rank, match in enumerate(nearest[query_id], 1)
    ]


def test_graph_partitions_are_balanced_with_low_edge_cut():
    src = np.arange(1000).repeat(5)
    dst = neighbour_graph(
        l2_normalize(make_clustered_vectors(1000, 30, 0.3)), 5
    ).ravel()
    partition_ids = partition_graph(src, dst, 1000, 7, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) <= {142, 143}
    assert np.mean(partition_ids[src] != partition_ids[dst]) < 0.15


def test_meets_recall_target_for_held_out_queries_on_unclustered_data(spark):
    vectors = dict(enumerate(make_clustered_vectors(3000, 3000, 0).tolist()))
    vectors_df = make_df(spark, EMBEDDINGS_SCHEMA, vectors.items())
    settings = IndexSettings(sample_rows=800, measured_queries=60)
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, settings=settings
    ).collect()
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in expected_neighbours(
            vectors, range(0, 3000, 20), 5
        )
    }
    hits = [row for row in results if (row.query_id, row.vec_id) in expected]
    assert len(results) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert [row.score for row in hits] == pytest.approx(
        [expected[row.query_id, row.vec_id] for row in hits], abs=1e-14
    )


def test_clustered_data_needs_few_probes_and_skew_splitting_preserves_results(spark):
    vectors = {
        vec_id: [1.0] * 16 if vec_id % 3 == 0 else vec
        for vec_id, vec in enumerate(make_clustered_vectors(1500, 40, 0.2).tolist())
    }
    vectors_df = make_df(spark, EMBEDDINGS_SCHEMA, vectors.items())
    index = PartitionIndex(vectors_df, IndexSettings(block_rows=25))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert (
        index.router.partitions == 19
        and index.recall_by_probes(queries_df, 5)[2] >= 0.95
    )
    assert_rows_equal(
        index.search(queries_df, 5, probes=19),
        expected_neighbours(vectors, range(0, 1500, 50), 5),
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300]),
        (3, [0.0, 1e-300]),
        (4, [-3.0, 4.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark, EMBEDDINGS_SCHEMA, [*valid_rows, *enumerate(invalid_vectors, 10)]
        )
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 4) OR vec_id IS NULL"), 5
    )
    query_1_rows = [(1, 1, 2, 1.0), (1, 2, 3, 0.0), (1, 3, 4, -0.6)]
    assert_rows_equal(
        result_df,
        [*query_1_rows, (3, 1, 4, 0.8), (3, 2, 1, 0.0), (3, 3, 1, 0.0), (3, 4, 2, 0.0)],
    )


def test_search_probes_more_partitions_when_fewer_than_k_candidates(spark):
    vectors_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        enumerate(make_clustered_vectors(400, 400, 0).tolist()),
    )
    results = (
        PartitionIndex(vectors_df)
        .search(vectors_df.filter("vec_id % 20 = 0"), 40, probes=1)
        .collect()
    )
    assert sorted(row[:2] for row in results) == [
        (query_id, rank) for query_id in range(0, 400, 20) for rank in range(1, 41)
    ]
    assert len({(row.query_id, row.vec_id) for row in results}) == len(results)
