"""Tests for SimHash fingerprints, Hamming distance search, and near-duplicate grouping."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugeline.llm.components import connected_components
from gaugeline.llm.hamming import candidate_blocks, hamming_edges, parity_checks
from gaugeline.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from gaugeline.session import store, temporary_settings
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.test_skewed_joins import LARGE_JOIN_SETTINGS

LONG_TEXT = generate_text(7, 3000)
NEAR_DUPLICATES = [
    (103, LONG_TEXT),
    (101, LONG_TEXT.upper()),
    (102, f"{LONG_TEXT} One more."),
    (None, LONG_TEXT),
]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def collect_hamming_links(spark, fingerprints, max_distance, block_size):
    fingerprints_df = make_df(
        spark, pa.schema({"fingerprint": pa.int64()}), zip(fingerprints)
    )
    return collect_rows(hamming_edges(fingerprints_df, max_distance, block_size))


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Capture the executed plans of the intermediate edge and group DataFrames."""
    plans = []

    def store_and_capture_plan(df):
        df.collect()
        plans.append(get_query_plan(df, capsys))
        return store(df)

    for module in ("components", "simhash"):
        monkeypatch.setattr(f"gaugeline.llm.{module}.store", store_and_capture_plan)
    return plans


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_brute_force(width):
    for text in EDGE_CASE_TEXTS:
        assert simhash((text or "").encode(), width) == to_signed_int64(
            brute_force.simhash(text, width)
        )


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(3, 1024), (3, 2), (1, 2), (6, 5)]
)
def test_hamming_edge_components_match_brute_force(spark, max_distance, block_size):
    rng = random.Random(max_distance)
    fingerprints = {0, -1, -(2**63)}
    for centre in [0, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(12):
            flipped_bits = rng.sample(
                range(rng.choice([12, 64])), rng.randint(0, max_distance + 2)
            )
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    expected = brute_force.hamming_components(
        {value: value for value in fingerprints}, max_distance
    )
    assert (
        brute_force.components(
            fingerprints,
            collect_hamming_links(spark, fingerprints, max_distance, block_size),
        )
        == expected
    )
    assert 61 < len(set(expected.values())) < len(fingerprints)


def test_dense_cluster_does_not_emit_all_pairwise_edges(spark):
    fingerprints = [
        sum(1 << bit for bit in bits)
        for count in (1, 2)
        for bits in combinations(range(32), count)
    ]
    edges = collect_hamming_links(spark, fingerprints, 3, 1024)
    assert set(brute_force.components(fingerprints, edges).values()) == {1}
    assert len(edges) < 10 * len(fingerprints)


def test_parity_checks_preserve_one_bit_distance_and_compose(spark):
    row_id = F.col("id").cast("int")
    fingerprint = F.xxhash64("id")
    fine_bits = row_id % 31 + 1
    coarse_bits = row_id % 29 % (row_id % 31 + 2)
    flipped = fingerprint.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), row_id % 64)
    )
    parity = parity_checks(fingerprint, fine_bits)
    differs_by_one_bit = (
        F.bit_count(parity.bitwiseXOR(parity_checks(flipped, fine_bits))) == 1
    )
    is_composable = parity_checks(parity, coarse_bits) == parity_checks(
        fingerprint, coarse_bits
    )
    assert (
        spark.range(60_000)
        .filter(
            differs_by_one_bit
            & is_composable
            & parity.between(0, F.pow(2, fine_bits) - 1)
        )
        .count()
        == 60_000
    )


def test_candidate_blocks_cover_all_close_pairs_in_skewed_segments(spark):
    rng, fingerprints = random.Random(5), set()
    for _ in range(300):
        centre = rng.getrandbits(32) << 32
        for segment in (0, *rng.choices([0, 1, 2], weights=[10, 5, 1], k=2)):
            flipped_bits = rng.sample(range(32, 64), rng.randint(0, 2))
            fingerprints.add(
                to_signed_int64(
                    centre ^ segment ^ sum(1 << bit for bit in flipped_bits)
                )
            )
    blocks = collect_rows(
        candidate_blocks(
            make_df(spark, pa.schema({"fingerprint": pa.int64()}), zip(fingerprints)),
            3,
            2,
        )
    )
    candidate_pairs = {
        frozenset((a, b)) for left, right in blocks for a in left for b in right
    }
    close_pairs = {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    }
    assert len(close_pairs) > 300 and close_pairs <= candidate_pairs


def test_hot_segment_avoids_all_pairs_comparison(spark):
    skewed_df = (
        spark.range(16_000)
        .select(F.shiftleft(F.xxhash64("id"), 32).alias("fingerprint"))
        .distinct()
    )
    (num_comparisons,) = (
        candidate_blocks(skewed_df, 3, 4)
        .agg(F.sum(F.size("left") * F.size("right")))
        .first()
    )
    assert num_comparisons < 0.1 * 16_000**2 / 2


def test_candidate_blocks_avoid_broadcast(spark, capsys):
    blocks_df = candidate_blocks(
        spark.range(200).select(F.col("id").alias("fingerprint")), 3, 16
    )
    assert blocks_df.collect()
    assert "Broadcast" not in get_query_plan(blocks_df, capsys)


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(-100, 100), 200)),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        make_df(spark, pa.schema({"a": pa.int64(), "b": pa.int64()}), edges * 2)
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_large_star_graph_uses_skew_join_without_broadcast(spark, stored_plans):
    star_df = spark.range(0, 12_000, 1, 8).select(
        F.col("id").alias("a"), F.lit(1).cast("bigint").alias("b")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, LARGE_JOIN_SETTINGS | settings):
        assert_rows_equal(
            connected_components(star_df), [(node, 0) for node in range(1, 12_000)]
        )
    assert not any("Broadcast" in plan for plan in stored_plans)
    assert any("skew=true" in plan for plan in stored_plans)


def test_groups_near_duplicates_without_broadcast(spark, capsys):
    groups_df = near_duplicate_groups(
        documents(spark, [*NEAR_DUPLICATES, (104, generate_text(8))])
    )
    assert sorted(row.component_id for row in groups_df.collect()) == [
        101,
        101,
        101,
        101,
        104,
    ]
    assert "Broadcast" not in get_query_plan(groups_df, capsys)


def test_drops_duplicate_rows_without_broadcast(spark, stored_plans):
    assert_rows_equal(
        drop_near_duplicates(documents(spark, NEAR_DUPLICATES * 2)).select(
            "doc_id", "text"
        ),
        [NEAR_DUPLICATES[1]],
    )
    assert stored_plans and not any("Broadcast" in plan for plan in stored_plans)


def test_near_duplicate_groups_for_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), *NEAR_DUPLICATES]
    groups_df = near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    component_ids = [
        0,
        0,
        0,
        *(doc_id for doc_id, _ in make_edge_case_rows()[3:]),
        101,
        101,
        101,
        101,
    ]
    expected = [
        (doc_id, to_signed_int64(brute_force.simhash(text)), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    assert_rows_equal(groups_df, expected)


def test_texts_are_shuffled_once_and_not_sorted(spark, capsys):
    deduplicated_df = drop_near_duplicates(documents(spark, NEAR_DUPLICATES))
    plan = get_query_plan(deduplicated_df, capsys)
    assert plan.count("Exchange") == 2 and "Sort" not in plan
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [NEAR_DUPLICATES[1]])


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    hot_group_rows = [(doc_id, generate_text(9)) for doc_id in range(1000, 3000)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            documents(
                spark, [*make_edge_case_rows(), *NEAR_DUPLICATES, *hot_group_rows]
            )
        )
    )
    expected = [
        (0, None),
        *dict.fromkeys(make_edge_case_rows()[3:]),
        NEAR_DUPLICATES[1],
        hot_group_rows[0],
    ]
    extra_values = ["mine"] * len(CONFLICTING_COLUMNS)
    assert_rows_equal(
        deduplicated_df,
        [
            (doc_id, text, None, None, text and len(text), *extra_values)
            for doc_id, text in expected
        ],
    )
