"""Tests for Sainte-Lague apportionment and the resulting data mix."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeline.llm.apportionment import sainte_lague
from gaugeline.llm.mixing import Mix, MixSettings, assign_round_robin_weights
from gaugeline.session import temporary_settings
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)

RECIPE = MixSettings(block_words=10, shards=4)
WEIGHTS = {"B": 5, "a": 2, "hot": 1, "é": 5, "\uffff": 2, "\U0001f600": 1, None: 5}
SOURCES = (
    ["hot"] * 120
    + ["a"] * 30
    + ["B"] * 2
    + ["é"] * 14
    + ["\uffff"] * 8
    + ["\U0001f600"] * 20
    + [None] * 40
)
ROWS = [
    (doc_id, generate_text(doc_id, doc_id % 60), None, source)
    for doc_id, source in enumerate(SOURCES)
]


@pytest.fixture(scope="module")
def mix(spark):
    corpus_df = with_conflicting_columns(documents(spark, ROWS))
    return Mix(corpus_df, assign_round_robin_weights(corpus_df, (5, 2, 1)), RECIPE)


@pytest.fixture(scope="module")
def allocation(mix):
    return mix.allocation().collect()


def test_sainte_lague_matches_sequential_allocation(spark):
    votes = {"a": 512, "b": 128, "c": 128, "d": 253, "e": 2, "f": 1}
    seat_totals = [*range(40), 1000, 12_345]
    share_rows = [
        (total, name, count / 1024)
        for total in seat_totals
        for name, count in votes.items()
    ]
    seats_df = sainte_lague(
        spark.createDataFrame(share_rows, "house long, source string, share double"),
        "house",
    )
    expected_seats = {
        total: brute_force.sainte_lague(votes, total) for total in seat_totals
    }
    expected = [
        (total, name, expected_seats[total][name])
        for total in seat_totals
        for name in votes
    ]
    assert_rows_equal(seats_df.select("house", "source", "seats"), expected)


def test_source_allocations_match_capped_targets(allocation):
    sizes, allocated_words = Counter(), Counter()
    for row in allocation:
        sizes[SOURCES[row.doc_id]] += row.doc_id % 60
        allocated_words[SOURCES[row.doc_id]] += row.taken
    targets = brute_force.capped_targets(sizes, WEIGHTS)
    assert sum(targets[source] == 3 * sizes[source] for source in sizes) >= 2
    expected = [
        (doc_id, doc_id % 60, sizes[source], float(targets[source]))
        for doc_id, source in enumerate(SOURCES)
    ]
    assert_rows_equal([row[:4] for row in allocation], expected)
    assert all(
        abs(allocated_words[source] - targets[source]) <= RECIPE.block_words
        for source in sizes
    )
    for row in allocation:
        full_epochs = allocated_words[SOURCES[row.doc_id]] // row.source_size
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size


def test_mixed_document_word_counts_match_allocation(mix, allocation, capsys):
    word_counts = Counter()
    for row in mix.documents().collect():
        assert (
            ROWS[row.doc_id][1].startswith(row.text)
            and row.n_chars == len(row.text)
            and row.taken == "mine"
        )
        word_counts[row.doc_id] += len(brute_force.words(row.text))
    assert word_counts == Counter({row.doc_id: row.taken for row in allocation})
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_query_plan(mix.documents(), capsys)
    )


def test_every_shard_meets_its_source_quotas(mix):
    quotas = {
        (source, shard): quota for source, shard, quota, _ in collect_rows(mix.quotas)
    }
    word_counts = {
        row[:2]: row[2]
        for row in collect_rows(
            mix.excerpts().groupBy("source", "shard").sum("n_words")
        )
    }
    assert all(
        0 <= RECIPE.block_words * quota - word_counts.get(key, 0) < RECIPE.block_words
        for key, quota in quotas.items()
    )
    block_counts = [
        sum(quota for (_, quota_shard), quota in quotas.items() if quota_shard == shard)
        for shard in range(RECIPE.shards)
    ]
    assert max(block_counts) - min(block_counts) <= 1


def test_allocation_depends_on_seed_not_row_order_or_partitioning(spark, allocation):
    corpus_df = documents(spark, ROWS[::-1]).repartition(3)
    weights_df = assign_round_robin_weights(corpus_df, (5, 2, 1))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(Mix(corpus_df, weights_df, RECIPE).allocation(), allocation)
        assert set(
            Mix(corpus_df, weights_df, MixSettings(block_words=10, seed=1))
            .allocation()
            .collect()
        ) != set(allocation)


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    corpus_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (60, generate_text(60), None, "unlisted"),
            (61, None, None, "wordless"),
        ],
    )
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("wordless", 1.0), ("absent", None)],
        "source string, weight double",
    )
    allocation_df = Mix(
        corpus_df, weights_df, MixSettings(scale=9, max_repeats=2)
    ).allocation()
    expected = [
        (doc_id, 2 * len(brute_force.words(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        allocation_df.where(F.col("target") >= 0).select("doc_id", "taken"),
        [*expected, (60, 0), (61, 0)],
    )
