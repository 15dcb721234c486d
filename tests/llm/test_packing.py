"""Tests for tokenization, bin planning, and sequence packing."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gaugeline.llm import tokens
from gaugeline.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from gaugeline.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from gaugeline.session import store
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def generate_packing_cases(num_cases, max_items):
    rng = random.Random(max_items)
    for _ in range(num_cases):
        capacity = rng.randint(5, 40)
        min_size = rng.randint(1, capacity // 3)
        sizes = [
            rng.randint(min_size, rng.randint(min_size, capacity))
            for _ in range(rng.randint(1, max_items))
        ]
        yield sizes, np.bincount(sizes, minlength=capacity + 1), capacity


def contents(plan):
    return [
        [size for size, copies in bins.contents for _ in range(copies)]
        for bins in plan
        for _ in range(bins.count)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    tokenizer_json = tokens.read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encoder = tokens.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    fragments = [
        *"  \n\t,.'!1aé»水😀\x1c\x00\x85\u00a0\u1680\u2003\u2028\u205f\u3000",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    random_batches = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
        for _ in range(3)
    ]
    for texts in [[None], ["a"], EDGE_CASE_TEXTS[:-2], *random_batches]:
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("added", [[], ["ell"]])
def test_bypassing_pre_tokenizer_preserves_token_ids(added):
    reference = Tokenizer.from_str(tokens.read_tokenizer())
    reference.add_tokens(added)
    texts = [
        f"{char}hello a{char}s {char}{char}\nHe.\n{char}t\n\nb \nc"
        for char in map(chr, range(0x600))
    ]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        tokens.Encoder(reference.to_str()).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    set_sizes = Counter()
    for sizes, histogram, capacity in generate_packing_cases(600, 9):
        fixed_bins, remaining_histogram = reduce_by_dominance(histogram, capacity)
        remaining_sizes = np.repeat(
            np.arange(capacity + 1), remaining_histogram
        ).tolist()
        optimum = brute_force.optimal_bin_count(sizes, capacity)
        assert (
            len(contents(fixed_bins))
            + brute_force.optimal_bin_count(remaining_sizes, capacity)
            == optimum
        )
        set_sizes.update(map(len, contents(fixed_bins)))
    assert set_sizes.keys() == {1, 2, 3}


def test_bin_plans_match_naive_best_fit_and_include_all_items():
    for sizes, histogram, capacity in generate_packing_cases(200, 150):
        loads = sorted(map(sum, contents(best_fit_decreasing(histogram, capacity))))
        assert loads == brute_force.best_fit(sizes, capacity)
        bins = contents(plan_bins(histogram, capacity))
        assert (
            sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
            and max(map(sum, bins)) <= capacity
        )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = np.array([0, *(10**10 // size for size in range(1, 2049))])
    plan = plan_bins(histogram, 2048)
    assert len(plan) < 3 * 2048
    assert (
        sum(bins.count for bins in plan) < 1.001 * (histogram @ np.arange(2049)) / 2048
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *make_edge_case_rows(),
        *((100 + count, " the" * count) for count in (62, 63, 64, 127, 128)),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)), capacity=64
    )
    packed_df = store(pack_pieces(with_conflicting_columns(pieces_df), capacity=64))
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer())
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, i, *piece)
        for doc_id, ids in encoded
        for i, piece in enumerate(brute_force.split_into_chunks(ids, 64))
    ]
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= len(
        brute_force.best_fit((piece[3] for piece in expected), 64)
    )
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            piece.offset in accumulate(sequence.lengths, initial=0)
            and sum(sequence.lengths) <= 64
        )
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and piece.rank == "mine"
        )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="cannot be packed"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            capacity=8,
        )


def test_duplicate_documents_are_assigned_to_different_sequences(spark):
    pieces_df = spark.range(300).selectExpr(
        "id div 3 AS doc_id", "0 AS piece", "10L AS length"
    )
    packed_rows = pack_pieces(pieces_df, capacity=40).collect()
    assert len({(row.sequence_id, row.doc_id) for row in packed_rows}) == 300
    assert {(row.sequence_id, row.offset) for row in packed_rows} == {
        (n // 4, n % 4 * 10) for n in range(300)
    }
