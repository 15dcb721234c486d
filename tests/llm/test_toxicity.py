"""Tests for toxicity scoring. All insults and group names are invented words."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingSettings,
)
from gaugeline.llm.toxicity import (
    ToxicitySettings,
    score_toxicity,
    train_toxicity_model,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# XOR pattern: each adjective is toxic with one subject and benign with the other, so no single word predicts the label.
LABELLED_PHRASES = [
    ("grubby zorbs", 1),
    ("grubby pipes", 0),
    ("wexful zorbs", 0),
    ("wexful pipes", 1),
]


def make_examples(start_id, count):
    phrases = random.Random(start_id).choices(LABELLED_PHRASES, k=count)
    return [
        (doc_id, f"{generate_text(doc_id, 6)} {phrase}", label)
        for doc_id, (phrase, label) in enumerate(phrases, start_id)
    ]


def train_model(spark, examples, settings):
    corpus_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in examples])
    )
    labels_df = with_conflicting_columns(
        spark.createDataFrame([row[::2] for row in examples], LABELS_SCHEMA)
    )
    return train_toxicity_model(corpus_df, labels_df, settings)


def accuracy(model, examples):
    scores = model.scores(pa.array([text.encode() for _, text, _ in examples]))
    return np.mean((scores >= 0.5) == [label for *_, label in examples])


def test_learns_term_interactions_that_linear_model_misses(spark):
    settings = ToxicitySettings()
    train_set = make_examples(0, 1200)
    test_set = make_examples(5000, 400)
    assert accuracy(train_model(spark, train_set, settings), test_set) > 0.97
    assert (
        accuracy(
            train_model(
                spark, train_set, replace(settings, training=TrainingSettings(rank=0))
            ),
            test_set,
        )
        < 0.8
    )


def test_capped_sample_with_edge_cases_detects_unseen_word_forms_at_end_of_text(spark):
    insults = {
        doc_id: f" Snargl{generate_text(doc_id, 1)} snargl{generate_text(-doc_id - 1, 1)}"
        for doc_id in range(100, 900, 9)
    }
    examples = [
        (
            doc_id,
            generate_text(doc_id, doc_id) + insults.get(doc_id, ""),
            int(doc_id in insults),
        )
        for doc_id in range(100, 900)
    ]
    examples += [
        *((doc_id, text, 0) for doc_id, text in make_edge_case_rows()),
        (99, generate_text(99), None),
    ]
    model = train_model(spark, examples, ToxicitySettings(max_examples_per_label=150))
    rows = [
        *make_edge_case_rows(),
        (1000, generate_text(1000, 600) + " SNARGLING, snargled snargles."),
    ]
    scores = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert_rows_equal(
        [(doc_id, score >= 0.5) for doc_id, score in scores],
        [(doc_id, doc_id == 1000) for doc_id, _ in rows],
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 3), ([0, 0], 1 / 5), ([1, 1], 3 / 5)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    model = train_model(
        spark,
        [(doc_id, generate_text(doc_id), label) for doc_id, label in enumerate(labels)],
        ToxicitySettings(),
    )
    assert_rows_equal(
        score_toxicity(documents(spark, [(1, "words"), (2, None)]), model),
        [(1, score), (2, score)],
    )


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(5, 3))
    values = rng.random(5)
    interaction_sum = sum(
        factors[a] @ factors[b] * values[a] * values[b]
        for a in range(5)
        for b in range(a)
    )
    row = SparseRows(np.zeros(5, int), np.arange(5), values, 1)
    (actual,) = FactorizationMachine(np.array([0.2]), weights, factors).probabilities(
        row
    )
    assert actual == pytest.approx(
        1 / (1 + np.exp(-0.2 - weights @ values - interaction_sum))
    )
