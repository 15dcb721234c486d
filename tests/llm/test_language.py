"""Tests for language identification, using three synthetic languages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.language import (
    FilterSettings,
    identify_languages,
    train_language_filters,
)
from gaugeline.llm.letters import NormalizedTexts
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)
EXAMPLES = [
    (doc_id, generate_text(doc_id, 200, LANGUAGES[doc_id % 3]), LANGUAGES[doc_id % 3])
    for doc_id in range(90)
]


def make_letters(*texts):
    return NormalizedTexts.of(pa.array([text.encode() for text in texts]))


@pytest.fixture(scope="module")
def filters(spark):
    noisy_rows = [
        (90, generate_text(90, 200, "east"), "north"),
        (91, None, "ghost"),
        (92, generate_text(92), None),
        (None, "", "north"),
    ]
    return train_language_filters(
        with_conflicting_columns(documents(spark, [*EXAMPLES, *noisy_rows]))
    )


def test_classifies_held_out_documents_using_full_text(spark, filters):
    held_out = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 7, LANGUAGES[doc_id % 3]).upper())
        for doc_id in range(300, 600)
    ]
    mixed_row = (1, generate_text(1, 2000, "north") + generate_text(2, 9000, "south"))
    predictions_df = identify_languages(
        documents(spark, [*held_out, mixed_row]), filters
    )
    assert_rows_equal(
        predictions_df.drop("score"),
        [(doc_id, LANGUAGES[doc_id % 3]) for doc_id, _ in [*held_out, mixed_row]],
    )


def test_texts_without_letters_are_undetermined(spark, filters):
    rows = [*make_edge_case_rows(), (70, "\u0301 ½ ⅷ"), (71, "水")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), filters
    ).collect()
    expected = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert_rows_equal(
        [(row.doc_id, row.lang_pred in LANGUAGES) for row in predictions], expected
    )
    assert all(
        0 <= row.score <= 1 if row.lang_pred in LANGUAGES else row[1:] == ("und", 0)
        for row in predictions
    )


def test_corrects_for_false_positives_in_saturated_filters(spark):
    saturated_filters = train_language_filters(
        documents(spark, EXAMPLES), FilterSettings(orders=(6,), slots=4096)
    )
    east_idx = saturated_filters.languages.index("east")
    north_idx = saturated_filters.languages.index("north")
    (shares,) = saturated_filters.shares(
        make_letters(generate_text(500, 3000, "north"))
    )
    assert saturated_filters.false_positive_rates[east_idx] > 0.3
    assert shares[east_idx] < 0.15 and shares[north_idx] > 0.9


def test_handles_more_than_eight_languages_and_breaks_ties(spark):
    languages = [*"abcdefghijk"]
    examples = [
        *((0, f"{lang * 5} " * 9, lang) for lang in languages),
        (0, "aaaaa " * 10, "larger twin"),
    ]
    filters = train_language_filters(documents(spark, examples))
    predictions, _ = filters.predict(
        pa.array([(lang * 4).encode() for lang in languages])
    )
    assert predictions.tolist() == ["larger twin", *languages[1:]]
    with pytest.raises(ValueError, match="more than 4 languages"):
        train_language_filters(
            documents(spark, examples), FilterSettings(max_languages=4)
        )


def test_predicts_undetermined_without_training_data(spark):
    empty_filters = train_language_filters(documents(spark, []))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "words")]), empty_filters),
        [(1, "und", 0.0)],
    )


def test_ngrams_and_words_do_not_depend_on_neighbouring_texts():
    for extract_features in (
        lambda texts: texts.ngrams(4),
        lambda texts: texts.words((2,)),
    ):
        text_indices, hashes = extract_features(
            make_letters("ab", "", "Cde,  FG!", "h")
        )
        assert np.array_equal(
            hashes[text_indices == 2], extract_features(make_letters("cde fg"))[1]
        )
