"""Tests for line-level and document-level quality filters. All low-quality text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from gaugeline.llm.quality import (
    assess_quality,
    clean_documents,
    first_failed_line_rule,
)
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = (
        "".join(rng.choices(["a ", "b ", "c#\n", "é\t", " "], k=rng.randint(0, 30)))
        for _ in range(300)
    )
    rows = [*make_edge_case_rows(), *enumerate(random_texts, 100)]
    quality_df = assess_quality(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        quality_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *brute_force.text_counts(text)) for doc_id, text in rows],
    )


def test_hash_collisions_are_not_counted_as_repeats(spark):
    distinct_words = " ".join(map(str, range(400_000)))
    assert (
        assess_quality(documents(spark, [(1, distinct_words)])).first().n_repeat_words
        == 0
    )


def test_each_line_rule(spark):
    failed_rule_by_line = {
        "The river rose by 5% overnight.": None,
        "She said: “It will hold.”": None,
        "水位が上がった。": None,
        "A long sentence may well end before a stray last. word": None,
        "": None,
        " \t": None,
        f"Our privacy policy is long. {'It goes on and on. ' * 10}": None,
        "Home | News | Sport | Weather.": "navigation",
        "Read more…": "navigation",
        "© 2031 Someone. All Rights Reserved.": "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "some### words$$$ with&&& noise.": "punctuation",
    }
    assert_rows_equal(
        documents(spark, enumerate(failed_rule_by_line)).select(
            "text", first_failed_line_rule(F.col("text"))
        ),
        failed_rule_by_line.items(),
    )


def test_quality_flags_at_threshold_boundaries(spark):
    def make_repetitive_text(num_unique_words):
        return f"{'again ' * 30}{' '.join(f'w{i}' for i in range(num_unique_words))}."

    expected_flags = {
        generate_text(1, 49): (True, False),
        generate_text(1, 50): (False, True),
        make_repetitive_text(30): (False, True),
        make_repetitive_text(29): (True, False),
        f"Home | About\n{generate_text(2)}": (False, True),
        generate_text(3)
        + "".join(f"\nitem{i} | next{i}" for i in range(40)): (False, False),
        None: (True, False),
    }
    quality_df = assess_quality(documents(spark, enumerate(expected_flags))).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows_equal(
        quality_df,
        [(doc_id, *flags) for doc_id, flags in enumerate(expected_flags.values())],
    )


def test_cleaning_filters_lines_and_documents_and_preserves_other_columns(
    spark, capsys
):
    text = generate_text(1)
    rows = [
        (1, f"Menu\n{text}\nAll rights reserved.", "north", "web"),
        (2, "short."),
        (3, None),
        *[(None, text)] * 2,
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = clean_documents(input_df)
    extra_values = ["mine"] * len(CONFLICTING_COLUMNS)
    assert cleaned_df.columns == input_df.columns
    expected = [(1, text, "north", "web"), *[(None, text, None, None)] * 2]
    assert_rows_equal(
        cleaned_df, [(*row, len(text), *extra_values) for row in expected]
    )
    assert not re.search("Python|Pandas|Exchange", get_query_plan(cleaned_df, capsys))
