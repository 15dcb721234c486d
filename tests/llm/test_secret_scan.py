"""Tests for secret scanning. All keys, tokens and passwords are dummy values, not real credentials."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeline.llm import randomness
from gaugeline.llm.secret_scan import find_secrets, redact_secrets
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    get_query_plan,
    with_conflicting_columns,
)


def spans_by_row(secrets_df):
    return [
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.spans])
        for row in secrets_df.collect()
    ]


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(1)
    keywords = ["token", "API_Key", "pa\u017f\u017fword", "to\u212aen"]
    fragments = [*keywords, "=", ": ", '"', " ", "AKIA", "Z9" * 4, "0a" * 6, "😀", "\n"]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    edge_cases = ["token=token = abcdefgh", "passwd=12345 passwd=123456"]
    edge_cases += ["AKIA" + "A" * 15, "AKIA" + "A" * 16, "a" * 23, "a" * 24]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*random_texts, *edge_cases, f"é{'ab' * 12} " * 5000], 100),
    ]
    detected_spans = spans_by_row(
        find_secrets(with_conflicting_columns(documents(spark, rows)))
    )
    pattern_spans = [
        (doc_id, [span for span in spans if not span[0].startswith("random_")])
        for doc_id, spans in detected_spans
    ]
    assert_rows_equal(
        pattern_spans,
        [(doc_id, brute_force.secret_spans(text)) for doc_id, text in rows],
    )


def test_detects_random_tokens_in_every_encoding(spark):
    rng = random.Random(2)
    tokens = [
        "".join(rng.choices(encoding.alphabet, k=40))
        for encoding in randomness.ENCODINGS
        for _ in range(60)
    ]
    spans_by_doc = dict(
        spans_by_row(
            find_secrets(documents(spark, enumerate(f"é {token}." for token in tokens)))
        )
    )
    offsets_by_doc = [
        [bounds for kind, *bounds in spans_by_doc[doc_id] if kind.startswith("random_")]
        for doc_id in sorted(spans_by_doc)
    ]
    is_detected = [offsets == [[2, 42]] for offsets in offsets_by_doc]
    assert np.reshape(is_detected, (-1, 60)).mean(axis=1).min() >= 0.9


def test_words_identifiers_and_counters_are_not_flagged(spark):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "getAuthenticatedUserSessionFromRequestHeaders",
        "AbstractSingletonProxy",
        "convertUtf8StringToBase64EncodedBytes",
        "550e8400-e29b-41d4-a716-446655440000",
        "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
        "/usr/local/share/applications/editor2",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnop",
        "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
        "0000000000000000000X0000000000000000000Y1",
        "4736962573099581",
    ]
    assert (
        spans_by_row(
            find_secrets(documents(spark, enumerate(non_secrets))).where(
                F.size("spans") > 0
            )
        )
        == []
    )


def test_randomness_p_values_match_reference_formulas(spark):
    values = np.random.default_rng(3).integers(0, 10, 50)
    chi_squared = ((np.bincount(values // 2) - 10) ** 2 / 10).sum()
    is_high = values >= 5
    centred = values - values.mean()
    expected_transitions = 2 * is_high.sum() * (~is_high).sum() / 50
    runs_z = ((is_high[1:] != is_high[:-1]).sum() - expected_transitions) / math.sqrt(
        expected_transitions * (expected_transitions - 1) / 49
    )
    serial_z = (centred[1:] @ centred[:-1] / (centred @ centred) + 1 / 50) * math.sqrt(
        50
    )
    p_values = (math.erfc(abs(z) / math.sqrt(2)) for z in (runs_z, serial_z))
    expected = [math.exp(-chi_squared / 2) * (1 + chi_squared / 2), *p_values]

    values_col = F.lit(values.tolist())
    radix = F.lit(10)
    p_value_cols = randomness.uniformity_test(values_col, radix), randomness.runs_test(
        values_col, radix
    )
    actual = (
        spark.range(1)
        .select(*p_value_cols, randomness.serial_correlation_test(values_col))
        .first()
    )
    assert list(actual) == pytest.approx(expected, rel=0.005)


def test_fdr_threshold_uses_step_up_procedure(spark):
    p_values_df = spark.createDataFrame(
        [([0.9, 0.03, 0.001, 0.035],), ([0.2, 0.03],), ([],)], "p array<double>"
    )
    assert_rows_equal(
        p_values_df.select(randomness.fdr_threshold(F.col("p"), 0.05)),
        [(0.035,), (-1.0,), (-1.0,)],
    )


def test_redaction_masks_only_secret_values(spark, capsys):
    digest = "9f14a7029c8514dfe98aba92898d3231"
    redactions = {
        f'😀 token = "{digest}"\ufeff and {digest}\ufeff': '😀 token = "<SECRET>"\ufeff and <SECRET>\ufeff',
        f"{digest}AKIA{'Q7' * 8}": "<SECRET>",
        "key Xq3Zr8Lw1Vb7Nt5Ky0Hs2Jd9Pf4Gm6Ca== here": "key <SECRET> here",
        f"{digest} " * 3000: "<SECRET> " * 3000,
    }
    rows = [*make_edge_case_rows(), *enumerate(redactions, 100)]
    redacted_df = redact_secrets(with_conflicting_columns(documents(spark, rows)))
    expected_texts = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    extra_values = ["mine"] * len(CONFLICTING_COLUMNS)
    expected = [
        (doc_id, text, None, None, None if text is None else len(text), *extra_values)
        for doc_id, text in expected_texts
    ]
    assert_rows_equal(redacted_df, expected)
    assert not re.search("Python|Pandas|Exchange", get_query_plan(redacted_df, capsys))
