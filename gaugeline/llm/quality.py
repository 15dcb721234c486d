"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

All checks are per-row column expressions, so there is no shuffle and no Python on the executors. Null text is
treated as empty and rejected for having too few words. Each row, including duplicates, is evaluated independently
in O(n log n) time for a text of n words. Blank lines pass every rule.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.arrays import array_sum, let
from gaugeline.llm.columns import (
    NOT_SPACE,
    or_empty,
    pack_row,
    unpack_row_with_text,
    split_words,
)
from gaugeline.plans.frames import alias_columns

SYMBOL = r"[#*$%&|<>]"
NOISE = r"[#*$%&|<>^~{}\\]|[!?]{2,}"
SENTENCE_END = r"""[.!?:;…]["'”’»)\]]*(?:\s|$)|[。！？؟।]"""
MENU_SEPARATOR = r" [|»›>·•](?= |$)"

# Link and button labels that count as navigation when they make up a whole line.
MENU_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that mark a short line as web page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    Attributes:
        min_words: Documents with fewer words are rejected.
        max_repeat_percent: Documents with a higher percentage of words in repeated trigrams are rejected.
        max_lost_share: Documents with a larger fraction of their characters in failed lines are rejected.
        max_noise_share: A line fails the punctuation rule if symbols and runs of ``!`` or ``?`` exceed this fraction
            of its characters. It also fails that rule if no sentence ends in its second half.
        min_noise_chars: Minimum number of noise characters for ``max_noise_share`` to apply.
        max_menu_item_chars: A line is navigation if separators split it into items no longer than this on average.
        max_boilerplate_chars: Longer lines are not boilerplate, even if they contain a boilerplate phrase.
        menu_labels: Lower-case lines that count as navigation.
        boilerplate_phrases: Lower-case phrases that mark a short line as boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_noise_share: float = 0.1
    min_noise_chars: int = 3
    max_menu_item_chars: int = 30
    max_boilerplate_chars: int = 160
    menu_labels: tuple[str, ...] = MENU_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the first rule a line fails (``navigation``, ``boilerplate`` or ``punctuation``), or null if it passes."""
    length = F.length(line)
    is_menu = let(
        F.regexp_count(line, F.lit(MENU_SEPARATOR)),
        lambda n_separators: (n_separators > 0)
        & (length <= (n_separators + 1) * rules.max_menu_item_chars),
    )
    is_noisy = let(
        F.length(F.array_join(F.regexp_extract_all(line, F.lit(NOISE), 0), "")),
        lambda noise_chars: (noise_chars >= rules.min_noise_chars)
        & (noise_chars > length * rules.max_noise_share),
    )
    lacks_sentence_end = ~F.substr(line, F.floor(length / 2).cast("int") + 1).rlike(
        SENTENCE_END
    )

    def match_known_phrases(lower_line: Column) -> Column:
        is_boilerplate = reduce(
            operator.or_,
            map(lower_line.contains, rules.boilerplate_phrases),
            F.lit(False),
        )
        is_label = F.btrim(lower_line, F.lit(" \t\r.…:")).isin(*rules.menu_labels)
        return F.when(is_label, "navigation").when(is_boilerplate, "boilerplate")

    failed_rule = F.coalesce(
        F.when(is_menu, "navigation"),
        F.when(
            length <= rules.max_boilerplate_chars,
            let(F.lower(line), match_known_phrases),
        ),
        F.when(is_noisy | lacks_sentence_end, "punctuation"),
    )
    return F.when(line.rlike(NOT_SPACE), failed_rule)


def _filter_duplicates_by_key(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose ``key`` occurs more than once."""

    def is_duplicate(items: Column, item: Column, index: Column) -> Column:
        return (key(F.get(items, index - 1)) == key(item)) | (
            key(F.get(items, index + 1)) == key(item)
        )

    return let(
        sorted_array,
        lambda items: F.filter(
            items, lambda item, index: is_duplicate(items, item, index)
        ),
    )


def repeated_word_count(words: Column) -> Column:
    """Count the ``words`` covered by a trigram that occurs more than once.

    Candidate duplicates are found by sorting integers that encode each trigram's hash and position.
    Only those few candidates are then sorted by their text, so hash collisions cannot affect the count.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(_WINDOW_WORDS)]

    def build_ngram_struct(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("window"), pos.alias("place")
        )

    def count_newly_covered(positions: Column) -> Column:
        return F.transform(
            positions,
            lambda pos, index: F.least(
                pos - F.get(positions, index - 1), F.lit(_WINDOW_WORDS)
            ),
        )

    positions = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    hashed = F.transform(
        positions, lambda pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), 32) + pos
    )
    candidates = _filter_duplicates_by_key(
        F.sort_array(hashed), lambda entry: F.shiftright(entry, 32)
    )
    ngrams = F.transform(
        candidates,
        lambda entry: build_ngram_struct(entry.bitwiseAND(2**32 - 1).cast("int")),
    )
    duplicates = _filter_duplicates_by_key(
        F.sort_array(ngrams), lambda entry: entry["window"]
    )
    n_covered = array_sum(let(F.sort_array(duplicates["place"]), count_newly_covered))
    return F.when(F.size(words) > _WINDOW_WORDS, n_covered).otherwise(0)


def _quality_metrics(text: Column, words: Column, lines: Column) -> Column:
    non_blank_lines = F.filter(lines["line"], lambda line: line.rlike(NOT_SPACE))
    failed = F.filter(lines, lambda entry: entry["fault"].isNotNull())
    passed = F.filter(lines, lambda entry: entry["fault"].isNull())
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": let(
            non_blank_lines,
            lambda items: F.size(items) - F.size(F.array_distinct(items)),
        ),
        "n_repeat_words": repeated_word_count(words),
        "n_removed_lines": F.size(failed),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        (
            F.length(F.array_join(failed["line"], ""))
            / F.greatest(F.length(text), F.lit(1))
        ).alias("lost_share"),
        F.array_join(passed["line"], "\n").alias("clean_text"),
    )


def _with_quality_assessment(
    documents: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    text = or_empty("text")
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            *alias_columns({"line": line, "fault": first_failed_line_rule(line, rules)})
        ),
    )
    metrics = let(
        split_words(text),
        lambda words: let(
            lines, lambda entries: _quality_metrics(text, words, entries)
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    # The inline generator blocks predicate pushdown, so a later filter on the result does not recompute the metrics.
    with_metrics = documents.select(
        passthrough_col, F.inline(F.array(metrics))
    ).withColumn("base_failed", base_failed)
    return with_metrics.withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share)
    )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, cleaned text and pass/fail flags for each document.

    Returns:
        One row per input row: ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``,
        ``n_dup_lines`` and ``n_repeat_words`` for the original text; ``n_removed_lines`` and their fraction of the
        characters, ``lost_share``; the remaining ``clean_text``; and the flags ``base_failed`` and ``kept``.
    """
    return _with_quality_assessment(documents, F.col("doc_id"), rules)


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with their failed lines removed."""
    return unpack_row_with_text(
        _with_quality_assessment(documents, pack_row(), rules).filter("kept"),
        F.col("clean_text"),
    )
