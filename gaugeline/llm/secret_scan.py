"""Secret detection and redaction using regex patterns and randomness tests on long tokens.

Every long run of encoding characters is a candidate. Its encoding is inferred, and the statistical tests in
:mod:`gaugeline.llm.randomness` check it for non-random structure. Rejecting randomness (a "discovery") marks the
candidate as benign; all other candidates are reported. Within a document, the weighted Benjamini-Hochberg procedure
bounds the expected fraction of real secrets among the candidates marked benign. Longer candidates get lower weights:
they are rarely benign and give the tests more power, so dismissing them requires stronger evidence.

All logic is built from row-level expressions, so there is no shuffle and no Python on the executors. A null text has
no secrets and stays null. Each row, including duplicates, is scanned independently in time near linear in its length.
Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.arrays import let, running_sums
from gaugeline.llm.columns import or_empty, pack_row, unpack_row_with_text
from gaugeline.llm.randomness import fdr_threshold, infer_encoding, randomness_p_value
from gaugeline.plans.frames import alias_columns


@dataclass(frozen=True)
class SecretPattern:
    """A regex that detects one kind of secret. Matches are found left to right and do not overlap.

    Capture group ``value_group`` holds the secret value and must end where the match ends. Matches whose value is
    shorter than ``min_value_chars`` are dropped. The regex must not match the empty string.
    """

    kind: str
    regex: str
    value_group: int = 0
    min_value_chars: int = 1


# Credential assignments, cloud access key IDs, and long hexadecimal strings.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_chars=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class SecretRules:
    """Configuration for secret detection.

    Attributes:
        patterns: Patterns whose matches are reported regardless of the randomness tests.
        min_chars: Minimum length of a candidate for the randomness tests.
        min_bits: Minimum bits a candidate's length and alphabet must allow. Anything less is too weak to be a key.
        false_discovery_rate: Tolerated fraction of truly random tokens among those marked benign in a document.
    """

    patterns: tuple[SecretPattern, ...] = PATTERNS
    min_chars: int = 20
    min_bits: int = 96
    false_discovery_rate: float = 0.05


def _matches(text: Column, regex: str) -> Column:
    """Return each ``match`` with its ``end`` offset, computed as a cumulative sum of match and gap lengths."""

    def compute_end_offsets(matches: Column, gaps: Column) -> Column:
        return running_sums(
            F.transform(
                matches, lambda match, index: F.length(gaps[index]) + F.length(match)
            )
        )

    def attach_end_offsets(matches: Column) -> Column:
        offsets = F.when(
            F.size(matches) > 0,
            let(F.split(text, regex), lambda gaps: compute_end_offsets(matches, gaps)),
        )
        offsets = offsets.otherwise(F.array().cast("array<int>"))
        return F.zip_with(
            matches,
            offsets,
            lambda match, end: F.struct(match.alias("match"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(regex), 0), attach_end_offsets)


def _build_span(match: Column, precedence: int, kind: Column, value: Column) -> Column:
    fields = {
        "start": match["end"] - F.length(match["match"]),
        "precedence": F.lit(precedence),
        "kind": kind,
        "value_start": match["end"] - F.length(value),
        "end": match["end"],
    }
    return F.struct(*alias_columns(fields))


def _pattern_spans(text: Column, pattern: SecretPattern, precedence: int) -> Column:
    def to_span(match: Column) -> Column:
        value = match["match"]
        if pattern.value_group:
            value = F.regexp_extract(value, pattern.regex, pattern.value_group)
        return _build_span(match, precedence, F.lit(pattern.kind), value)

    spans = F.transform(_matches(text, pattern.regex), to_span)
    return F.filter(
        spans, lambda span: span["end"] - span["value_start"] >= pattern.min_value_chars
    )


def _random_token_spans(text: Column, rules: SecretRules) -> Column:
    def score_candidate(match: Column) -> Column:
        token = F.rtrim(match["match"], F.lit("="))

        def with_p_value(encoding: Column) -> Column:
            bits = F.length(token) * F.log2(F.length(encoding["alphabet"]))
            weighted_p = (
                randomness_p_value(token, encoding["alphabet"])
                * F.length(token)
                / rules.min_chars
            )
            span = _build_span(
                match,
                len(rules.patterns),
                F.concat(F.lit("random_"), encoding["name"]),
                match["match"],
            )
            return F.when(
                bits >= rules.min_bits,
                F.struct(span.alias("span"), weighted_p.alias("p")),
            )

        return let(infer_encoding(token), with_p_value)

    def select_random_spans(candidates: Column) -> Column:
        threshold = fdr_threshold(candidates["p"], rules.false_discovery_rate)
        return let(
            threshold,
            lambda cutoff: F.filter(
                candidates, lambda candidate: candidate["p"] > cutoff
            )["span"],
        )

    candidates = F.transform(
        _matches(text, f"[A-Za-z0-9+/_-]{{{rules.min_chars},}}={{0,2}}"),
        score_candidate,
    )
    return let(
        F.filter(candidates, lambda candidate: candidate.isNotNull()),
        select_random_spans,
    )


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return the secret spans in a text, sorted by start offset and then by pattern order, with random tokens last.

    Each span is a struct of ``kind``, ``start``, ``value_start`` and ``end``. A random token's kind is ``random_``
    followed by its encoding name. Spans of different kinds may overlap.
    """
    text = or_empty(text)
    pattern_spans = (
        _pattern_spans(text, pattern, precedence)
        for precedence, pattern in enumerate(rules.patterns)
    )
    spans = F.sort_array(F.concat(*pattern_spans, _random_token_spans(text, rules)))
    return F.transform(spans, lambda span: span.dropFields("precedence"))


def find_secrets(documents: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that :func:`secret_spans` detects in its text."""
    return documents.select("doc_id", secret_spans(F.col("text"), rules).alias("spans"))


def _merged_span_bounds(spans: Column) -> Column:
    """Merge overlapping or adjacent value intervals and return their alternating start and end offsets."""

    def build_events(field: str, is_end: int) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span[field].alias("place"), F.lit(is_end).alias("closes")
            ),
        )

    def find_outer_bounds(events: Column) -> Column:
        depths = running_sums(
            F.transform(events, lambda event: 1 - 2 * event["closes"])
        )
        offsets = F.zip_with(
            events,
            depths,
            lambda event, depth: F.when(depth + event["closes"] == 1, event["place"]),
        )
        return F.filter(offsets, lambda offset: offset.isNotNull())

    return let(
        F.sort_array(F.concat(build_events("value_start", 0), build_events("end", 1))),
        find_outer_bounds,
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    # UTF-32 is fixed-width, so slicing needs no scan. Each slice is prefixed with a byte-order mark for decode to strip.
    def decode_slice(encoded: Column, start: Column, end: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(b"\0\0\xfe\xff"),
                F.substr(encoded, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def extract_unmasked(encoded: Column, bounds: Column) -> Column:
        start_indices = F.sequence(F.lit(0), F.size(bounds) - 2, F.lit(2))
        return F.transform(
            start_indices,
            lambda index: decode_slice(encoded, bounds[index], bounds[index + 1]),
        )

    bounds = F.concat(
        F.array(F.lit(0)), _merged_span_bounds(spans), F.array(F.length(text))
    )
    parts = let(
        F.encode(text, "UTF-32"),
        lambda encoded: let(bounds, lambda offsets: extract_unmasked(encoded, offsets)),
    )
    return F.array_join(parts, mask)


def redact_secrets(
    documents: DataFrame, rules: SecretRules = SecretRules(), mask: str = "<SECRET>"
) -> DataFrame:
    """Return all documents with secret values replaced by ``mask``. Overlapping or adjacent values share one mask."""
    text = F.col("row.text")
    masked = let(
        secret_spans(text, rules),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)),
    )
    return unpack_row_with_text(documents.select(pack_row()), F.coalesce(masked, text))
