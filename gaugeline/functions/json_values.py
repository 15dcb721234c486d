"""Strict parsing of schemaless JSON using Spark's variant type."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.functions.json_text import sanitize_json_object

# Text shorter than this many bytes cannot exceed any of Spark's JSON parser limits.
_MIN_PARSER_LIMIT = 1000


@cache
def parse_object(column: str) -> Column:
    """Parse a string column into a variant, or return null if it is not exactly one standard JSON object.

    The expression is cached because it is large and streaming jobs need it for every micro-batch.
    """
    text = F.col(column)
    parsed = F.when(_is_single_value(text), F.try_parse_json(text))
    fallback = F.when(
        F.octet_length(text) > _MIN_PARSER_LIMIT,
        F.try_parse_json(sanitize_json_object(text)),
    )
    return F.when(text.rlike(r"\A[ \t\r\n]*+\{"), F.coalesce(parsed, fallback))


def string_at(document: Column, path: str) -> Column:
    """Return the JSON string at ``path``, or null for any other type."""
    return F.when(
        _type_at(document, path) == "STRING",
        F.try_variant_get(document, path, "string"),
    )


def integer_at(document: Column, path: str) -> Column:
    """Return the 64-bit integer at ``path``, or null if it is quoted or has a fraction or an exponent."""
    return F.when(
        _type_at(document, path) == "BIGINT",
        F.try_variant_get(document, path, "bigint"),
    )


def number_at(document: Column, path: str) -> Column:
    """Return the JSON number at ``path`` (infinite on overflow), or null for other types, including quoted numbers."""
    is_number = F.substring_index(_type_at(document, path), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return F.when(is_number, F.try_variant_get(document, path, "double"))


def _type_at(document: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))


def _is_single_value(text: Column) -> Column:
    """Check for exactly one JSON value by wrapping the text in an array, as Spark's parsers ignore trailing content.

    A sentinel element detects text that closes the array early, because the sentinel is then not counted.
    """

    def get_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return (get_array_length("]") == 1) & (
        ~text.contains("]") | (get_array_length(",0]") == 2)
    )
