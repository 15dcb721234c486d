"""Expressions for splitting delimited text and CSV records into fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'


def split_fields(text: Column, separator: str) -> Column:
    """Split text on a literal separator character, keeping empty fields."""
    return F.split(text, re.escape(separator))


def split_drop_trailing_empty(text: Column, separator: str) -> Column:
    """Split like :func:`split_fields`, but drop trailing empty fields.

    Text containing only separators yields no fields, while an empty string yields one empty field.
    """
    trimmed = F.rtrim(text, F.lit(separator))
    only_separators = (trimmed == "") & (text != "")
    return F.when(only_separators, F.array()).otherwise(
        split_fields(trimmed, separator)
    )


def split_quoted_fields(text: Column, separator: str) -> Column:
    """Split a CSV record into fields, preserving their quotes; return null if the quoting is malformed."""
    escaped_separator = re.escape(separator)
    pattern = rf'({_QUOTED}|[^"{escaped_separator}]*+){escaped_separator}'
    terminated = F.concat(text, F.lit(separator))
    unquoted = F.when(~text.contains('"'), split_fields(text, separator))
    return unquoted.when(
        terminated.rlike(rf"\A(?:{pattern})++\z"),
        F.regexp_extract_all(terminated, F.lit(pattern)),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed CSV field and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
