"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.plans.frames import alias_columns

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WORD = f"{NOT_SPACE}+"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select only the fields of the ``row`` struct, with ``columns`` overriding them or appended after them."""
    row_fields = {
        name: F.col("row")[name] for name in rows.schema["row"].dataType.names
    }
    return rows.select(alias_columns(row_fields | columns))


def unpack_row_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``row`` struct, replacing ``text`` and recomputing ``n_chars`` if present."""
    overrides = {"text": F.col("text")}
    if "n_chars" in rows.schema["row"].dataType.names:
        overrides["n_chars"] = F.length("text").cast("bigint")
    return unpack_row(rows.select("row", text.alias("text")), **overrides)


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``seed`` and ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
