"""Tokenization and word counts for lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.text import split_drop_trailing_empty
from gaugeline.plans import folds
from gaugeline.plans.memory import KeyedState
from gaugeline.plans.timeline import with_running_aggregates


def tokenize(
    lines: DataFrame, *, text: str = "line", separator: str = " "
) -> DataFrame:
    """Return one row per ``word`` with its 1-based ``pos`` in the line. Leading and inner empty tokens are kept."""
    other_columns = [column for column in lines.columns if column != text]
    words = lines.select(
        *other_columns,
        F.posexplode(split_drop_trailing_empty(F.col(text), separator)).alias(
            "pos", "word"
        ),
    )
    return words.withColumn("pos", F.col("pos") + 1)


def word_count(lines: DataFrame, *, text: str = "line") -> DataFrame:
    """Return each ``word`` with its count ``n``. Supports batch and streaming input."""
    return tokenize(lines, text=text).groupBy("word").agg(F.count("*").alias("n"))


def running_word_count(
    lines: DataFrame,
    *,
    text: str = "line",
    order: str = "seq",
    memory: KeyedState | None = None,
) -> DataFrame:
    """Return every occurrence of a word with its running count ``n``."""
    words = tokenize(lines.select(order, text), text=text)
    return with_running_aggregates(
        words, ["word"], [order, "pos"], {"n": folds.count()}, memory=memory
    )
