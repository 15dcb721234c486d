"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "north": "ka ko ki ta to ti ran ron sk ul".split(),
    "south": "ma mé mi la lo lu bia vio ña ez".split(),
    "east": "жа жо ди ды вра вно ще ук зи пя".split(),
}

# Names of the operators' intermediate and output columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row size draw offset stretch before total taken target copy weight used n_words kept clean_text spans identity "
    "fingerprint node rank score host path rule verdict judged partition label piece length slot odd.name"
).split()


def generate_text(seed: int, num_words: int = 80, language: str = "north") -> str:
    """Generate deterministic text with eight words per sentence and three sentences per line."""
    rng, parts = random.Random(seed), []
    for pos in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        parts.append(
            word
            + (
                "."
                if pos == num_words
                else ".\n" if pos % 24 == 0 else ". " if pos % 8 == 0 else " "
            )
        )
    return "".join(parts)


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "12 34 !!",
    "a a a a",
    "no\u00a0break\u2003spaces\x1c\x85 here",
    "ÉİẞΣ \U0001f600\U0001f600 e\u0301 \x00 \ufeffend",
    "same\nsame\n \n \nsame \r\nsame",
    "x" * 70_000,
    generate_text(0, 70_000),
)


def make_df(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of ``doc_id``, ``text`` and, optionally, ``lang`` and ``source``."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, followed by a duplicate row, a duplicate id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(50)),
        (50, generate_text(50)),
        (50, generate_text(51)),
        (None, generate_text(52)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
