"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is materialized as Parquet in the shared directory and
read back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage. All stages except
the last preserve their input columns. See the operators in :mod:`gaugeline.llm` for how nulls, empty and long texts,
ties, duplicate rows and empty tables are handled.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from gaugeline.llm.mixing import Mix, assign_round_robin_weights
from gaugeline.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from gaugeline.llm.quality import clean_documents
from gaugeline.llm.queries import SOURCE_WEIGHTS
from gaugeline.llm.secret_scan import redact_secrets
from gaugeline.llm.simhash import drop_near_duplicates
from gaugeline.session import build_session, store


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping any documents."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their ``doc_id``."""
    return Mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus-pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
