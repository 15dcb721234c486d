"""Tests for the built-in corpus queries and the pipeline, using sample data and empty tables."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugeline.llm import queries
from gaugeline.queries.catalog import get_module_queries
from gaugeline.session import store
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def test_url_verdicts_match_sql(spark, sample):
    assert (
        assert_matches_sql(
            queries.url_verdicts(spark, sample), queries.URL_VERDICTS_SQL, sample
        )
        > 0
    )


def test_text_counts_match_sql_and_verdicts_match_labels(spark, sample):
    verdicts_df = store(queries.quality_verdicts(spark, sample))
    assert (
        assert_matches_sql(
            verdicts_df.select(verdicts_df.columns[:7]), queries.TEXT_COUNTS_SQL, sample
        )
        > 0
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_language_detection_accuracy_on_held_out_set(spark, sample):
    predictions_df = queries.document_languages(spark, sample).filter("held_out")
    joined_df = predictions_df.join(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id"
    )
    assert (
        joined_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.98
    )


def test_toxicity_recall_and_false_positives_on_held_out_set(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    joined_df = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in joined_df.collect()
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_empty_tables_give_empty_results(spark, sample, tmp_path):
    for table in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        all_queries = [*get_module_queries(queries).values(), corpus_pipeline.run]
        assert (
            list(
                pool.map(
                    lambda query: query(spark, str(tmp_path)).collect(), all_queries
                )
            )
            == [[]] * 11
        )


def test_each_pipeline_stage_produces_expected_output(spark):
    # The password is a dummy value.
    injected_rows = [
        (100, f"Home | News\n{generate_text(100, 3000)}", "north", "a"),
        (101, f"{generate_text(100, 3000)} Again.", "north", "a"),
        (
            102,
            f"{generate_text(102)} The password: hunter2hunter2 was there.",
            "north",
            "a",
        ),
        (103, generate_text(103).replace(" ", " | "), "north", "a"),
    ]
    stage_dfs = [
        with_conflicting_columns(
            documents(spark, [*make_edge_case_rows(), *injected_rows])
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    cleaned, deduplicated, redacted, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )
    assert Counter(row.doc_id for row in cleaned) == {
        11: 1,
        50: 3,
        None: 1,
        100: 1,
        101: 1,
        102: 1,
    }
    assert Counter(row.doc_id for row in deduplicated) == {
        11: 1,
        50: 2,
        None: 1,
        100: 1,
        102: 1,
    }
    assert {row.doc_id for row in set(redacted) - set(deduplicated)} == {102}
    assert not any("hunter2" in row.text or "Home" in row.text for row in mixed)
    doc_counts = Counter(row.doc_id for row in mixed)
    assert doc_counts[100] == doc_counts[102] == 3
    assert Counter(row.doc_id for row in packed if row.piece == 0) == doc_counts
