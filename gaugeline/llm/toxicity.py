"""Toxicity scoring with a factorization machine over hashed terms.

Terms are lowercased words and their stems, each hashed to 32 bits. Stems cover inflected and compound forms.
The vocabulary contains the terms significantly associated with the label, plus the most frequent terms, which may
matter only through pairwise interactions, such as a group mention combined with an insult.

Training uses a bounded sample of the labelled documents. Scoring is a single pass over all documents with no
shuffle. Neither step truncates texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.batches import flatten_lists, text_chunks
from gaugeline.llm.columns import seeded_uniform
from gaugeline.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingSettings,
)
from gaugeline.llm.fitting import bounded_sample
from gaugeline.llm.letters import NormalizedTexts
from gaugeline.plans.frames import union_all
from gaugeline.session import distribute_package, store

_TERMS_PER_INCIDENTAL_MENTION = 1500


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling, feature selection and training settings.

    Attributes:
        max_examples_per_label: Sample size limit per label. Stratified sampling preserves minority class examples.
        stem_lengths: Lengths of the word prefixes used as stems.
        min_association: Minimum G statistic for a term to count as associated with the label; 10.8 means p = 0.001.
        max_telling_terms: Maximum number of associated terms to keep, strongest first.
        frequent_terms: Number of most frequent terms to include as well.
    """

    max_examples_per_label: int = 15_000
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6)
    min_association: float = 10.8
    max_telling_terms: int = 1536
    frequent_terms: int = 256
    training: TrainingSettings = TrainingSettings()


def hashed_terms(texts: pa.Array, stem_lengths: tuple[int, ...]) -> SparseRows:
    """Return hashed term features per UTF-8 text. As in BM25, values saturate at 1, more slowly for longer texts."""
    text_indices, hashes = NormalizedTexts.of(texts).words(stem_lengths)
    keys, counts = np.unique(
        (text_indices.astype(np.int64) << 32) | (hashes >> 32).view(np.int64),
        return_counts=True,
    )
    row_indices = keys >> 32
    lengths = np.bincount(text_indices, minlength=len(texts))
    values = counts / (
        counts + 0.5 + lengths[row_indices] / _TERMS_PER_INCIDENTAL_MENTION
    )
    return SparseRows(
        row_indices, keys & (2**32 - 1), values.astype(np.float32), len(texts)
    )


def _map_to_vocabulary(terms: SparseRows, vocabulary: np.ndarray) -> SparseRows:
    """Map terms to their indices in the sorted ``vocabulary``, dropping out-of-vocabulary terms."""
    indices = np.searchsorted(vocabulary, terms.columns)
    in_vocab = np.append(vocabulary, -1)[indices] == terms.columns
    return SparseRows(
        terms.rows[in_vocab],
        indices[in_vocab].astype(np.int32),
        terms.values[in_vocab],
        terms.count,
    )


@dataclass(frozen=True)
class ToxicityModel:
    stem_lengths: tuple[int, ...]
    vocabulary: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def constant(cls, odds: float) -> ToxicityModel:
        return cls(
            (),
            np.empty(0, np.int64),
            FactorizationMachine(np.log([odds]), np.empty(0), np.empty((0, 0))),
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.machine.probabilities(
            _map_to_vocabulary(hashed_terms(texts, self.stem_lengths), self.vocabulary)
        )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample ``doc_id``, ``label`` and ``text`` per label. IDs are sampled first to avoid shuffling unused texts."""
    labelled = labels.filter(F.col("toxic").isNotNull()).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    labelled = store(
        labelled.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("boolean")).alias("label")
        )
    )
    counts = _label_counts(labelled)
    random_key = seeded_uniform(settings.training.seed, "doc_id")
    sample = union_all(
        bounded_sample(
            labelled.filter(F.col("label") == label),
            count,
            settings.max_examples_per_label,
            random_key,
        )
        for label, count in counts.items()
    )
    texts = documents.select("doc_id", F.col("text").cast("binary")).join(
        F.broadcast(sample), "doc_id"
    )
    return store(texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")))


def _label_counts(labelled: DataFrame) -> dict[bool, int]:
    return {False: 0, True: 0} | dict(labelled.groupBy("label").count().collect())


def _g_statistic(doc_freqs: dict[bool, Column], totals: dict[bool, int]) -> Column:
    """Compute the G-test (log-likelihood ratio) statistic for independence between term presence and the label."""
    rate = sum(doc_freqs.values()) / sum(totals.values())
    cells = [(doc_freqs[label], totals[label] * rate) for label in totals]
    cells += [
        (totals[label] - doc_freqs[label], totals[label] * (1 - rate))
        for label in totals
    ]
    return 2 * sum(
        F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)
        for observed, expected in cells
    )


def _choose_vocabulary(
    examples: DataFrame, totals: dict[bool, int], settings: ToxicitySettings
) -> np.ndarray:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, budget=1 << 21):
            features = hashed_terms(chunk["text"], settings.stem_lengths)
            terms, indices, counts = np.unique(
                features.columns, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                indices[chunk["label"].to_numpy(zero_copy_only=False)[features.rows]],
                minlength=len(terms),
            )
            yield pa.record_batch(
                {"term": terms, "texts": counts, "toxic": toxic_counts}
            )

    counts = examples.select("label", "text").mapInArrow(
        count_terms, "term long, texts long, toxic long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    association = _g_statistic(
        {True: F.col("toxic"), False: F.col("texts") - F.col("toxic")}, totals
    )
    counts = store(counts.withColumn("association", association))
    significant = counts.filter(
        F.col("association") >= settings.min_association
    ).orderBy(F.desc("association"), "term")
    frequent = counts.orderBy(F.desc("texts"), "term")
    selected = significant.take(settings.max_telling_terms) + frequent.take(
        settings.frequent_terms
    )
    return np.unique(np.array([row.term for row in selected], np.int64))


def _training_matrix(
    examples: DataFrame, vocabulary: np.ndarray, stem_lengths: tuple[int, ...]
) -> tuple[SparseRows, np.ndarray]:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            features = _map_to_vocabulary(
                hashed_terms(chunk["text"], stem_lengths), vocabulary
            )
            offsets = np.searchsorted(
                features.rows, np.arange(features.count + 1)
            ).astype(np.int32)
            columns, values = (
                pa.ListArray.from_arrays(offsets, data)
                for data in (features.columns, features.values)
            )
            yield chunk.drop_columns("text").append_column(
                "columns", columns
            ).append_column("values", values)

    schema = (
        examples.drop("text").schema.toDDL()
        + ", columns array<int>, values array<float>"
    )
    table = examples.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    (columns, _, counts), (values, _, _) = (
        flatten_lists(table[name].combine_chunks()) for name in ("columns", "values")
    )
    row_indices = np.repeat(np.arange(len(table), dtype=np.int32), counts)
    return (
        SparseRows(row_indices, columns, values, len(table)),
        table["label"].to_numpy(),
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on the ``documents`` whose ``doc_id`` has a non-null ``toxic`` value in ``labels``.

    Documents are deduplicated by ID and count as toxic if any of their labels is true. If either class has no
    examples, the model predicts the smoothed toxic rate for every text, which is 1/3 with no examples at all.
    """
    distribute_package(documents.sparkSession)
    examples = _sample_examples(documents, labels, settings)
    totals = _label_counts(examples)
    if not all(totals.values()):
        return ToxicityModel.constant((totals[True] + 1) / (totals[False] + 2))
    vocabulary = _choose_vocabulary(examples, totals, settings)
    features, is_toxic = _training_matrix(examples, vocabulary, settings.stem_lengths)
    classifier = FactorizationMachine.fit(
        features, is_toxic, len(vocabulary), settings.training
    )
    return ToxicityModel(settings.stem_lengths, vocabulary, classifier)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, where higher means more likely to be toxic.

    A null text, or one without words, gets the model's base score. Duplicate rows are kept and get the same score.
    """
    distribute_package(documents.sparkSession)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": model.scores(chunk["text"])}
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    return texts.mapInArrow(score_batches, "doc_id long, score double")
