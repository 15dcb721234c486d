"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
bit-sliced, with one bit per language in each slot, so that one lookup returns all languages that contain an
n-gram. A text's hits are counted per language and corrected for the expected false positives.

Training counts the n-grams of all input texts; only those counts are shuffled. Prediction is a single pass with no
shuffle. Texts are never truncated. Case, digits and punctuation are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.batches import text_chunks
from gaugeline.llm.letters import NormalizedTexts
from gaugeline.session import distribute_package, store

UNDETERMINED = "und"

_MAX_BUFFERED_NGRAMS = 1 << 23
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class FilterSettings:
    """Settings for n-gram selection and Bloom filter sizing.

    Attributes:
        orders: The n-gram lengths.
        min_share: The minimum relative frequency of an n-gram within a language. A filter therefore holds at most
            1 / ``min_share`` n-grams.
        min_contrast: The minimum ratio of an n-gram's relative frequency to its highest in any language. This keeps
            quotations and mislabelled texts from leaking one language's n-grams into another's filter.
        slots: The number of bits per filter.
        probes: The number of bits set per n-gram.
        max_languages: The maximum number of labels accepted, which bounds the model to that many times ``slots`` bits.
    """

    orders: tuple[int, ...] = (2, 4)
    min_share: float = 5e-6
    min_contrast: float = 0.3
    slots: int = 1 << 20
    probes: int = 2
    max_languages: int = 512

    def slots_of(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Map hashes to slot indices by double hashing, yielding one array per probe."""
        base = hashes.astype(np.uint32)
        stride = (hashes >> np.uint64(32)).astype(np.uint32)
        return (
            (base + np.uint32(probe) * stride) % np.uint32(self.slots)
            for probe in range(self.probes)
        )


@dataclass(frozen=True)
class LanguageFilters:
    """A trained language identification model.

    Attributes:
        languages: The labels, in descending order of training text size. Ties in prediction go to the earlier label.
        masks: The bit-sliced filters, with one byte per slot for each group of eight languages.
        false_positive_rates: The false positive rate of each language's filter.
    """

    settings: FilterSettings
    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, normalized: NormalizedTexts) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        mask_counts = np.zeros((normalized.count, len(self.masks), 256))
        for order in self.settings.orders:
            text_indices, hashes = normalized.ngrams(order)
            slots = list(self.settings.slots_of(hashes))
            for byte_index, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks[slot] for slot in slots])
                mask_counts[:, byte_index] += np.bincount(
                    text_indices * 256 + hit_masks, minlength=normalized.count * 256
                ).reshape(-1, 256)
        hits = (mask_counts @ _BITS_OF_BYTE).reshape(normalized.count, -1)[
            :, : len(self.languages)
        ]
        hit_rates = hits / np.maximum(mask_counts[:, 0].sum(axis=1, keepdims=True), 1)
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and its n-gram share for each UTF-8 text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        normalized = NormalizedTexts.of(texts)
        shares = self.shares(normalized)
        has_letter = normalized.has_letter()
        predictions = np.array(self.languages)[shares.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            shares.max(axis=1) * has_letter,
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    buffers: dict[str, list[np.ndarray]] = defaultdict(list)

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, hash_arrays = buffers.popitem()
            ngrams, counts = np.unique(
                np.concatenate(hash_arrays).view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "ngram": ngrams, "n": counts}
            )

    num_buffered = 0
    for chunk in text_chunks(batches):
        for language in chunk["lang"].unique().to_pylist():
            normalized = NormalizedTexts.of(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            buffers[language] += [normalized.ngrams(order)[1] for order in orders]
            num_buffered += len(normalized.codes) * len(orders)
        if num_buffered >= _MAX_BUFFERED_NGRAMS:
            yield from flush_counts()
            num_buffered = 0
    yield from flush_counts()


def train_language_filters(
    examples: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageFilters:
    """Train on all rows with a non-null ``text`` and ``lang``. Rows are not deduplicated."""
    distribute_package(examples.sparkSession)
    examples = examples.select("lang", F.col("text").cast("binary")).dropna()
    counts = examples.mapInArrow(
        partial(_count_ngrams, orders=settings.orders),
        "lang string, ngram long, n long",
    )
    counts = store(counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = [
        row.lang
        for row in totals.orderBy(F.desc("total"), "lang").take(
            settings.max_languages + 1
        )
    ]
    if len(languages) > settings.max_languages:
        raise ValueError(
            f"The examples have more than {settings.max_languages} languages"
        )

    shares = counts.join(F.broadcast(totals), "lang").withColumn(
        "share", F.col("n") / F.col("total")
    )
    frequent_ngrams = shares.filter(F.col("share") >= settings.min_share)
    frequent_ngrams = frequent_ngrams.withColumn(
        "highest", F.max("share").over(Window.partitionBy("ngram"))
    )
    selected_ngrams = frequent_ngrams.filter(
        F.col("share") >= settings.min_contrast * F.col("highest")
    ).select("lang", "ngram")

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(settings.slots, bool)
        for slots in settings.slots_of(ngrams["ngram"].to_numpy().view(np.uint64)):
            bits[slots] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    masks = np.zeros((-(-len(languages) // 8), settings.slots), np.uint8)
    fp_rates = np.zeros(len(languages))
    for row in (
        selected_ngrams.groupBy("lang")
        .applyInArrow(build_bloom_filter, "lang string, bits binary")
        .collect()
    ):
        index, bits = languages.index(row.lang), np.unpackbits(
            np.frombuffer(row.bits, np.uint8), count=settings.slots
        )
        masks[index // 8] |= bits << index % 8
        fp_rates[index] = bits.mean() ** settings.probes
    return LanguageFilters(settings, tuple(languages), masks, fp_rates)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, and that language's n-gram share as ``score``.

    Texts that are null or have no letters are labelled ``und`` with a score of zero, as are all texts if the model
    is empty. Duplicate rows are preserved and get the same prediction.
    """
    distribute_package(documents.sparkSession)
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(filters)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            languages, scores = broadcast_filters.value.predict(chunk["text"])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": languages, "score": scores}
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    return texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )
