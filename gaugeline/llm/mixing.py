"""Mix sources to target weights, apportioning fixed-size blocks of words by the Sainte-Laguë method.

Each source's documents are concatenated in a seeded random order into a repeating stream, which is split into
blocks. Each shard takes its quota of the next blocks from every stream. As a result, a source is exhausted before
it repeats, every shard has the target mixture, and at most one document per source is truncated.

Only built-in functions run on the executors, and a large source is spread across many tasks. A null source is
treated as its own source. Null or empty texts have size zero and are never sampled. Duplicate rows are separate
documents. The result depends on the rows and the seed, not on partitioning; empty input gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.apportionment import capped_targets, shard_quotas
from gaugeline.llm.columns import (
    NOT_SPACE,
    SPACE,
    seeded_uniform,
    pack_row,
    unpack_row_with_text,
    word_count,
)
from gaugeline.llm.offsets import BucketLayout
from gaugeline.plans.frames import join_null_safe
from gaugeline.session import store


@dataclass(frozen=True)
class MixSettings:
    """Sampling and sharding settings for a mix.

    Attributes:
        scale: The size of the mix as a multiple of the corpus size.
        max_repeats: The maximum number of epochs over a source, and so the maximum copies of any document.
        block_words: The unit of apportionment, in words. A source meets its target to within about one block.
        shards: The number of roughly equal shards, each of which has the target mixture.
        seed: Determines which documents are sampled, or sampled once more than the rest.
    """

    scale: float = 1.0
    max_repeats: int = 3
    block_words: int = 32
    shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if self.scale < 0 or min(self.max_repeats, self.block_words, self.shards) < 1:
            raise ValueError(
                "A recipe needs a scale of zero or more, and at least one repeat, word and shard"
            )


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order with nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weights)
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", weight_array[weight_index])
    )


class Mix:
    """A mixing plan for ``documents``, which must have ``doc_id``, ``text`` and ``source`` columns.

    ``weights`` has ``source`` and ``weight`` columns and is summed per source. Sources without a positive weight
    are excluded. Planning scans the documents once, and each result scans them once more.

    Attributes:
        quotas: The number of blocks that each source contributes to each shard, as returned by :func:`shard_quotas`.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        settings: MixSettings = MixSettings(),
    ) -> None:
        sized_documents = documents.select(
            pack_row(),
            "source",
            word_count("text").alias("size"),
            seeded_uniform(settings.seed, "doc_id", "text").alias("draw"),
        )
        self._layout = BucketLayout(sized_documents, ["source"], F.col("size"))
        weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        sources = join_null_safe(
            self._layout.totals("source_size"), weights, ["source"], "left"
        ).withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "cap": F.col("source_size") * settings.max_repeats,
            }
        )
        targets = store(
            capped_targets(
                sources,
                settings.scale * F.sum("source_size").over(Window.partitionBy()),
            )
        )
        self.quotas = shard_quotas(targets, settings.block_words, settings.shards)
        shard_ends = F.sort_array(
            F.collect_list(F.col("blocks_so_far") * settings.block_words)
        ).alias("shard_ends")
        sources = join_null_safe(
            targets, self.quotas.groupBy("source").agg(shard_ends), ["source"], "left"
        )
        # A source at its cap may be allocated a final block that it cannot fill.
        words_used = F.least(
            F.coalesce(F.array_max("shard_ends"), F.lit(0)), "cap"
        ).alias("used")
        self._sources = sources.select(
            "source", "source_size", "target", "shard_ends", words_used
        )

    def allocation(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, source ``target``, and words ``taken``."""
        return self._placed().select(
            "row.doc_id", "size", "source_size", "target", "taken"
        )

    def excerpts(self) -> DataFrame:
        """Return the spans in each ``shard``: ``n_words`` starting at ``first_word``, per ``doc_id`` and ``copy``."""
        copy_start = F.col("copy") * F.col("source_size") + F.col("offset")

        def compute_overlap(shard_end: Column, shard: Column) -> Column:
            overlap_start = F.greatest(copy_start, F.get("shard_ends", shard - 1))
            n_words = F.least(copy_start + F.col("n_words"), shard_end) - overlap_start
            return F.struct(
                shard.alias("shard"),
                (overlap_start - copy_start).alias("first_word"),
                n_words.alias("n_words"),
            )

        overlaps = F.filter(
            F.transform("shard_ends", compute_overlap),
            lambda excerpt: excerpt["n_words"] > 0,
        )
        return self._copies().select("row.doc_id", "source", "copy", F.inline(overlaps))

    def documents(self) -> DataFrame:
        """Return one row per sampled document copy, truncating each source's last one to its allocated words."""
        text = F.col("row.text")
        n_words = F.col("n_words")
        truncated_text = F.array_join(
            F.slice(
                F.split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, n_words.cast("int")
            ),
            "",
        )
        return unpack_row_with_text(
            self._copies(),
            F.when(n_words < F.col("size"), truncated_text).otherwise(text),
        )

    def _placed(self) -> DataFrame:
        rows = self._layout.with_offsets(
            "offset", ["row.doc_id", "size"], per_group=self._sources
        )
        size = F.col("size")
        epoch_size = F.greatest("source_size", F.lit(1))
        full_epochs = F.call_function("div", F.col("used"), epoch_size)
        partial_epoch_words = F.greatest(
            F.least(F.col("used") % epoch_size - F.col("offset"), size), F.lit(0)
        )
        return rows.withColumn("taken", full_epochs * size + partial_epoch_words)

    def _copies(self) -> DataFrame:
        size, words_taken = F.col("size"), F.col("taken")
        copy_offsets = F.when(
            words_taken > 0, F.sequence(F.lit(0), words_taken - 1, size)
        )
        copies = self._placed().select(
            "*", F.posexplode(copy_offsets).alias("copy", "words_before")
        )
        return copies.withColumn(
            "n_words", F.least(size, words_taken - F.col("words_before"))
        )
