"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. The whole corpus is treated as one bin-packing problem:
:mod:`gaugeline.llm.bin_plan` builds a plan from the histogram of piece lengths, the pieces of each length are ranked
in parallel, and each piece's sequence and offset are computed from its rank.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.batches import flatten_lists, ragged_ranges, text_chunks
from gaugeline.llm.bin_plan import BinGroup, plan_bins
from gaugeline.llm.columns import seeded_uniform, pack_row, unpack_row
from gaugeline.llm.offsets import BucketLayout
from gaugeline.llm.tokens import Encoder, read_tokenizer
from gaugeline.session import distribute_package, store

SEQUENCE_TOKENS = 2048

_MAX_CHUNK_BYTES = 1 << 22
_RUN_COLUMNS = (
    "run_length",
    "first_rank",
    "end_rank",
    "sequences",
    "first_sequence",
    "first_offset",
)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.LargeListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    values, starts, counts = flatten_lists(token_ids)
    tokens = np.insert(values, starts + counts, eos_id).astype("<u4")
    n_pieces = counts // capacity + 1
    doc_indices = np.repeat(np.arange(len(counts)), n_pieces)
    piece_indices = ragged_ranges(np.zeros_like(counts), n_pieces)
    ends = (counts % capacity + 1)[doc_indices] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    byte_offsets = np.concatenate([[0], np.cumsum(lengths) * tokens.itemsize])
    token_bytes = pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)],
    )
    columns = {
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
    }
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            **columns,
            "ids": token_bytes.cast(pa.binary()),
        }
    )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only the first piece can be shorter than ``capacity``. A null or empty text yields one piece containing only
    ``eos_id``. Duplicate rows each yield their own pieces. Special token strings in a text are encoded as those
    tokens. The tokenizer file only needs to exist on the driver.

    Returns:
        ``doc_id``, the 0-based ``piece`` index, the ``start`` within the document, the ``length``, and the token
        ``ids`` as little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    distribute_package(documents.sparkSession)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for chunk in text_chunks(batches, _MAX_CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            yield _build_piece_batch(
                chunk["doc_id"], encoder.encode(chunk["text"]), capacity, eos_id
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _plan_to_runs(spark: SparkSession, plan: list[BinGroup]) -> DataFrame:
    """Convert the plan to rank ranges of equal-length pieces that fill the same slots in consecutive sequences."""
    runs, ranks, first_sequence = [], Counter(), 0
    for group in plan:
        offset = 0
        for length, copies in group.contents:
            runs.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + copies * group.count,
                    group.count,
                    first_sequence,
                    offset,
                )
            )
            ranks[length] += copies * group.count
            offset += copies * length
        first_sequence += group.count
    columns = np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_RUN_COLUMNS, columns))))


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    ``pieces`` has a ``doc_id``, a ``piece`` and a ``length`` from 1 to ``capacity``. It is computed once and shuffled
    once. Sequences are numbered from 0 and have no gaps. ``seed`` orders pieces of equal length. Duplicate rows are
    kept and assigned round-robin to sequences with the same layout, so a document rarely shares a sequence with its
    duplicate. Empty input produces an empty result.
    """
    pieces = store(pieces).select(
        pack_row(), "length", seeded_uniform(seed, "doc_id", "piece").alias("draw")
    )
    layout = BucketLayout(pieces, ["length"], F.lit(1))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in layout.totals("count").take(capacity + 1):
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} cannot be packed into sequences of {capacity}"
            )
        histogram[length] = count

    runs = _plan_to_runs(pieces.sparkSession, plan_bins(histogram, capacity))
    rank = F.col("rank")
    in_run = (
        (F.col("length") == F.col("run_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    assigned_pieces = layout.with_offsets("rank", ["row.doc_id", "row.piece"]).join(
        F.broadcast(runs), in_run
    )
    return unpack_row(
        assigned_pieces,
        sequence_id=F.expr("first_sequence + (rank - first_rank) % sequences"),
        offset=F.expr("first_offset + ((rank - first_rank) div sequences) * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and ordered ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
