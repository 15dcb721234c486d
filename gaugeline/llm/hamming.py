"""Hamming-distance similarity join on 64-bit fingerprints, using deletion-variant signatures.

Fingerprints are split into only k // 2 + 1 segments, so any two within distance k have a segment that differs by at
most one bit. Each distinct segment is indexed by its single-wildcard variants, and an equi-join on those pairs it
with the segments one bit away. A variant matches only two segments, so this join has no hot keys. Fingerprints with
equal or paired segments are then verified.

A segment shared by very many fingerprints is split into blocks by parity checks on their remaining bits. Each bit
belongs to one check, so similar fingerprints have similar block IDs. Only those block pairs are compared, each
independently: no match is missed, no task holds a whole group, and n blocks produce about n (log n)^k pairs rather
than n^2.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.batches import flatten_lists, ragged_ranges, slices_by_cost
from gaugeline.llm.components import spanning_stars
from gaugeline.session import distribute_package, store

BITS = 64

_MAX_CHUNK_PAIRS = 1 << 20


def _segment_bounds(max_distance: int) -> list[int]:
    # Use at least two segments so that a segment's index and bits fit into one key.
    num_segments = max(2, max_distance // 2 + 1)
    return [BITS * index // num_segments for index in range(num_segments + 1)]


def _segment_keys(fingerprint: Column, bounds: list[int]) -> Column:
    """Build one key per segment, with the segment's value in the lower 32 bits and its index in the upper 32."""
    keys = (
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(2 ** (high - low) - 1)
        + (index << 32)
        for index, (low, high) in enumerate(pairwise(bounds))
    )
    return F.array(*keys)


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("bigint"), num_bits)


def parity_checks(value: Column, num_checks: Column) -> Column:
    """XOR-fold 64 bits into ``num_checks`` bits, so that flipping one input bit flips exactly one output bit.

    As in linear hashing, each additional check splits the bits of one earlier check. Folding in two steps therefore
    equals folding in one, which allows blocks to be matched across segments with different block counts.
    """

    def fold_half(folded: Column, half_width: Column) -> Column:
        output_width = F.greatest(half_width, num_checks)
        high_bits = F.call_function("shiftrightunsigned", folded, output_width)
        return folded.bitwiseAND(_shift_left(F.lit(1), output_width) - 1).bitwiseXOR(
            _shift_left(high_bits, output_width - half_width)
        )

    return F.when(
        num_checks > 0, F.aggregate(F.lit([32, 16, 8, 4, 2, 1]), value, fold_half)
    ).otherwise(0)


def _hamming_ball(value: Column, radius: Column, num_bits: Column) -> Column:
    """Return all ``num_bits``-bit integers within Hamming distance ``radius`` of ``value``."""

    def add_bit_flips(neighbours: Column, bit_index: Column) -> Column:
        expandable = F.filter(
            neighbours,
            lambda x: (bit_index < num_bits)
            & (F.bit_count(x.bitwiseXOR(value)) < radius),
        )
        return F.concat(
            neighbours,
            F.transform(
                expandable, lambda x: x.bitwiseXOR(_shift_left(F.lit(1), bit_index))
            ),
        )

    return F.aggregate(F.sequence(F.lit(0), num_bits), F.array(value), add_bit_flips)


def _build_blocks(
    fingerprints: DataFrame, bounds: list[int], block_size: int
) -> DataFrame:
    """Collect fingerprints into ``members`` by ``segment`` and ``block``.

    Each segment uses enough parity ``checks`` to keep its average block size at or below ``block_size``.
    """
    fingerprint = F.col("fingerprint")
    entries = fingerprints.select(
        fingerprint, F.explode(_segment_keys(fingerprint, bounds)).alias("segment")
    )
    check_counts = entries.groupBy("segment").agg(
        F.ceil(F.log2(F.count("*") / block_size)).cast("int").alias("checks")
    )
    entries = entries.join(
        store(check_counts.filter(F.col("checks") > 0)), "segment", "left"
    ).fillna({"checks": 0})
    first_bit = F.lit(bounds)[F.shiftright("segment", 32)]
    other_bits = fingerprint.bitwiseXOR(
        _shift_left(F.col("segment").bitwiseAND(2**32 - 1), first_bit)
    )
    block = parity_checks(other_bits, F.col("checks")).alias("block")
    return entries.groupBy("segment", "checks", block).agg(
        F.collect_list(fingerprint).alias("members")
    )


def _block_pairs(blocks: DataFrame, bounds: list[int], max_distance: int) -> DataFrame:
    """Return the unique pairs of distinct blocks that may contain matching fingerprints.

    Their segments are equal or one bit apart, and their block IDs are within the remaining Hamming distance.
    """
    segments = blocks.select("checks", "segment").distinct()
    max_width = max(high - low for low, high in pairwise(bounds))
    wildcard = F.explode(
        F.array(
            *(F.lit(1 << bit_index).cast("bigint") for bit_index in range(max_width))
        )
    )
    variants = segments.withColumn("wildcard", wildcard)
    variants = variants.withColumn(
        "variant", F.col("segment").bitwiseOR(F.col("wildcard"))
    )

    is_bit_set = F.col("variant") == F.col("segment")
    # Spark's size estimate ignores the rows that explode adds, so without the hint it would broadcast the variants.
    set_variants = variants.filter(is_bit_set).alias("set").hint("merge")
    one_bit_pairs = (
        variants.filter(~is_bit_set)
        .alias("clear")
        .join(set_variants, ["variant", "wildcard"])
    )
    endpoints = F.struct("clear.checks", "clear.segment"), F.struct(
        "set.checks", "set.segment"
    )
    one_bit_pairs = one_bit_pairs.select(
        F.greatest(*endpoints), F.least(*endpoints), F.lit(max_distance - 1)
    )
    self_pairs = segments.filter(F.col("checks") > 0).select(
        F.struct("*"), F.struct("*"), F.lit(max_distance)
    )

    # The left segment has at least as many checks, so its block IDs fold into those of the right segment.
    pairs = one_bit_pairs.union(self_pairs).toDF("left", "right", "distance")
    left_block = F.explode(
        F.sequence(F.lit(0), _shift_left(F.lit(1), F.col("left.checks")) - 1)
    )
    pairs = pairs.withColumn("left_block", left_block)
    pairs = pairs.withColumn(
        "centre", parity_checks(F.col("left_block"), F.col("right.checks"))
    )
    pairs = pairs.select(
        F.col("left.segment").alias("left_segment"),
        "left_block",
        F.col("right.segment").alias("right_segment"),
        F.explode(
            _hamming_ball(F.col("centre"), F.col("distance"), F.col("right.checks"))
        ).alias("right_block"),
    )
    return pairs.filter(
        (F.col("left_segment") != F.col("right_segment"))
        | (F.col("left_block") < F.col("right_block"))
    )


def candidate_blocks(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return ``left`` and ``right`` fingerprint arrays whose cross products cover all pairs within ``max_distance``."""
    bounds = _segment_bounds(max_distance)
    blocks = store(_build_blocks(fingerprints, bounds, block_size))
    cross_block = _block_pairs(blocks, bounds, max_distance)
    # Avoid broadcasting: the blocks are many times larger in memory than their file sizes suggest.
    for side in ("left", "right"):
        join_keys = [f"{side}_segment", f"{side}_block"]
        cross_block = cross_block.join(
            blocks.select("segment", "block", "members")
            .toDF(*join_keys, side)
            .hint("merge"),
            join_keys,
        )
    within_block = blocks.filter(F.size("members") > 1).select(
        F.col("members").alias("left"), F.col("members").alias("right")
    )
    return cross_block.select("left", "right").unionByName(within_block)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's ``left`` and ``right`` fingerprints, and reduce the matching pairs to spanning stars."""
    for batch in batches:
        left, _, left_counts = flatten_lists(batch["left"])
        right, right_starts, right_counts = flatten_lists(batch["right"])
        starts = np.repeat(right_starts, left_counts)
        counts = np.repeat(right_counts, left_counts)
        nodes = roots = np.empty(0, np.int64)
        for chunk_slice in slices_by_cost(counts, _MAX_CHUNK_PAIRS):
            a = np.repeat(left[chunk_slice], counts[chunk_slice])
            b = right[ragged_ranges(starts[chunk_slice], counts[chunk_slice])]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            nodes, roots = spanning_stars(
                np.concatenate([nodes, a[is_match]]),
                np.concatenate([roots, b[is_match]]),
            )
        yield pa.record_batch({"a": nodes, "b": roots})


def hamming_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct ``fingerprint`` values and is read twice. ``block_size`` affects only how the
    work is partitioned.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")
    distribute_package(fingerprints.sparkSession)
    candidates = candidate_blocks(fingerprints, max_distance, block_size)
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a long, b long"
    )
