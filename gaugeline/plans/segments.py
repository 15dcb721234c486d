"""Detect hot keys that are too large for one task and split each into contiguous segments.

Split points are estimated from a bounded sample, as in range partitioning. They only determine which
task handles a row: every row is processed, and results are the same for any split points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.plans.sorted_list import as_integer, collect_limited, with_rank

MIN_HOT_ROWS_SETTING = "spark.gaugeline.hotKey.minRows"

_DEFAULT_MIN_HOT_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 128
_MAX_SAMPLES = 400_000
_FULL_SAMPLE = 0.9 * _MAX_SAMPLES
_MIN_SAMPLES_TO_CUT = 4
_ROWS_OF_A_FULL_PARTITION = 10_000_000
_SEGMENTS_PER_SHARE = 4
_MAX_SHARES = 8_192

SortKey = tuple[int, ...]


@dataclass(frozen=True)
class Segments:
    """Segment boundaries for hot keys.

    Attributes:
        place: A row's sort key as integer columns: the key hash, if there are keys, then the order columns.
        cuts: The sorted split points, each the sort key at which a new segment begins.
        is_cut: Whether a row's key has any split points.
    """

    place: Sequence[Column]
    cuts: Sequence[SortKey]
    is_cut: Column

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's segment number, which is non-decreasing within a key and constant for an unsplit key."""
        return with_rank(rows, name, self.place, self.cuts)


def find_segments(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Segments | None:
    """Split every key that exceeds one shuffle partition's share of ``rows``, or return None if no key does.

    Without keys, all rows form one sequence, which is split regardless of its length.
    """
    key_hash = [F.xxhash64(*keys)] if keys else []
    sort_columns = [*key_hash, *(as_integer(rows, name) for name in order)]
    split_points = find_split_points(
        rows.select(*sort_columns), len(key_hash), min_hot_rows(rows.sparkSession)
    )
    if not split_points:
        return None
    is_hot_key = (
        key_hash[0].isin(sorted({point[0] for point in split_points}))
        if keys
        else F.lit(True)
    )
    return Segments(sort_columns, split_points, is_hot_key)


def min_hot_rows(spark: SparkSession) -> int:
    """Return the configured row count below which splitting a key is not worth the overhead."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))


def find_split_points(
    places: DataFrame, key_width: int, min_rows: int
) -> list[SortKey]:
    """Return sorted, evenly spaced split points per hot key. The first ``key_width`` integer columns are the key."""
    sample, rate = _sample(places, _initial_sample_rate(places, min_rows))
    if not sample and not key_width:
        sample, rate = _sample(places, 1.0)
    min_samples = max(min_rows * rate, _MIN_SAMPLES_TO_CUT) if key_width else 0
    hot_key_threshold = max(
        len(sample) / _target_partition_count(places.sparkSession), min_samples
    )
    stride = max(1, round(hot_key_threshold / _SEGMENTS_PER_SHARE))
    split_points: list[SortKey] = []
    for _, group in groupby(sorted(sample), key=lambda sort_key: sort_key[:key_width]):
        key_samples = list(group)
        if len(key_samples) > hot_key_threshold:
            split_points += key_samples[stride - 1 :: stride]
    return split_points


def _initial_sample_rate(places: DataFrame, min_rows: int) -> float:
    """Choose a rate that detects the smallest hot key, capped so that even full partitions fit the sample limit."""
    if min_rows <= _SAMPLES_PER_HOT_KEY:
        return 1.0
    estimated_max_rows = (
        max(places.select().rdd.getNumPartitions(), 1) * _ROWS_OF_A_FULL_PARTITION
    )
    return min(_SAMPLES_PER_HOT_KEY / min_rows, _FULL_SAMPLE / estimated_max_rows)


def _sample(places: DataFrame, rate: float) -> tuple[list[SortKey], float]:
    """Return a uniform sample and the rate used, resampling at a lower rate if the sample limit is reached."""
    sample = collect_limited(places.sample(fraction=rate, seed=1), _MAX_SAMPLES)
    if len(sample) == _MAX_SAMPLES:
        rate = 0.9 * _MAX_SAMPLES / places.count()
        sample = collect_limited(places.sample(fraction=rate, seed=1), _MAX_SAMPLES)
    return [sort_key for sort_key in sample if None not in sort_key], rate


def _target_partition_count(spark: SparkSession) -> int:
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        2,
        min(
            _MAX_SHARES,
            int(partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
