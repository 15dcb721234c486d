"""Join readings to tags by time, and to lookup tables by key.

The time joins are equi-joins on sensor and time bucket, so a hot sensor is spread over many tasks and
each row is compared only with rows close in time. A bucket that is still too large is salted or, where each row
has a single match, split by adaptive query execution. In this module ``ts`` is in seconds.

Joins that accept ``is_new`` return only pairs where it is true for the reading or the tag. If the inputs are
expensive to compute, ``like`` supplies cheaper supersets to scan for skewed buckets; it never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import floor_div
from gaugeline.operators.dedup import first_per_key
from gaugeline.plans import folds
from gaugeline.plans.frames import union_all
from gaugeline.plans.salting import SALT, SaltGrid
from gaugeline.plans.timeline import with_running_aggregates

PAIR_COLUMNS = ("reading_seq", "tag_seq", "id", "tag", "vc")

_BUCKET = "_bucket"

JoinSides = tuple[DataFrame, DataFrame]


def window_join(
    readings: DataFrame,
    tags: DataFrame,
    size_s: int = 10,
    is_new: Column | bool = True,
    like: JoinSides | None = None,
) -> DataFrame:
    """Join readings and tags on sensor and tumbling window."""
    return _join_buckets(
        readings, tags, size_s, reach_s=0, is_new=is_new, like=like
    ).select(*PAIR_COLUMNS)


def interval_join(
    readings: DataFrame,
    tags: DataFrame,
    before_s: int = 5,
    after_s: int = 5,
    is_new: Column | bool = True,
    like: JoinSides | None = None,
) -> DataFrame:
    """Join each reading to its sensor's tags from ``ts - before_s`` to ``ts + after_s``, inclusive."""
    reach_s = max(abs(before_s), abs(after_s))
    candidates = _join_buckets(
        readings, tags, max(1, 2 * reach_s), reach_s, is_new, like
    )
    return candidates.filter(_tag_offset().between(-before_s, after_s)).select(
        *PAIR_COLUMNS
    )


def window_or_interval_join(
    readings: DataFrame, tags: DataFrame, size_s: int = 10, reach_s: int = 5
) -> DataFrame:
    """Run the window and interval joins in one pass, flagging pairs with ``same_window`` and ``within_reach``."""
    same_window = floor_div(F.col("ts"), size_s) == floor_div(F.col("tag_ts"), size_s)
    in_interval = F.abs(_tag_offset()) <= reach_s
    pairs = _join_buckets(readings, tags, size_s, reach_s).filter(
        same_window | in_interval
    )
    return pairs.select(
        *PAIR_COLUMNS,
        same_window.alias("same_window"),
        in_interval.alias("within_reach"),
    )


def with_nearest_tag(
    readings: DataFrame, tags: DataFrame, reach_s: int = 5
) -> DataFrame:
    """Add the sensor's nearest ``tag`` within ``reach_s`` and its ``offset_s`` to each reading, or nulls if none.

    Ties go to the earlier tag. Only the first tag in each second can be selected, so a bucket's candidates fit
    in a small array and each reading joins to at most one row, regardless of the number of tags.
    """
    width_s = max(1, 2 * reach_s)
    deduplicated_tags = first_per_key(
        tags.select("seq", "id", "ts", "tag"), ["id", "ts"]
    )
    bucketed = deduplicated_tags.withColumn(
        _BUCKET, _buckets_near(F.col("ts"), width_s, reach_s)
    )
    candidates = bucketed.groupBy("id", _BUCKET).agg(
        F.collect_list(F.struct("ts", "tag")).alias("_nearby")
    )

    def build_sort_key(tag: Column) -> Column:
        offset = tag["ts"] - F.col("ts")
        sort_key = F.struct(
            F.abs(offset).alias("distance"),
            offset.alias("offset_s"),
            tag["tag"].alias("tag"),
        )
        return F.when(F.abs(offset) <= reach_s, sort_key)

    joined = readings.withColumn(_BUCKET, floor_div(F.col("ts"), width_s)).join(
        candidates, ["id", _BUCKET], "left"
    )
    nearest = joined.withColumn(
        "_nearest", F.array_min(F.transform("_nearby", build_sort_key))
    )
    return nearest.select(*readings.columns, "_nearest.tag", "_nearest.offset_s")


def lookup_join(rows: DataFrame, table: DataFrame, *, key: str = "id") -> DataFrame:
    """Enrich rows with the columns of ``table`` using an inner join on ``key``; unmatched rows are dropped.

    There is no broadcast hint because the table grows with the number of sensors. Spark broadcasts it while its
    measured size allows, and otherwise uses a shuffle join and splits skewed partitions.
    """
    return rows.join(table, key).select(*rows.columns, *table.drop(key).columns)


def lookup_join_as_of(
    rows: DataFrame, table: DataFrame, changes: DataFrame, *, key: str = "id"
) -> DataFrame:
    """Run a point-in-time :func:`lookup_join` against ``table``, with ``changes`` applied as of each row's arrival.

    A change has ``seq``, ``arrived_at`` and the table's columns. It upserts its key, or removes it if ``deleted``
    is set, effective from its arrival time inclusive. Rows and versions are merged in arrival order, so each row
    matches at most one version.
    """
    value_cols = table.drop(key).columns

    def to_versions(records: DataFrame, exists: Column) -> DataFrame:
        version = F.struct(exists.alias("_exists"), *value_cols).alias("_version")
        return records.dropna(subset=key).select(
            key, "arrived_at", "seq", version, F.lit(0).alias("_is_row")
        )

    initial_position = {
        "arrived_at": F.timestamp_micros(F.lit(-(2**62))),
        "seq": F.lit(0).cast("bigint"),
    }
    initial_versions = to_versions(table.withColumns(initial_position), F.lit(True))
    changed_versions = to_versions(changes, ~F.col("deleted").eqNullSafe(True))
    merged = union_all(
        [rows.withColumn("_is_row", F.lit(1)), initial_versions, changed_versions]
    )
    current = with_running_aggregates(
        merged,
        [key],
        ["arrived_at", "_is_row", "seq"],
        {"_current": folds.latest(F.col("_version"))},
    )
    matched = current.filter((F.col("_is_row") == 1) & F.col("_current._exists"))
    return matched.select(
        *rows.columns, *(F.col("_current")[name].alias(name) for name in value_cols)
    )


def _join_buckets(
    readings: DataFrame,
    tags: DataFrame,
    width_s: int,
    reach_s: int,
    is_new: Column | bool = True,
    like: JoinSides | None = None,
) -> DataFrame:
    """Join each reading to its sensor's tags in, or within ``reach_s`` of, the reading's time bucket."""
    bucket = floor_div(F.col("ts"), width_s).alias(_BUCKET)
    tag_buckets = (
        _buckets_near(F.col("ts"), width_s, reach_s).alias(_BUCKET)
        if reach_s
        else bucket
    )
    is_new_reading = F.lit(is_new).alias("_new_reading")
    is_new_tag = F.lit(is_new).alias("_new_tag")
    left = readings.select(
        F.col("seq").alias("reading_seq"), "id", "ts", "vc", is_new_reading, bucket
    )
    right = tags.select(
        F.col("seq").alias("tag_seq"),
        "id",
        F.col("ts").alias("tag_ts"),
        "tag",
        is_new_tag,
        tag_buckets,
    )
    proxy_readings, proxy_tags = like or (readings, tags)
    grid = SaltGrid.fit(
        proxy_readings.select("id", bucket),
        proxy_tags.select("id", tag_buckets),
        ["id", _BUCKET],
    )
    left = grid.left(left, F.xxhash64("reading_seq"))
    right = grid.right(right, F.xxhash64("tag_seq"))
    return left.join(right, [*grid.keys, SALT]).filter(
        F.col("_new_reading") | F.col("_new_tag")
    )


def _buckets_near(seconds: Column, width_s: int, reach_s: int) -> Column:
    return F.explode(
        F.sequence(
            floor_div(seconds - reach_s, width_s), floor_div(seconds + reach_s, width_s)
        )
    )


def _tag_offset() -> Column:
    return F.col("tag_ts") - F.col("ts")
