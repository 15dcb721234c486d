"""Sharding by balanced label propagation, which co-locates linked documents while keeping shard sizes balanced.

Linked documents start with a balanced random assignment. Each pass joins them to their neighbours' shards and
proposes moves that would reduce the edge cut. Two shards can always swap equal amounts; any net flow is limited
by the target shard's remaining capacity (following Ugander and Backstrom, 2013).
Unlinked documents cannot affect the cut, so they are assigned last to balance the load.

Only shard loads are collected to the driver. Each pass is written to shared storage, and no task holds a whole
shard or group. A group that exceeds a shard's capacity fills that shard, and the remainder stays on other shards.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.columns import seeded_uniform, pack_row, unpack_row
from gaugeline.llm.offsets import BucketLayout
from gaugeline.plans.frames import union_all
from gaugeline.session import store


@dataclass(frozen=True)
class BalancingSettings:
    """Capacity and convergence settings for label propagation.

    Attributes:
        slack: Fraction by which moves may push a shard above the mean load.
        max_passes: Maximum number of passes. Stopping early leaves more edges cut, but every document is assigned.
        min_progress: Stop when the combined gain of two consecutive passes is at most this fraction of the edges.
    """

    slack: float = 0.01
    max_passes: int = 12
    min_progress: float = 0.002
    seed: int = 0


def edges_within_groups(documents: DataFrame, group: Column | str) -> DataFrame:
    """Return an edge ``(a, b)`` from the smallest ``doc_id`` in each non-null ``group`` to every other member."""
    members = documents.select("doc_id", group).toDF("b", "group")
    hubs = members.groupBy("group").agg(
        F.min("b").alias("a"), F.count("*").alias("members")
    )
    return (
        members.join(store(hubs.filter("members > 1")), "group")
        .filter("a != b")
        .select("a", "b")
    )


def _shard_loads(assigned: DataFrame, num_shards: int) -> list[int]:
    loads = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _bisect_right(bounds: list[float], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value``, using binary search."""
    strides = F.lit(
        [1 << power for power in reversed(range(len(bounds).bit_length() + 1))]
    )
    bounds_array = F.lit([*bounds, float("inf")])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def _fill_least_loaded_shards(df: DataFrame, loads: list[int]) -> DataFrame:
    """Assign each row a ``shard`` so that the least loaded shards reach the same load, to within one row."""
    layout = BucketLayout(df, [], F.col("size"))
    total_size = layout.totals("total").first().total or 0
    target_load = min(
        (total_size + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    bounds = list(accumulate(max(target_load - load, 0.0) for load in loads[:-1]))
    shard = _bisect_right(bounds, F.col("offset") + F.col("size") / 2)
    return store(
        layout.with_offsets("offset", ["node", "size"])
        .withColumn("shard", shard)
        .drop("offset")
    )


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, follow_upwards: bool
) -> DataFrame:
    """Return the nodes that would reduce the edge cut by ``gain`` if moved to shard ``target``.

    A node can only move to a shard with a higher-ranked neighbour, or a lower-ranked one if ``follow_upwards`` is
    false. The direction alternates between passes, and prevents two neighbours from following each other at once.
    """
    rank = F.col("standing") if follow_upwards else -F.col("standing")
    neighbours = nodes.select(
        F.col("node").alias("neighbour"),
        F.col("shard").alias("target"),
        rank.alias("pull"),
    )
    votes = edges.join(neighbours, "neighbour").groupBy("node", "target")
    votes = votes.agg(F.count("*").alias("votes"), F.max("pull").alias("pull")).join(
        nodes, "node"
    )
    is_same_shard = F.col("target") == F.col("shard")
    candidates = votes.groupBy("node", "size", "shard", "draw").agg(
        F.max(
            F.when(
                ~is_same_shard & (F.col("pull") > rank),
                F.struct("votes", "pull", "target"),
            )
        ).alias("best"),
        F.max(F.when(is_same_shard, F.col("votes")).otherwise(0)).alias("home_votes"),
    )
    gain = (F.col("best.votes") - F.col("home_votes")).alias("gain")
    return candidates.select(
        "node", "size", "shard", "draw", "best.target", gain
    ).filter("gain > 0")


def _accept_moves(proposals: DataFrame, headroom_by_shard: list[float]) -> DataFrame:
    """Return the proposed moves that fit the quota for their source and target shards, prioritizing higher gains."""
    queues = BucketLayout(
        proposals.withColumn("draw", 1 / (F.col("gain") + F.col("draw"))),
        ["shard", "target"],
        F.col("size"),
    )
    pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    swap_size = F.when(
        F.count("*").over(pair_window) == 2, F.min("wanted").over(pair_window)
    ).otherwise(0)
    flows = (
        queues.totals("wanted")
        .withColumn("swap", swap_size)
        .withColumn("one_way", F.col("wanted") - F.col("swap"))
    )

    def allocate_headroom(weight_col: str) -> Column:
        """Split the target shard's remaining capacity (negative if overloaded) in proportion to ``weight_col``."""
        return headroom * F.coalesce(
            F.try_divide(
                weight_col, F.sum(weight_col).over(Window.partitionBy("target"))
            ),
            F.lit(0),
        )

    headroom = F.lit(headroom_by_shard)[F.col("target")]
    quota = F.col("swap") + F.when(
        headroom >= 0, allocate_headroom("one_way")
    ).otherwise(allocate_headroom("swap"))
    queued = queues.with_offsets(
        "ahead",
        ["node"],
        per_group=flows.select("shard", "target", quota.alias("quota")),
    )
    return queued.filter(F.col("ahead") + F.col("size") <= F.col("quota")).select(
        "node", "target", "gain"
    )


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    settings: BalancingSettings,
) -> DataFrame:
    gain_threshold = settings.min_progress * edges.count() / 2
    gains = []
    for pass_index in range(settings.max_passes):
        if len(gains) >= 2 and sum(gains[-2:]) <= gain_threshold:
            break
        proposals = store(
            _propose_moves(nodes, edges, follow_upwards=pass_index % 2 == 0)
        )
        if proposals.isEmpty():
            gains.append(0)
            continue
        moves = _accept_moves(
            proposals, [capacity - load for load in _shard_loads(nodes, num_shards)]
        )
        updated_nodes = store(
            nodes.join(moves, "node", "left").withColumn(
                "shard", F.coalesce("target", "shard")
            )
        )
        gains.append(updated_nodes.agg(F.sum("gain")).first()[0] or 0)
        nodes = updated_nodes.select(nodes.columns)
    return nodes


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    num_shards: int,
    settings: BalancingSettings = BalancingSettings(),
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's consecutive zero-based index within its shard.

    ``documents`` needs ``doc_id`` and ``size`` columns. It is scanned several times, so it should be a narrow,
    materialized table. Null or negative sizes count as zero. ``links`` holds undirected edges between IDs ``a`` and
    ``b``. Edges are deduplicated; self-loops and edges to missing or null IDs are ignored. Duplicate rows each get
    a slot, and move together if they are linked. The seed breaks ties. Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    random_key = seeded_uniform(settings.seed, "node")
    rows = documents.select(
        pack_row(), F.col("doc_id").alias("node"), size.alias("size")
    ).withColumn("draw", random_key)
    total_size, mean_size = rows.agg(F.sum("size"), F.avg("size")).first()
    symmetric_edges = F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    edges = store(links.filter("a != b").select(symmetric_edges).distinct())

    nodes = (
        rows.groupBy("node", "draw")
        .agg(F.sum("size").alias("size"))
        .join(edges.groupBy("node").count(), "node")
    )
    nodes = store(
        nodes.select(
            "node", "size", "draw", (F.col("count") + F.col("draw")).alias("standing")
        )
    )
    capacity = (total_size or 0) / num_shards * (1 + settings.slack)
    nodes = _propagate_labels(
        _fill_least_loaded_shards(nodes, [0] * num_shards),
        edges,
        num_shards,
        capacity,
        settings,
    )

    rows = store(rows.join(nodes.select("node", "shard"), "node", "left"))
    assigned = [rows.filter("shard is not null")]
    unlinked = rows.filter("shard is null")
    # Assign large documents first, so that the small ones can correct the remaining imbalance.
    is_large = F.col("size") > F.lit(mean_size or 0)
    for batch in (unlinked.filter(is_large), unlinked.filter(~is_large)):
        assigned.append(
            _fill_least_loaded_shards(
                batch, _shard_loads(union_all(assigned), num_shards)
            )
        )

    shuffled = union_all(assigned).withColumn(
        "draw", seeded_uniform(settings.seed, "node", "shard")
    )
    with_slots = BucketLayout(shuffled, ["shard"], F.lit(1)).with_offsets(
        "slot", ["node", "size"]
    )
    return unpack_row(with_slots, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write documents as Parquet, partitioned by shard and sorted by slot. Requires unique IDs and a new ``path``."""
    assigned = documents.drop("shard", "slot").join(
        assignment.select("doc_id", "shard", "slot"), "doc_id"
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
