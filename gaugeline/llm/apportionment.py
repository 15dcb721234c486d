"""Allocate a total across sources: proportionally with caps, or in whole blocks by the Sainte-Lague method.

These functions operate on one row per source, never on individual documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def capped_targets(sources: DataFrame, total: Column) -> DataFrame:
    """Add each source's ``target`` share of ``total`` to rows of ``source``, ``weight`` and ``cap``.

    Shares are proportional to the weights but limited by the caps; any excess is redistributed to the other sources by
    weight. If the caps sum to less than the total, every source gets its cap. Sources with zero weight get nothing.
    """
    weight, cap = F.col("weight"), F.col("cap")
    # Water-filling: sources hit their caps in this order. The correct cutoff maximizes the level for uncapped sources.
    asc_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    desc_window = Window.orderBy(
        F.try_divide(cap, weight).desc_nulls_first(), F.desc("source")
    )
    remaining = total - F.sum(cap).over(asc_window) + cap
    levels_df = sources.withColumn(
        "level", F.try_divide(remaining, F.sum(weight).over(desc_window))
    )
    fill_level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return levels_df.withColumn(
        "target", F.least(cap.cast("double"), weight * fill_level)
    ).drop("level")


def sainte_lague(shares: DataFrame, group_col: str) -> DataFrame:
    """Add the ``seats`` allocated to each ``source``, awarding one seat to each of the ``house`` highest quotients.

    A source's quotients are its ``share`` divided by 1, 3, 5 and so on. Each ``group_col`` group is apportioned
    separately, and its shares sum to one. Ties are broken by ascending source name, nulls last.

    With n sources, the final divisor is within n / 2 seats of the house size. This determines all but about
    n seats up front, so only the quotients for those are generated and ranked, regardless of the house size.
    """
    group_window = Window.partitionBy(group_col)
    margin = F.count("*").over(group_window) / 2 + 1

    def estimate_seats(house_size: Column) -> Column:
        return F.floor(F.col("share") * F.greatest(house_size, F.lit(0)) + 0.5)

    size = F.col("house")
    bounds_df = shares.withColumns(
        {"sure": estimate_seats(size - margin), "most": estimate_seats(size + margin)}
    )
    candidates_df = bounds_df.withColumn(
        "open", size - F.sum("sure").over(group_window)
    )
    candidates_df = candidates_df.withColumn(
        "held", F.explode(F.sequence("sure", "most"))
    )
    quotient = F.col("share") / (2 * F.col("held") + 1)
    rank = F.row_number().over(
        group_window.orderBy(quotient.desc(), F.asc_nulls_last("source"))
    )
    ranked_df = candidates_df.withColumn("wins", rank <= F.col("open"))
    return ranked_df.groupBy(*shares.columns).agg(
        (F.min("sure") + F.count_if("wins")).alias("seats")
    )


def shard_quotas(targets: DataFrame, block_size: int, num_shards: int) -> DataFrame:
    """Compute the block quota of each ``source`` with a positive ``target`` in ``num_shards`` near-equal shards.

    Apportionment is cumulative over each shard and all earlier ones. Increasing the house size never removes a seat,
    so consecutive differences are valid quotas, and rounding errors do not accumulate across shards.

    Returns:
        ``source``, ``shard``, the block ``quota`` for that shard, and the running total ``blocks_so_far``.
    """
    total = F.sum("target").over(Window.partitionBy())
    shares = targets.filter(F.col("target") > 0).select(
        "source",
        (F.col("target") / total).alias("share"),
        F.ceil(F.round(total) / block_size).alias("blocks"),
    )
    shares = shares.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    shares = shares.withColumn(
        "house", F.expr(f"blocks * (shard + 1) div {num_shards}")
    ).repartition("shard")
    previous_seats = F.lag("seats", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return sainte_lague(shares, "shard").select(
        "source",
        "shard",
        (F.col("seats") - previous_seats).alias("quota"),
        F.col("seats").alias("blocks_so_far"),
    )
