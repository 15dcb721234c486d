"""Evaluate readings against time-varying thresholds.

A rule has ``seq``, ``arrived_at``, a ``threshold`` and, unless it applies to all sensors, the key columns.
It takes effect at its arrival time, and a null threshold restores the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.plans import folds
from gaugeline.plans.frames import alias_columns, union_all
from gaugeline.plans.memory import KeyedState
from gaugeline.plans.sorted_list import embedded_array, collect_if_small, with_rank
from gaugeline.plans.timeline import with_running_aggregates
from gaugeline.session import materialize

DEFAULT_THRESHOLD = 30.0


def with_thresholds(
    readings: DataFrame,
    rules: DataFrame,
    keys: Sequence[str] = ("id",),
    *,
    default: float = DEFAULT_THRESHOLD,
    memory: KeyedState | None = None,
) -> DataFrame:
    """As-of join each reading to the ``threshold`` in effect at its arrival time.

    Readings and rules are unioned and the threshold is forward-filled in arrival order, so each reading
    matches at most one rule. Global rules (no keys) are embedded in the plan instead if there are few
    enough, which avoids shuffling the readings.
    """
    threshold = F.coalesce("threshold", F.lit(float(default))).alias("threshold")
    rules = new_rules = rules.select(*keys, "arrived_at", "seq", threshold)
    if memory:
        memory.store(_latest_rules(new_rules, keys), keys)
        prior_rules = memory.recall(readings, keys)
        rules = new_rules if prior_rules is None else new_rules.unionByName(prior_rules)
    if not keys:
        versions = collect_if_small(
            rules.select(F.unix_micros("arrived_at"), "seq", "threshold")
        )
        if versions is not None:
            return _with_embedded_thresholds(readings, sorted(versions), default)

    order = ["arrived_at", "_is_reading", "seq"]
    forward_fill = {"threshold": folds.latest(F.col("_rule"))}
    filled = with_running_aggregates(
        _union_readings_and_rules(readings, rules),
        keys,
        order,
        forward_fill,
        like=_union_readings_and_rules(readings, new_rules),
    )
    return filled.filter(F.col("_is_reading") == 1).select(*readings.columns, threshold)


def is_alert() -> Column:
    """Return a condition that is true when a reading is at or above its threshold."""
    return F.col("vc") >= F.col("threshold")


def alert_episodes(
    readings: DataFrame, rules: DataFrame, *, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row per run of consecutive alerts for a sensor, with its bounds, row count and peak.

    This is a gaps-and-islands query: the running count of non-alert readings identifies each episode.
    """
    enriched = materialize(
        with_thresholds(
            readings.select("seq", "arrived_at", "id", "vc"), rules, default=default
        )
    )
    step = {"_episode": folds.total((~is_alert()).cast("bigint"))}
    alerts = with_running_aggregates(enriched, ["id"], ["seq"], step).filter(is_alert())
    aggregates = {
        "first_seq": F.min("seq"),
        "last_seq": F.max("seq"),
        "started_at": F.min("arrived_at"),
        "ended_at": F.max("arrived_at"),
        "n": F.count("*"),
        "peak_vc": F.max("vc"),
    }
    return (
        alerts.groupBy("id", "_episode")
        .agg(*alias_columns(aggregates))
        .drop("_episode")
    )


def _union_readings_and_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    tagged_rules = rules.withColumnRenamed("threshold", "_rule").withColumn(
        "_is_reading", F.lit(0)
    )
    return union_all([readings.withColumn("_is_reading", F.lit(1)), tagged_rules])


def _latest_rules(rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = F.max(F.struct("arrived_at", "seq", "threshold")).alias("_latest")
    return (
        rules.groupBy(*keys)
        .agg(latest)
        .filter(F.col("_latest").isNotNull())
        .select(*keys, "_latest.*")
    )


def _with_embedded_thresholds(
    readings: DataFrame, versions: Sequence[tuple[int, int, float]], default: float
) -> DataFrame:
    arrival_times = [(arrived_at,) for arrived_at, _, _ in versions]
    threshold_values = [float(default), *(threshold for _, _, threshold in versions)]
    thresholds = embedded_array(readings.sparkSession, threshold_values, "double")
    ranked = with_rank(
        readings, "_version", [F.unix_micros("arrived_at")], arrival_times
    )
    return ranked.withColumn("threshold", F.get(thresholds, "_version")).drop(
        "_version"
    )
