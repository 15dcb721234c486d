"""Incrementally maintain a user-defined aggregate over a table from its change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.functions.aggregates import Aggregate
from gaugeline.functions.numbers import is_finite
from gaugeline.functions.sql import query_views
from gaugeline.operators.changes import as_rules, net_changes
from gaugeline.operators.json_parsing import parse_changes
from gaugeline.plans.frames import alias_columns, union_all
from gaugeline.sinks.base import MergeSpec
from gaugeline.sources.feeds import FeedSource
from gaugeline.streaming.batch import Batch
from gaugeline.streaming.ingest import parse_and_quarantine
from gaugeline.streaming.job import Job


def aggregate_rules(
    job: Job,
    changes: FeedSource,
    aggregate: Aggregate,
    group: str,
    statement: str,
    key: str = "name",
    parts: int = 256,
) -> StreamingQuery:
    """Maintain a user-defined aggregate of the stored thresholds per group of ids. Outputs: ``result``, ``rejects``.

    Updating or deleting an id retracts its previous threshold. Groups with no remaining ids are deleted.

    Args:
        job: The streaming job.
        changes: The CDC feed, starting from an empty table.
        aggregate: The aggregate definition. Non-finite thresholds are treated as null.
        group: SQL expression that derives the group name from ``id``.
        statement: SQL query that returns one row per row of the ``rule_groups`` view. The view has each group's ``name``,
            its non-null threshold count ``n``, and ``thresholds``, the argument to the registered aggregate function.
        key: The column in the query result that holds the group name.
        parts: Number of hash buckets per group, so that a large group is updated in parallel. An id always maps to the
            same bucket, so a value is retracted from the partial state it was added to. Fixed on the first run.
    """
    parts = job.settled("parts", lambda: parts)

    def process_batch(batch: Batch) -> None:
        changes_df = _build_signed_changes(batch).withColumns(
            {"name": F.expr(group), "part": F.pmod(F.xxhash64("id"), F.lit(parts))}
        )
        states_df = _compute_updated_states(batch, changes_df, aggregate)
        group_aggs = {
            "ids": F.sum("ids"),
            "n": F.sum("n"),
            "thresholds": F.collect_list("folded"),
        }
        groups_df = states_df.groupBy("name").agg(*alias_columns(group_aggs))
        aggregate.register(groups_df.sparkSession)
        upserts_df = query_views(
            {"rule_groups": groups_df.filter("ids > 0").drop("ids")}, statement
        )
        deletes_df = groups_df.filter("ids = 0").select(
            F.col("name").alias(key), F.lit(True).alias("_emptied")
        )
        result_df = union_all(
            [upserts_df.withColumn("_emptied", F.lit(False)), deletes_df]
        )
        batch.upsert("result", result_df, MergeSpec([key], deleted="_emptied"))

    return job.run(job.open(changes, schemas.LINES), process_batch)


def _build_signed_changes(batch: Batch) -> DataFrame:
    """Return each changed id's previous threshold with ``sign`` -1 and its new threshold with ``sign`` 1."""
    latest_df = net_changes(
        as_rules(parse_and_quarantine(batch, parse_changes, "change"))
    )
    latest_df = batch.reuse(
        latest_df.withColumn(
            "threshold", F.when(is_finite(F.col("threshold")), F.col("threshold"))
        )
    )
    previous_df = batch.memory("rules").recall(latest_df, ["id"])
    batch.remember("rules", latest_df, ["id"])
    signed_dfs = (
        df.withColumn("sign", F.lit(sign))
        for df, sign in ((latest_df, 1), (previous_df, -1))
        if df is not None
    )
    return union_all(signed_dfs).filter("NOT deleted").select("id", "threshold", "sign")


def _compute_updated_states(
    batch: Batch, changes_df: DataFrame, aggregate: Aggregate
) -> DataFrame:
    """Update and return all partial states of the groups in ``changes_df``, with their id and non-null threshold counts."""
    sign = F.col("sign")
    threshold = F.col("threshold")
    count_deltas = {"ids": sign, "n": sign * threshold.isNotNull().cast("int")}
    deltas_df = changes_df.withColumns(
        {**count_deltas, "folded": F.lit(None).cast(aggregate.state_type)}
    )
    stored_df = batch.memory("states").recall(changes_df, ["name"])
    state_aggs = {
        "ids": F.sum("ids"),
        "n": F.sum("n"),
        "folded": F.first("folded", ignorenulls=True),
        "retracted": F.collect_list(F.when(sign < 0, threshold)),
        "added": F.collect_list(F.when(sign > 0, threshold)),
    }
    states_df = (
        (deltas_df if stored_df is None else union_all([deltas_df, stored_df]))
        .groupBy("name", "part")
        .agg(*alias_columns(state_aggs))
    )
    updated_state = aggregate.updated("folded", "retracted", "added").alias("folded")
    states_df = batch.reuse(states_df.select("name", "part", "ids", "n", updated_state))
    batch.remember("states", states_df, ["name", "part"])
    return states_df
