"""Streaming jobs that upsert into a keyed table.

Each micro-batch is reduced to one row per key and merged into the table. The table is the only state, so
state never expires and survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.operators.changes import as_rules, net_changes
from gaugeline.operators.json_parsing import parse_changes
from gaugeline.operators.rules import DEFAULT_THRESHOLD
from gaugeline.sinks.base import MergeSpec, Rule
from gaugeline.sinks.messages import to_messages
from gaugeline.sources.feeds import FeedSource
from gaugeline.sources.tables import TableSource, read_source
from gaugeline.streaming.batch import Batch
from gaugeline.streaming.ingest import (
    parse_and_quarantine,
    parse_and_quarantine_readings,
    open_readings_stream,
)
from gaugeline.streaming.job import Job

RULE_MERGE_SPEC = MergeSpec(["id"], deleted="deleted")


def keep_peaks(job: Job, lines: FeedSource) -> StreamingQuery:
    """Maintain a table of each sensor's first device time and maximum level. Outputs: ``peaks``, ``rejects``."""

    def process_batch(batch: Batch) -> None:
        _upsert_levels(
            batch, "peaks", parse_and_quarantine_readings(batch), Rule.HIGHER
        )

    return job.run(job.open(lines, schemas.LINES), process_batch)


def publish_low_and_keep_peaks(
    job: Job, lines: FeedSource, level: float = DEFAULT_THRESHOLD
) -> StreamingQuery:
    """Publish readings below ``level`` and upsert peaks of the rest. Outputs: ``messages``, ``peaks``, ``rejects``."""

    def process_batch(batch: Batch) -> None:
        readings = parse_and_quarantine_readings(batch)
        batch.append("messages", to_messages(readings.filter(F.col("vc") < level)))
        _upsert_levels(
            batch, "peaks", readings.filter(F.col("vc") >= level), Rule.HIGHER
        )

    return job.run(job.open(lines, schemas.LINES), process_batch)


def merge_levels(
    job: Job,
    readings: FeedSource,
    rule: Rule,
    starting_table: TableSource | None = None,
) -> StreamingQuery:
    """Merge a feed's levels into a sensor table according to ``rule``. Output: ``sensors``.

    Each sensor retains its first ``ts``. The table is seeded from ``starting_table`` if given, otherwise used as is.
    """
    stream = open_readings_stream(job, readings)
    if starting_table is not None:
        job.seed(
            "sensors",
            read_source(job.spark, starting_table).select("id", "ts", "vc"),
            _level_merge_spec(rule),
        )
    return job.run(
        stream, lambda batch: _upsert_levels(batch, "sensors", batch.rows, rule)
    )


def mirror_rules(job: Job, changes: FeedSource) -> StreamingQuery:
    """Replicate the threshold table by applying its CDC events. Outputs: ``rules``, ``rejects``."""

    def process_batch(batch: Batch) -> None:
        rules_df = as_rules(parse_and_quarantine(batch, parse_changes, "change"))
        batch.upsert("rules", net_changes(rules_df), RULE_MERGE_SPEC)

    return job.run(job.open(changes, schemas.LINES), process_batch)


def apply_edits(
    job: Job, edits: FeedSource, starting_table: TableSource | None = None
) -> StreamingQuery:
    """Apply a typed feed of full-row upserts and deletes to a sensor table. Output: ``sensors``.

    The table is seeded from ``starting_table`` if given, otherwise used as is. Edits with a null id are skipped.
    """
    merge_spec = MergeSpec(["id"], deleted="deleted")

    def process_batch(batch: Batch) -> None:
        payload = F.struct(
            "ts", "vc", F.col("deleted").eqNullSafe(True).alias("deleted")
        )
        latest_df = batch.rows.groupBy("id").agg(F.max_by(payload, "seq").alias("last"))
        batch.upsert("sensors", latest_df.select("id", "last.*"), merge_spec)

    stream = job.open(edits, schemas.SENSOR_EDITS).dropna(subset="id")
    if starting_table is not None:
        seed_df = read_source(job.spark, starting_table)
        job.seed(
            "sensors",
            seed_df.select("id", "ts", "vc", F.lit(False).alias("deleted")),
            merge_spec,
        )
    return job.run(stream, process_batch)


def _level_merge_spec(rule: Rule) -> MergeSpec:
    return MergeSpec(["id"], {"ts": Rule.KEEP, "vc": rule})


def _upsert_levels(
    batch: Batch, output_name: str, readings: DataFrame, rule: Rule
) -> None:
    level_agg = {
        Rule.KEEP: F.min_by("vc", "seq"),
        Rule.REPLACE: F.max_by("vc", "seq"),
        Rule.ADD: F.sum("vc"),
        Rule.HIGHER: F.max("vc"),
    }[rule]
    per_sensor_df = readings.groupBy("id").agg(
        F.min_by("ts", "seq").alias("ts"), level_agg.alias("vc")
    )
    batch.upsert(output_name, per_sensor_df, _level_merge_spec(rule))
