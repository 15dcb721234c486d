"""Jobs that check a feed of raw readings against thresholds from a rule feed.

A reading is buffered until the rule feed has advanced past its arrival time. Rule updates are infrequent, so a
long-running job should set ``max_delay``, after which an idle rule feed is assumed to have no updates.

All rule versions are retained, so a late reading is still evaluated against the version in effect at its arrival
time. A late rule applies to readings that have not been evaluated yet, and is also written to the ``late`` output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.operators import parsing
from gaugeline.operators.changes import as_rules
from gaugeline.operators.json_parsing import parse_changes
from gaugeline.operators.parsing import Parser
from gaugeline.operators.rules import DEFAULT_THRESHOLD, is_alert, with_thresholds
from gaugeline.sinks.messages import to_messages
from gaugeline.sources.feeds import FeedSource
from gaugeline.streaming.batch import LATE, Batch
from gaugeline.streaming.job import Job
from gaugeline.streaming.two_feeds import filter_by_feed, run_aligned_feeds


def monitor_global_rule(
    job: Job, lines: FeedSource, rules: FeedSource, default: float = DEFAULT_THRESHOLD
) -> StreamingQuery:
    """Check readings against a dynamic threshold shared by all sensors. Outputs: ``alert``, ``ok``, ``rejects``."""
    return _start_monitor(
        job,
        lines,
        rules,
        parsing.GLOBAL_RULE.parse,
        keys=(),
        default=default,
        publish=False,
    )


def monitor_sensor_rules(
    job: Job, lines: FeedSource, rules: FeedSource, default: float = DEFAULT_THRESHOLD
) -> StreamingQuery:
    """Check readings against per-sensor thresholds. Outputs: ``alert``, ``ok``, ``messages``, ``rejects``."""
    return _start_monitor(
        job,
        lines,
        rules,
        parsing.SENSOR_RULE.parse,
        keys=("id",),
        default=default,
        publish=True,
    )


def monitor_captured_rules(
    job: Job, lines: FeedSource, changes: FeedSource, default: float = DEFAULT_THRESHOLD
) -> StreamingQuery:
    """Like :func:`monitor_sensor_rules`, but read thresholds from a database table's CDC feed, including deletes."""
    return _start_monitor(
        job,
        lines,
        changes,
        parse_changes,
        keys=("id",),
        default=default,
        publish=True,
        to_rules=as_rules,
    )


def _start_monitor(
    job: Job,
    lines: FeedSource,
    rule_lines: FeedSource,
    parse_rules: Parser,
    *,
    keys: Sequence[str],
    default: float,
    publish: bool,
    to_rules: Callable[[DataFrame], DataFrame] = lambda rules: rules,
) -> StreamingQuery:
    def process_batch(batch: Batch, df: DataFrame) -> None:
        readings_df = filter_by_feed(df, "reading").select(
            "seq", "arrived_at", "id", "ts", "vc"
        )
        rules_df = to_rules(filter_by_feed(df, "rule")).select(
            "seq", "arrived_at", *keys, "threshold"
        )
        is_late = batch.had_passed(F.col("arrived_at"))
        batch.append(LATE, rules_df.filter(is_late))
        if not batch.clock.ended:
            batch.remember("versions", rules_df, [*keys, "seq"])
        if batch.clock.has_late_rows:
            late_keys_df = (
                readings_df.filter(is_late)
                .select(*keys)
                .union(rules_df.filter(is_late).select(*keys))
            )
            rules_df = rules_df.unionByName(
                batch.recall("versions", late_keys_df.distinct() if keys else None)
            )
        enriched_df = batch.reuse(
            with_thresholds(
                readings_df,
                rules_df,
                keys,
                default=default,
                memory=batch.memory("rules"),
            )
        )
        ok_df = enriched_df.filter(~is_alert())
        batch.append("alert", enriched_df.filter(is_alert()))
        batch.append("ok", ok_df)
        if publish:
            batch.append("messages", to_messages(ok_df))

    return run_aligned_feeds(
        job,
        {"reading": (lines, parsing.READING.parse), "rule": (rule_lines, parse_rules)},
        process_batch,
    )
