"""Run a job from the command line: ``python -m gaugeline <job> --help``.

A job's options are derived from its function signature. Durations are given in seconds, event-time windows as
SIZE[,DISORDER[,LATENESS]], and locations as:

  feed     a Parquet directory, or kafka://host:port/topic
  table    a Parquet directory, table:NAME for a catalog table, or jdbc:...#TABLE[#SPLIT_COLUMN]
  sink     kafka://host:port/topic, jdbc:...#TABLE, or console to print each batch

Declared tables, views and aggregates are given as JSON files:

  tables     {"NAME": {"kind": "feed, csv or table", "source": "LOCATION", "columns": "id string, ..."}}
  views      {"NAME": "SELECT ..."}
  aggregate  {"name": ..., "state_type": ..., "start": ..., "add": ..., "retract": ..., "merge": ..., "result": ...}
"""

from __future__ import annotations

import argparse
import hashlib
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, Literal, Union, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from gaugeline import batch_jobs
from gaugeline.functions.aggregates import Aggregate
from gaugeline.operators.lateness import EventWindows
from gaugeline.queries.catalog import run_query
from gaugeline.session import build_session
from gaugeline.sinks.base import Rule, Sink
from gaugeline.sinks.connector import ConnectorSink, kafka_sink
from gaugeline.sinks.jdbc import JdbcSink
from gaugeline.sources.capture import capture_changes
from gaugeline.sources.feeds import Feed, FolderFeed, FeedSource, KafkaFeed
from gaugeline.sources.jdbc import JdbcTable
from gaugeline.sources.tables import CatalogTable, StoredTable, TableSource
from gaugeline.streaming import (
    aggregates,
    alerts,
    event_time,
    ingest,
    joins,
    keyed_logic,
    landing,
    monitors,
    reports,
    retraction,
    sql,
    traces,
    upserts,
)
from gaugeline.streaming.job import Job

STREAMING_JOBS = (
    landing.land_text_files,
    landing.land_in_arrival_order,
    ingest.ingest_readings,
    ingest.ingest_json_readings,
    ingest.publish_readings,
    ingest.load_warehouse,
    ingest.log_changes,
    ingest.clean_json,
    ingest.split_by_level,
    upserts.keep_peaks,
    upserts.publish_low_and_keep_peaks,
    upserts.merge_levels,
    upserts.apply_edits,
    upserts.mirror_rules,
    retraction.aggregate_rules,
    aggregates.keep_window_maxima,
    aggregates.keep_window_means,
    aggregates.keep_histograms,
    aggregates.keep_word_counts,
    aggregates.estimate_sensor_counts,
    aggregates.keep_first_readings,
    aggregates.drop_resent_readings,
    reports.report_window_peaks,
    reports.report_sensor_counts,
    reports.report_frequent_levels,
    reports.report_sessions,
    event_time.keep_on_time_maxima,
    event_time.divert_too_late,
    event_time.sum_with_allowed_lateness,
    event_time.repair_sums,
    event_time.repair_maxima,
    event_time.sum_with_idle_close,
    traces.trace_readings,
    traces.trace_count_windows,
    traces.trace_watermarks,
    traces.trace_word_counts,
    traces.trace_line_counts,
    traces.split_first_from_repeats,
    alerts.alert_on_changes,
    alerts.alert_on_consecutive_highs,
    alerts.send_followups,
    alerts.alert_on_silence,
    monitors.monitor_global_rule,
    monitors.monitor_sensor_rules,
    monitors.monitor_captured_rules,
    joins.join_tags_by_window,
    joins.join_tags_by_interval,
    joins.enrich_scores,
    joins.enrich_readings,
    joins.enrich_readings_live,
    sql.query_readings,
    sql.query_csv_feed,
    sql.query_declared,
    sql.publish_changelog,
    keyed_logic.digest_sensors,
)

BATCH_JOBS = (
    batch_jobs.validate_readings,
    batch_jobs.validate_json_readings,
    batch_jobs.validate_side_feeds,
    batch_jobs.export_table,
    capture_changes,
    batch_jobs.diff_snapshots,
    batch_jobs.count_words,
    batch_jobs.shard_by_sensor,
    batch_jobs.rebalance,
    batch_jobs.separate_repeats,
    batch_jobs.backfill_rollups,
    batch_jobs.build_rule_history,
    batch_jobs.backfill_change_alerts,
    batch_jobs.backfill_high_alerts,
    batch_jobs.fit_thresholds,
    batch_jobs.train_forecast,
    batch_jobs.forecast_sensors,
    run_query,
)

_TOPIC_PREFIX = "kafka://"


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = build_session(f"gaugeline {options.job.__name__}")
    job_kwargs = {
        name: _resolve_argument(getattr(options, name), annotation, options)
        for name, (annotation, _) in _parameters(options.job).items()
    }
    if options.job in BATCH_JOBS:
        options.job(spark, **job_kwargs)
    else:
        options.job(
            _build_streaming_job(spark, options), **job_kwargs
        ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="gaugeline", description=__doc__, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*STREAMING_JOBS, *BATCH_JOBS):
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=description, formatter_class=formatter
        )
        subparser.set_defaults(job=job)
        parameters = _parameters(job)
        for parameter, (annotation, default) in parameters.items():
            _add_parameter(subparser, parameter, annotation, default)
        subparser.add_argument(
            "--connections",
            type=Path,
            help='JSON file: {"jdbc": {properties}, "kafka": {options}}',
        )
        if job in STREAMING_JOBS:
            _add_job_options(subparser)
        if any(
            {Feed, sql.Declared} & set(get_args(annotation))
            for annotation, _ in parameters.values()
        ):
            _add_feed_options(subparser)
    return parser


def parse_table(location: str, properties: Mapping[str, str]) -> TableSource:
    if location.startswith("jdbc:"):
        url, _, table_spec = location.partition("#")
        table, _, partition_column = table_spec.partition("#")
        if not table:
            raise ValueError("Name the table after the JDBC URL, as in jdbc:...#TABLE")
        return JdbcTable(url, table, properties, partition_column or None)
    return (
        CatalogTable(location.removeprefix("table:"))
        if location.startswith("table:")
        else location
    )


def parse_topic(location: str) -> tuple[str, str]:
    servers, _, topic = location.removeprefix(_TOPIC_PREFIX).partition("/")
    if not topic:
        raise ValueError(
            f"Name the topic after the servers, as in {_TOPIC_PREFIX}host:port/topic"
        )
    return servers, topic


def _parameters(job: Callable) -> dict[str, tuple[Any, Any]]:
    """Return the annotation and default of each parameter except the first (the ``SparkSession`` or ``Job``)."""
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: (hints[parameter.name], parameter.default)
        for parameter in parameters
    }


def _add_parameter(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if get_origin(annotation) in (Union, UnionType):
        annotation = next(
            type_arg for type_arg in get_args(annotation) if type_arg is not NoneType
        )
    kwargs: dict[str, Any] = {"required": True}
    if default is not inspect.Parameter.empty:
        kwargs = {"default": default, "help": "default: %(default)s"}
    if get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
        (annotation,) = get_args(annotation)

    if annotation is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif annotation is Rule:
        kwargs |= {"type": Rule, "choices": list(Rule)}
    elif get_origin(annotation) is Mapping or annotation is Aggregate:
        kwargs |= {"type": _json_file, "metavar": "FILE"}
    elif get_origin(annotation) is Literal:
        kwargs["choices"] = get_args(annotation)
    else:
        kwargs["type"] = {timedelta: _seconds, EventWindows: _event_windows}.get(
            annotation, annotation
        )
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("running the job")
    group.add_argument("--output", required=True, help="folder for the results")
    group.add_argument("--state", required=True, help="folder for the restart state")
    group.add_argument(
        "--interval", type=_seconds, help="keep running, with a batch this often"
    )
    group.add_argument(
        "--input-ends",
        action="store_true",
        help="deliver open windows when the input is used up",
    )
    group.add_argument(
        "--max-delay",
        type=_seconds,
        help="let the wall clock, less this, move a quiet feed",
    )
    group.add_argument(
        "--clock-slack",
        type=_seconds,
        help="how far arrivals may run back; results wait that long",
    )
    group.add_argument(
        "--retries", type=int, default=3, help="further attempts at a failed write"
    )
    group.add_argument(
        "--sink",
        action="append",
        default=[],
        metavar="OUTPUT=PLACE",
        help="redirect an output",
    )


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("reading feeds")
    group.add_argument(
        "--start",
        choices=("earliest", "latest"),
        default="earliest",
        help="for the first start",
    )
    group.add_argument("--max-files-per-batch", type=int, help="for folders")
    group.add_argument("--max-records-per-batch", type=int, help="for topics")


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _json_file(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _event_windows(text: str) -> EventWindows:
    return EventWindows(*map(_seconds, text.split(",")))


def _connection_settings(options: argparse.Namespace, kind: str) -> dict[str, str]:
    return (
        json.loads(options.connections.read_text()).get(kind, {})
        if options.connections
        else {}
    )


def _resolve_argument(value: Any, annotation: Any, options: argparse.Namespace) -> Any:
    """Build a feed, table or aggregate from its CLI specification; return other values unchanged."""
    if annotation is Aggregate:
        return Aggregate(**value)
    if sql.Declared in get_args(annotation):
        return {
            name: _declare_source(options, **fields) for name, fields in value.items()
        }
    if value is not None and StoredTable in get_args(annotation):
        return parse_table(value, _connection_settings(options, "jdbc"))
    if Feed not in get_args(annotation):
        return value
    if value.startswith(_TOPIC_PREFIX):
        kafka_options = _connection_settings(options, "kafka")
        return KafkaFeed(
            *parse_topic(value),
            options.start,
            options.max_records_per_batch,
            kafka_options,
        )
    return FolderFeed(value, options.start, options.max_files_per_batch)


def _declare_source(
    options: argparse.Namespace, kind: str, source: str, columns: str
) -> sql.Declared:
    return sql.Declared(
        kind,
        _resolve_argument(
            source, TableSource if kind == "table" else FeedSource, options
        ),
        columns,
    )


def _build_sink(location: str, options: argparse.Namespace) -> Sink:
    if location == "console":
        return ConnectorSink("console", {"truncate": "false"})
    if location.startswith(_TOPIC_PREFIX):
        return kafka_sink(
            *parse_topic(location), _connection_settings(options, "kafka")
        )
    table = parse_table(location, _connection_settings(options, "jdbc"))
    if not isinstance(table, JdbcTable):
        raise ValueError(
            f"A sink is a topic, a JDBC table or the console, not {location!r}"
        )
    return JdbcSink(table, writer=hashlib.sha256(options.state.encode()).hexdigest())


def _build_streaming_job(spark: SparkSession, options: argparse.Namespace) -> Job:
    sink_overrides = (override.split("=", 1) for override in options.sink)
    return Job(
        spark,
        options.output,
        options.state,
        interval=options.interval,
        input_ends=options.input_ends,
        max_delay=options.max_delay,
        clock_slack=options.clock_slack,
        sinks={
            output: _build_sink(location, options)
            for output, location in sink_overrides
        },
        retries=options.retries,
    )
