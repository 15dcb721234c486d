"""Streaming jobs that run SQL over feeds. Statements may call the functions in :mod:`gaugeline.functions.sql`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.functions.sql import query_views
from gaugeline.operators.changes import as_inserts
from gaugeline.operators.parsing import get_valid_rows, csv_format, get_rejected_lines
from gaugeline.plans.frames import union_all
from gaugeline.sinks.base import MergeSpec
from gaugeline.sources.feeds import FeedSource
from gaugeline.sources.tables import TableSource, read_source
from gaugeline.streaming.batch import Batch
from gaugeline.streaming.ingest import REJECTS, open_readings_stream
from gaugeline.streaming.job import Job


@dataclass(frozen=True)
class Declared:
    """An input that a SQL statement can read.

    Attributes:
        kind: A typed ``feed``, a feed of ``csv`` lines, or a stored ``table``.
        source: The feed or table to read from.
        columns: The schema as a DDL string. CSV feed rows also include the source line's ``seq`` and ``arrived_at``.
    """

    kind: Literal["feed", "csv", "table"]
    source: FeedSource | TableSource
    columns: str

    def open(self, job: Job, name: str) -> DataFrame:
        match self.kind:
            case "feed":
                return job.open(self.source, self.columns, name)
            case "csv":
                return csv_format(self.columns).parse(
                    job.open(self.source, schemas.LINES, name)
                )
            case "table":
                return read_source(job.spark, self.source).to(
                    StructType.fromDDL(self.columns)
                )
        raise ValueError(
            f"An input is a 'feed', a 'csv' feed or a 'table', not a {self.kind!r}"
        )

    def good_rows(self, df: DataFrame) -> DataFrame:
        return get_valid_rows(df) if self.kind == "csv" else df


@dataclass(frozen=True)
class QueryChain:
    """Streaming queries that each feed downstream ones, stopped and awaited as a unit."""

    queries: Sequence[StreamingQuery]

    @property
    def last(self) -> StreamingQuery:
        return self.queries[-1]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def awaitTermination(self) -> None:
        """Block until any query terminates or fails, then stop the rest."""
        try:
            while not any(query.awaitTermination(timeout=1) for query in self.queries):
                pass
        finally:
            self.stop()


def query_readings(
    job: Job,
    readings: FeedSource,
    statement: str,
    columns: Sequence[str] = ("*",),
    keys: Sequence[str] = (),
) -> StreamingQuery:
    """Run SQL over the ``reading_feed`` view of ``columns`` plus ``pt`` (processing time). Output: ``result``.

    New rows are appended. For an aggregation, pass its ``keys`` to upsert changed rows instead.
    """
    view_df = open_readings_stream(job, readings).select(
        *columns, F.current_timestamp().alias("pt")
    )
    return job.deliver(
        query_views({"reading_feed": view_df}, statement),
        "result",
        MergeSpec(keys) if keys else None,
    )


def query_csv_feed(
    job: Job,
    lines: FeedSource,
    statement: str = "SELECT * FROM csv_feed",
    columns: str = schemas.SENSORS,
    keys: Sequence[str] | None = None,
) -> StreamingQuery:
    """Declare a CSV feed as the typed table ``csv_feed`` and run SQL over it. Outputs: ``result``, ``rejects``.

    New rows are appended. For an aggregation, pass its ``keys`` to upsert changed rows instead.
    """
    return query_declared(
        job, {"csv_feed": Declared("csv", lines, columns)}, statement, keys
    ).last


def query_declared(
    job: Job,
    tables: Mapping[str, Declared],
    statement: str,
    keys: Sequence[str] | None = None,
    views: Mapping[str, str] | None = None,
) -> QueryChain:
    """Run custom SQL over declared feeds and tables. Outputs: ``result`` and, with a CSV feed, ``rejects``.

    Args:
        job: The job that runs the queries.
        tables: The inputs available to the SQL, keyed by table name.
        statement: A query supported by Structured Streaming. Its joins and aggregations span all micro-batches.
        keys: For an aggregation, the key columns used to upsert changed rows.
            If omitted, new rows are appended.
        views: Upstream queries, keyed by the view name that later queries read. Each runs as a separate append-only
            stream. Spark cannot aggregate over a stream-stream join in update mode, so define the join here.
    """
    tables, queries = dict(tables), []
    with ExitStack() as cleanup:
        for name, view_sql in (views or {}).items():
            stage_job, staging_feed = job.stage(name)
            input_dfs = {
                alias: table.good_rows(table.open(stage_job, alias))
                for alias, table in tables.items()
            }
            view_df = query_views(input_dfs, view_sql)
            staging_feed.create()
            queries.append(stage_job.deliver(view_df, name))
            cleanup.callback(queries[-1].stop)
            tables[name] = Declared("feed", staging_feed.path, view_df.schema.toDDL())
        queries.append(
            _run_sql_with_rejects(
                job, tables, statement, None if keys is None else MergeSpec(keys)
            )
        )
        cleanup.pop_all()
    return QueryChain(queries)


def _run_sql_with_rejects(
    job: Job,
    tables: Mapping[str, Declared],
    statement: str,
    merge_spec: MergeSpec | None,
) -> StreamingQuery:
    input_dfs = {name: table.open(job, name) for name, table in tables.items()}
    reject_dfs = [
        get_rejected_lines(input_dfs[name], name)
        for name, table in tables.items()
        if table.kind == "csv"
    ]
    result_df = query_views(
        {name: tables[name].good_rows(df) for name, df in input_dfs.items()}, statement
    )
    if not reject_dfs:
        return job.deliver(result_df, "result", merge_spec)

    def process_batch(batch: Batch) -> None:
        changed_df, rejects_df = (
            batch.rows.dropna(subset=name).select(f"{name}.*") for name in outputs
        )
        batch.append(REJECTS, rejects_df)
        if merge_spec:
            batch.upsert("result", changed_df, merge_spec)
        else:
            batch.append("result", changed_df)

    # Union both outputs into one stream so that they share micro-batch boundaries.
    outputs = {"result": result_df, REJECTS: union_all(reject_dfs)}
    combined_df = union_all(
        df.select(F.struct("*").alias(name)) for name, df in outputs.items()
    )
    return job.run_stateful(
        combined_df, process_batch, "update" if merge_spec else "append"
    )


def publish_changelog(
    job: Job,
    readings: FeedSource,
    statement: str = "SELECT id, ts, vc FROM reading_feed",
    schema: str = schemas.SENSORS,
) -> StreamingQuery:
    """Run an append-only query over an unfiltered feed, cast to ``schema``. Outputs: ``rows``, ``changelog``."""
    result_df = query_views(
        {"reading_feed": job.open(readings, schemas.READINGS)}, statement
    )

    def process_batch(batch: Batch) -> None:
        batch.append("rows", batch.rows)
        batch.append("changelog", as_inserts(batch.rows))

    return job.run(result_df.to(StructType.fromDDL(schema)), process_batch)
