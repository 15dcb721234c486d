"""Exactly-once appends and upserts into a database table.

Spark's JDBC writer cannot upsert and commits each task separately. Executors therefore load each batch into
a staging table in parallel, and a single transaction applies it and records its number in a commit log.
Upserts use a standard ``MERGE``, or ``INSERT ... ON DUPLICATE KEY UPDATE`` on MySQL.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeline.plans.frames import cached
from gaugeline.sinks.base import MergeSpec, Rule, Sink
from gaugeline.sources.connection import JdbcConnection
from gaugeline.sources.jdbc import JdbcTable

COMMIT_LOG_TABLE = "gaugeline_batches"
COMMIT_LOG_COLUMNS = (
    "(writer VARCHAR(255) NOT NULL PRIMARY KEY, batch_no BIGINT NOT NULL)"
)


@dataclass(frozen=True)
class JdbcSink(Sink):
    """Sink that writes to an existing table whose column names exactly match the DataFrame's.

    Keys are matched by the database, so give key columns a unique index and an exact-match collation.

    Attributes:
        target: The target table.
        writer: Identifies this job in the commit log. Use a new name whenever the job starts from a new checkpoint.
        rows_per_statement: The JDBC batch size, i.e. the number of rows a task sends per round trip.
    """

    target: JdbcTable
    writer: str
    rows_per_statement: int = 10_000

    def append(self, df: DataFrame, batch_no: int) -> bool:
        return self._apply(df, batch_no, None)

    def upsert(self, df: DataFrame, batch_no: int, merge_spec: MergeSpec) -> bool:
        return self._apply(df, batch_no, merge_spec)

    def _apply(
        self, df: DataFrame, batch_no: int, merge_spec: MergeSpec | None
    ) -> bool:
        writer_id = f"{self.writer}:{self.target.table}"
        with self.target.connect(df.sparkSession) as conn:
            last_committed = _get_last_committed_batch(conn, writer_id)
            if last_committed >= batch_no:
                return False
            with self._staged(
                conn, df, merge_spec
            ) as staging_table, conn.transaction():
                update_log_sql = f"UPDATE {COMMIT_LOG_TABLE} SET batch_no = ? WHERE writer = ? AND batch_no = ?"
                if (
                    conn.execute(update_log_sql, batch_no, writer_id, last_committed)
                    != 1
                ):
                    raise OSError(
                        f"Another job is writing to {self.target.table} as {self.writer!r}"
                    )
                dialect = conn.quote, conn.speaks_mysql
                for statement in build_merge_statements(
                    self.target.table, staging_table, df.columns, merge_spec, *dialect
                ):
                    conn.execute(statement)
        return True

    @contextmanager
    def _staged(
        self, conn: JdbcConnection, df: DataFrame, merge_spec: MergeSpec | None
    ) -> Iterator[str]:
        """Load ``df`` into a staging table with the target's column types, yield its name and drop it on exit."""
        staging_table = f"gaugeline_stage_{uuid.uuid4().hex}"
        tombstone_col = merge_spec and merge_spec.deleted
        column_list = ", ".join(
            conn.quote(column) for column in df.columns if column != tombstone_col
        )
        conn.create_empty_table(
            staging_table, f"SELECT {column_list} FROM {self.target.table} WHERE 1 = 0"
        )
        try:
            if tombstone_col:
                conn.execute(
                    f"ALTER TABLE {staging_table} ADD COLUMN {conn.quote(tombstone_col)} INTEGER"
                )
                df = df.withColumn(tombstone_col, df[tombstone_col].cast("int"))
            write_options = {
                "numPartitions": str(self.target.connections),
                "batchsize": str(self.rows_per_statement),
            }
            with cached(df.select("*")) as batch_df:
                expected_count = batch_df.count()
                batch_df.write.jdbc(
                    self.target.url,
                    staging_table,
                    "append",
                    {**write_options, **self.target.properties},
                )
            # A task lost just after it commits is retried, leaving duplicate rows in the staging table.
            if conn.number(f"SELECT COUNT(*) FROM {staging_table}") != expected_count:
                raise OSError(
                    f"A repeated task left extra rows in the staging table for {self.target.table}"
                )
            if merge_spec:
                key_list = ", ".join(map(conn.quote, merge_spec.keys))
                conn.execute(
                    f"CREATE UNIQUE INDEX {staging_table}_key ON {staging_table} ({key_list})"
                )
            yield staging_table
        finally:
            conn.execute(f"DROP TABLE {staging_table}")


def build_merge_statements(
    target: str,
    source: str,
    columns: Sequence[str],
    merge_spec: MergeSpec | None,
    quote: Callable[[str], str],
    mysql: bool,
) -> list[str]:
    """Build the SQL that applies the ``source`` staging table to ``target``, looking up only the staged keys."""
    target_cols = [
        column for column in columns if not merge_spec or column != merge_spec.deleted
    ]
    column_list = ", ".join(map(quote, target_cols))
    source_values = ", ".join(f"{source}.{quote(column)}" for column in target_cols)
    insert_sql = (
        f"INSERT INTO {target} ({column_list}) SELECT {source_values} FROM {source}"
    )
    if merge_spec is None:
        return [insert_sql]

    join_condition = " AND ".join(
        f"{source}.{quote(key)} = {target}.{quote(key)}" for key in merge_spec.keys
    )
    update_exprs = {
        quote(column): _merge_rule_sql(
            merge_spec.rule(column),
            f"{target}.{quote(column)}",
            f"{source}.{quote(column)}",
        )
        for column in target_cols
        if column not in merge_spec.keys and merge_spec.rule(column) != Rule.KEEP
    }
    tombstone_col = merge_spec.deleted and f"{source}.{quote(merge_spec.deleted)}"
    if mysql:
        # With no columns to update, assign each key to itself so that the update is a no-op.
        update_exprs = update_exprs or {
            quote(key): f"{target}.{quote(key)}" for key in merge_spec.keys
        }
        update_clause = "ON DUPLICATE KEY UPDATE " + ", ".join(
            f"{target}.{name} = {expr}" for name, expr in update_exprs.items()
        )
        if not tombstone_col:
            return [f"{insert_sql} {update_clause}"]
        delete_sql = f"DELETE {target} FROM {target} JOIN {source} ON {join_condition} WHERE {tombstone_col} = 1"
        return [delete_sql, f"{insert_sql} WHERE {tombstone_col} = 0 {update_clause}"]

    clauses = [f"MERGE INTO {target} USING {source} ON {join_condition}"]
    if tombstone_col:
        clauses.append(f"WHEN MATCHED AND {tombstone_col} = 1 THEN DELETE")
    if update_exprs:
        assignments = ", ".join(
            f"{name} = {expr}" for name, expr in update_exprs.items()
        )
        clauses.append(f"WHEN MATCHED THEN UPDATE SET {assignments}")
    insert_condition = f" AND {tombstone_col} = 0" if tombstone_col else ""
    return [
        " ".join(
            [
                *clauses,
                f"WHEN NOT MATCHED{insert_condition} THEN INSERT ({column_list}) VALUES ({source_values})",
            ]
        )
    ]


def _merge_rule_sql(rule: Rule, old: str, new: str) -> str:
    return {
        Rule.REPLACE: new,
        Rule.ADD: f"{old} + {new}",
        Rule.HIGHER: f"CASE WHEN {old} IS NULL OR {new} > {old} THEN {new} ELSE {old} END",
    }[rule]


def _get_last_committed_batch(conn: JdbcConnection, writer_id: str) -> int:
    """Return the writer's last committed batch number, or -1. Create the commit log and its entry if missing."""
    if not conn.has_table(COMMIT_LOG_TABLE):
        conn.execute(f"CREATE TABLE {COMMIT_LOG_TABLE} {COMMIT_LOG_COLUMNS}")
    last_committed = conn.number(
        f"SELECT batch_no FROM {COMMIT_LOG_TABLE} WHERE writer = ?", writer_id
    )
    if last_committed is None:
        conn.execute(f"INSERT INTO {COMMIT_LOG_TABLE} VALUES (?, -1)", writer_id)
        return -1
    return last_committed
