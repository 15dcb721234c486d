"""Parquet-backed tables with one subdirectory per batch.

Subdirectories are committed atomically and are immutable. A failed write therefore leaves the table
unchanged, and a replayed batch is detected by its directory and skipped.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from gaugeline.folders import AtomicDirectory
from gaugeline.plans.frames import join_null_safe, union_all
from gaugeline.sinks.base import MergeSpec, Rule, Sink

_METADATA_FILE = "_table.json"
_BATCH_NO = "_batch_no"
# Retain superseded directories for this many further writes so that in-flight reads can finish.
_RETENTION_WRITES = 16


class _Part(NamedTuple):
    """A subdirectory containing the net changes from a range of batches."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}"


class ParquetTable(Sink):
    """A directory-backed table that uses one of three write modes: append, upsert or replace.

    An append-mode table is plain partitioned Parquet. Read tables in the other two modes with :meth:`read`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = AtomicDirectory(spark, path)
        self._superseded: deque[list[_Part]] = deque()

    def exists(self) -> bool:
        return self._folder.exists(_METADATA_FILE)

    def has_appended(self, batch_no: int) -> bool:
        return self._folder.exists(f"batch={batch_no}")

    def last_batch(self) -> int | None:
        """Return the batch number of the last upsert or replace, if any."""
        return max((part.last for part in self._parts()), default=None)

    def superseded(self) -> list[str]:
        """List the directories needed by neither the current snapshot nor a replay of the last batch.

        A job only cleans up directories written during its current run. The rest must be removed manually.
        """
        required_parts = {*self._parts(), *self._parts(self.last_batch())}
        return [
            self._folder.path_of(part.name)
            for part in self._stored_parts()
            if part not in required_parts
        ]

    def append(self, df: DataFrame, batch_no: int) -> bool:
        if self.has_appended(batch_no):
            return False
        self._define(df.schema, "append")
        self._publish(df, f"batch={batch_no}")
        return True

    def upsert(self, df: DataFrame, batch_no: int, merge_spec: MergeSpec) -> bool:
        """Write a batch's changes as a new part, compacting recent parts into it once enough have accumulated."""
        parts = self._parts()
        next_batch_no = parts[-1].last + 1 if parts else 0
        if batch_no < next_batch_no:
            return False
        self._define(df.schema, "upsert", merge_spec)
        parts_to_compact = self._piled_up(parts)
        if parts_to_compact:
            version_dfs = [
                df.withColumn(_BATCH_NO, F.lit(batch_no)),
                self._versions(parts_to_compact, df.schema),
            ]
            df = _merge_versions(union_all(version_dfs), merge_spec)
        self._publish(
            df,
            _Part(
                parts_to_compact[0].first if parts_to_compact else next_batch_no,
                batch_no,
            ).name,
        )
        self._retire(parts_to_compact)
        return True

    def replace(
        self,
        df: DataFrame,
        batch_no: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Overwrite the table with ``df`` as of ``batch_no``, which defaults to the next version."""
        parts = self._parts()
        next_batch_no = parts[-1].last + 1 if parts else 0
        if batch_no is not None and batch_no < next_batch_no:
            return False
        self._define(df.schema, "replace")
        self._publish(df, _Part(0, batch_no or next_batch_no).name, partition_by)
        self._retire(parts)
        return True

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        write_mode, schema, _ = self._definition()
        if write_mode == "append":
            return self._scan("", schema)
        df = self.read_before(None)
        if df is None:
            raise FileNotFoundError(f"No write to {self._folder.path} has finished")
        return df

    def read_appended(self, batch_nos: Sequence[int]) -> DataFrame:
        """Read only the given appended batches."""
        _, schema, _ = self._definition()
        return self._spark.read.schema(schema).parquet(
            *(self._folder.path_of(f"batch={batch_no}") for batch_no in batch_nos)
        )

    def discard_appended(self, keep: Sequence[int]) -> None:
        """Delete the batches appended by this instance, except those in ``keep``."""
        for name in set(self._folder.names()) - {
            f"batch={batch_no}" for batch_no in keep
        }:
            self._folder.discard(name)

    def read_before(
        self, batch_no: int | None, keys_df: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the snapshot of an upsert- or replace-mode table before ``batch_no``, or None if there is none.

        If given, ``keys_df`` restricts the result to its keys, filtering before any stored row is shuffled.
        """
        parts = self._parts(batch_no)
        if not parts:
            return None
        _, schema, merge_spec = self._definition()
        df = self._versions(parts, schema)
        if keys_df is not None:
            df = join_null_safe(df, keys_df, keys_df.columns, "left_semi")
        df = _merge_versions(df, merge_spec) if len(parts) > 1 else df.drop(_BATCH_NO)
        return (
            df.filter(~F.col(merge_spec.deleted)).drop(merge_spec.deleted)
            if merge_spec and merge_spec.deleted
            else df
        )

    def _stored_parts(self) -> list[_Part]:
        matches = (
            re.fullmatch(r"batches-(\d+)-(\d+)", name) for name in self._folder.names()
        )
        return [_Part(int(match[1]), int(match[2])) for match in matches if match]

    def _parts(self, before_batch_no: int | None = None) -> list[_Part]:
        """Return the minimal set of parts covering all batches before ``before_batch_no``, oldest first."""
        parts: list[_Part] = []
        for part in sorted(self._stored_parts(), key=lambda part: -part.last):
            if before_batch_no is None or part.last < before_batch_no:
                parts.insert(0, part)
                before_batch_no = part.first
        return parts

    def _piled_up(self, parts: list[_Part]) -> list[_Part]:
        """Select the parts to compact, starting at the oldest that is no larger than all newer parts combined.

        Compacting these keeps part sizes halving from oldest to newest. Part count and write amplification
        therefore grow logarithmically, and small batches do not trigger a rewrite of a large backfill.
        """
        sizes = [self._folder.size(part.name) for part in parts]
        return next(
            (
                parts[index:]
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            [],
        )

    def _scan(self, subdir: str, schema: StructType) -> DataFrame:
        return (
            self._spark.read.schema(schema)
            .parquet(self._folder.path_of(subdir))
            .select(*schema.names)
        )

    def _versions(self, parts: Sequence[_Part], schema: StructType) -> DataFrame:
        return union_all(
            self._scan(part.name, schema).withColumn(_BATCH_NO, F.lit(part.last))
            for part in parts
        )

    def _publish(
        self, df: DataFrame, subdir: str, partition_by: Sequence[str] = ()
    ) -> None:
        staging_dir = self._folder.draft()
        try:
            df.write.parquet(
                self._folder.path_of(staging_dir), partitionBy=list(partition_by)
            )
            self._folder.publish(staging_dir, subdir)
        finally:
            self._folder.discard(staging_dir)

    def _retire(self, parts: list[_Part]) -> None:
        self._superseded.append(parts)
        if len(self._superseded) > _RETENTION_WRITES:
            for part in self._superseded.popleft():
                self._folder.discard(part.name)

    def _define(
        self, schema: StructType, write_mode: str, merge_spec: MergeSpec | None = None
    ) -> None:
        """Save the table metadata on the first write and validate later writes against it."""
        if not self.exists():
            metadata = {
                "kind": write_mode,
                "schema": schema.jsonValue(),
                "merge": merge_spec and asdict(merge_spec),
            }
            self._folder.write_json(_METADATA_FILE, metadata)
            return
        existing = _describe_table(*self._definition())
        incoming = _describe_table(write_mode, schema, merge_spec)
        if existing != incoming:
            raise ValueError(
                f"{self._folder.path} was written as {existing} and cannot take {incoming}"
            )

    def _definition(self) -> tuple[str, StructType, MergeSpec | None]:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self._folder.path}")
        metadata = self._folder.read_json(_METADATA_FILE)
        return (
            metadata["kind"],
            StructType.fromJson(metadata["schema"]),
            metadata["merge"] and MergeSpec(**metadata["merge"]),
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of any Parquet table written by this library."""
    return ParquetTable(spark, path).read()


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a batch job's result as the table's new version and read it back."""
    table = ParquetTable(df.sparkSession, path)
    table.replace(df, partition_by=partition_by)
    return table.read()


def _describe_table(
    write_mode: str, schema: StructType, merge_spec: MergeSpec | None
) -> str:
    return f"{write_mode} of {schema.simpleString()}" + (
        f" by {json.dumps(asdict(merge_spec), sort_keys=True)}" if merge_spec else ""
    )


def _merge_versions(versions_df: DataFrame, merge_spec: MergeSpec) -> DataFrame:
    value_fields = [
        field
        for field in versions_df.schema
        if field.name not in (*merge_spec.keys, _BATCH_NO)
    ]
    agg_exprs = [
        _merge_rule_aggregate(field, merge_spec.rule(field.name)).alias(field.name)
        for field in value_fields
    ]
    merged_df = versions_df.groupBy(*merge_spec.keys).agg(
        F.max(_BATCH_NO).alias(_BATCH_NO), *agg_exprs
    )
    # With no grouping keys, aggregating empty input still produces one row, so filter it out.
    return merged_df.filter(F.col(_BATCH_NO).isNotNull()).select(
        *versions_df.drop(_BATCH_NO).columns
    )


def _merge_rule_aggregate(field: StructField, rule: Rule) -> Column:
    value = F.col(field.name)
    match rule:
        case Rule.KEEP:
            return F.min_by(value, _BATCH_NO)
        case Rule.REPLACE:
            return F.max_by(value, _BATCH_NO)
        case Rule.ADD:
            return F.when(F.every(value.isNotNull()), F.sum(value)).cast(field.dataType)
        case Rule.HIGHER if isinstance(field.dataType, (DoubleType, FloatType)):
            return F.coalesce(F.max(F.when(~F.isnan(value), value)), F.max(value))
        case Rule.HIGHER:
            return F.max(value)
