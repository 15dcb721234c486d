"""Manage the destinations of a job's named outputs and state tables."""

from __future__ import annotations

import logging
import time
from collections import defaultdict, deque
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from gaugeline.folders import AtomicDirectory
from gaugeline.sinks.base import MergeSpec, Sink
from gaugeline.sinks.parquet import ParquetTable

_LOG = logging.getLogger(__name__)
_INITIAL_BACKOFF_SECONDS = 0.5
_RETAINED_COMMIT_MARKERS = 16


class Outputs:
    """Writes each output to the Parquet table ``<output>/<name>``, unless ``sinks`` overrides its destination."""

    def __init__(
        self,
        spark: SparkSession,
        output: AtomicDirectory,
        state: AtomicDirectory,
        sinks: Mapping[str, Sink],
        retries: int,
    ) -> None:
        self._spark = spark
        self._output = output
        self._state = state
        self._sinks, self._retries = sinks, retries
        self._tables: dict[str, ParquetTable] = {}
        self._written: set[str] = set()
        self._receipts = AtomicDirectory(spark, state.path_of("receipts"))
        self._issued: dict[str, deque[str]] = defaultdict(deque)

    def table(self, name: str) -> ParquetTable:
        return self._table_at(self._output.path_of(name))

    def state_table(self, name: str) -> ParquetTable:
        return self._table_at(self._state.path_of(f"tables/{name}"))

    def write(
        self,
        name: str,
        df: DataFrame,
        batch_number: int,
        merge_spec: MergeSpec | None = None,
    ) -> bool:
        """Append a batch, or upsert it if ``merge_spec`` is given. Return False if it was already written.

        A topic cannot detect a replayed batch, so writes to external sinks are tracked with commit markers.
        """
        self._written.add(name)
        if name not in self._sinks:
            return self._write_with_retries(
                self.table(name), df, batch_number, merge_spec
            )
        commit_marker = f"{name}-{batch_number}"
        if self._receipts.exists(commit_marker):
            return False
        was_written = self._write_with_retries(
            self._sinks[name], df, batch_number, merge_spec
        )
        self._receipts.write_json(commit_marker, batch_number)
        self._issued[name].append(commit_marker)
        if len(self._issued[name]) > _RETAINED_COMMIT_MARKERS:
            self._receipts.discard(self._issued[name].popleft())
        return was_written

    def check_sink_names(self) -> None:
        """Fail the batch before it is committed if a sink is configured for an unknown output."""
        unknown_outputs = sorted(self._sinks.keys() - self._written)
        if self._written and unknown_outputs:
            raise ValueError(
                f"The job has the outputs {sorted(self._written)}, but not {unknown_outputs}"
            )

    def _write_with_retries(
        self, sink: Sink, df: DataFrame, batch_number: int, merge_spec: MergeSpec | None
    ) -> bool:
        def write_batch() -> bool:
            return (
                sink.upsert(df, batch_number, merge_spec)
                if merge_spec
                else sink.append(df, batch_number)
            )

        for attempt in range(self._retries):
            try:
                return write_batch()
            except (OSError, Py4JJavaError, PySparkException) as error:
                _LOG.warning(
                    "Batch %d could not be written and will be tried again: %s",
                    batch_number,
                    error,
                )
                time.sleep(_INITIAL_BACKOFF_SECONDS * 2**attempt)
        return write_batch()

    def _table_at(self, path: str) -> ParquetTable:
        if path not in self._tables:
            self._tables[path] = ParquetTable(self._spark, path)
        return self._tables[path]
