"""Micro-batch context: input rows, outputs and state from previous batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.plans.frames import force_evaluation
from gaugeline.sinks.base import MergeSpec
from gaugeline.streaming.clock import Clock
from gaugeline.streaming.outputs import Outputs

FEED = "feed"
LATE = "late"


class Batch:
    """Context manager for one micro-batch. Writes run concurrently and are awaited on exit.

    Every write is keyed by batch ID, and state is always read as it was before this batch.
    Replay after a crash is therefore idempotent: it computes the same rows and writes only what is missing.
    """

    def __init__(self, rows: DataFrame, batch_id: int, outputs: Outputs) -> None:
        self.rows = rows
        self.number = batch_id
        self.clock = self.previous_clock = Clock()
        self._outputs = outputs
        self._pool = ThreadPoolExecutor(thread_name_prefix="gaugeline-write")
        self._writes: list[Future] = []
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._pool.shutdown()
        for df in reversed(self._cached):
            df.unpersist()
        if exc_type is None:
            for future in self._writes:
                future.result()

    def reuse(self, rows: DataFrame) -> DataFrame:
        """Eagerly cache ``rows`` until the batch ends, so concurrent writes do not each recompute them."""
        self._cached.append(rows.persist())
        force_evaluation(rows.select())
        return rows

    def append(self, output: str, rows: DataFrame) -> None:
        self._submit(lambda: self._outputs.write(output, rows, self.number))

    def upsert(self, output: str, rows: DataFrame, merge_spec: MergeSpec) -> None:
        """Upsert ``rows`` into a keyed output. Expects one row per key."""
        self._submit(lambda: self._outputs.write(output, rows, self.number, merge_spec))

    def memory(self, name: str) -> BatchStateStore:
        """Return the named keyed state store, for use with ordered operators."""
        return BatchStateStore(self, name)

    def recall(self, name: str, keys_df: DataFrame | None = None) -> DataFrame | None:
        """Read the state that previous batches stored under ``name``, optionally filtered to ``keys_df``."""
        return self._outputs.state_table(name).read_before(self.number, keys_df)

    def remember(self, name: str, state_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``state_df`` into the named state table, leaving other keys unchanged."""
        table = self._outputs.state_table(name)
        self._submit(lambda: table.upsert(state_df, self.number, MergeSpec(keys)))

    def hold(self, name: str, rows: DataFrame) -> None:
        """Buffer ``rows`` for the next batch, overwriting the previous buffer."""
        table = self._outputs.state_table(name)
        self._submit(lambda: table.replace(rows, self.number))

    def with_held(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the rows buffered by the previous batch."""
        buffered_df = self.recall(name)
        return (
            rows
            if buffered_df is None
            else rows.unionByName(buffered_df.select(*rows.columns))
        )

    def release(self, name: str, rows: DataFrame, is_due: Column) -> DataFrame:
        """Return the rows that are due and buffer the rest. At end of input, flush all rows."""
        if self.clock.ended:
            self.hold(name, rows.filter(F.lit(False)))
            return rows
        rows = self.reuse(rows)
        self.hold(name, rows.filter(~is_due))
        return rows.filter(is_due)

    def has_passed(self, timestamp: Column) -> Column:
        """Return whether the arrival clock has passed ``timestamp``, meaning input is complete through that time."""
        return _is_before(timestamp, self.clock)

    def had_passed(self, timestamp: Column) -> Column:
        """Return whether the clock passed ``timestamp`` before this batch, meaning results up to it are final."""
        return _is_before(timestamp, self.previous_clock)

    def divert_late(self, rows: DataFrame, deadline: Column) -> DataFrame:
        """Route rows whose ``deadline`` passed before this batch to ``late``, unchanged, and return the rest."""
        self.append(LATE, rows.filter(self.had_passed(deadline)))
        return rows.filter(~self.had_passed(deadline))

    def due(self, rows: DataFrame) -> DataFrame:
        """Return new and buffered rows whose arrival time the clock has now passed, emitting each exactly once.

        Buffered rows are written once and are not reread until the clock advances.
        """
        table = self._outputs.state_table("waiting")
        arrival_time = F.col("arrived_at")
        pending_batch_ids = self.previous_clock.waiting_batches()
        table.discard_appended(keep=[*pending_batch_ids, self.number])
        if self.number in self.clock.waiting_batches():
            self._submit(
                lambda: table.append(
                    rows.filter(~self.has_passed(arrival_time)), self.number
                )
            )
        if not pending_batch_ids or self.clock.now == self.previous_clock.now:
            return rows.filter(self.has_passed(arrival_time))
        buffered_df = table.read_appended(pending_batch_ids).filter(
            ~self.had_passed(arrival_time)
        )
        return rows.unionByName(buffered_df).filter(self.has_passed(arrival_time))

    def _submit(self, write_fn: Callable[[], object]) -> None:
        self._writes.append(
            self._pool.submit(
                inheritable_thread_target(self.rows.sparkSession)(write_fn)
            )
        )


@dataclass(frozen=True)
class BatchStateStore:
    """A :class:`~gaugeline.plans.memory.KeyedState` persisted alongside a streaming job's checkpoint."""

    batch: Batch
    name: str

    def recall(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        return self.batch.recall(
            self.name, rows.select(*keys).distinct() if keys else None
        )

    def store(self, state_df: DataFrame, keys: Sequence[str]) -> None:
        self.batch.remember(self.name, state_df, keys)

    def part(self, name: str) -> BatchStateStore:
        return BatchStateStore(self.batch, f"{self.name}-{name}")

    def reuse(self, rows: DataFrame) -> DataFrame:
        return self.batch.reuse(rows)


def _is_before(timestamp: Column, clock: Clock) -> Column:
    return (
        F.lit(False)
        if clock.now is None
        else timestamp < F.timestamp_micros(F.lit(clock.now))
    )
