"""The interface for state that ordered operators persist between batches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame


class KeyedState(Protocol):
    """Per-key state that an operator carries from one batch to the next.

    A batch query over a complete table needs no state. A streaming job passes ``batch.memory(name)``, which
    lets the same operator continue across micro-batches and restarts.
    """

    def recall(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        """Load the latest stored state for the keys in ``rows``, or return None if nothing was ever stored."""

    def store(self, state: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``state``, which must have one row per key."""

    def part(self, name: str) -> KeyedState:
        """Return a separate state namespace, for an operator that keeps more than one kind of state."""

    def reuse(self, rows: DataFrame) -> DataFrame:
        """Mark ``rows`` as used by both the output and the state update, so that they are computed once."""
