"""The sink interface and the merge rules for upserting into keyed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame


class Rule(StrEnum):
    """How a column is updated when an incoming row matches an existing key."""

    KEEP = "keep"
    """Keep the existing value, even if it is null."""
    REPLACE = "replace"
    """Overwrite with the incoming value."""
    ADD = "add"
    """Add the two values. Nulls propagate, as in SQL."""
    HIGHER = "higher"
    """Keep the greater value. A number takes precedence over null or NaN."""


@dataclass(frozen=True)
class MergeSpec:
    """Configuration for an upsert.

    Attributes:
        keys: The key columns that identify a row.
        rules: The merge rule for each non-key column. Unlisted columns default to ``REPLACE``.
        deleted: An optional boolean tombstone column that marks a key for deletion. Hidden from readers.
    """

    keys: Sequence[str]
    rules: Mapping[str, Rule] = field(default_factory=dict)
    deleted: str | None = None

    def __post_init__(self) -> None:
        if self.deleted and any(rule != Rule.REPLACE for rule in self.rules.values()):
            raise ValueError("A table with deletes must replace whole rows")

    def rule(self, column: str) -> Rule:
        return Rule(self.rules.get(column, Rule.REPLACE))


class Sink:
    """Base class for writing one job's batches. Batch numbers increase, and the last batch may be replayed.

    Both methods return True if they consumed ``df``, or False if the batch was already committed.
    """

    def append(self, df: DataFrame, batch_no: int) -> bool:
        raise NotImplementedError(f"{type(self).__name__} cannot append")

    def upsert(self, df: DataFrame, batch_no: int, merge_spec: MergeSpec) -> bool:
        """Upsert ``df``, which must contain one row per key."""
        raise NotImplementedError(f"{type(self).__name__} cannot upsert")
