"""User-defined aggregates written as SQL expressions, with support for merging and retraction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Aggregate:
    """An aggregate defined by SQL expressions, so Spark evaluates it without Python. Null values are skipped.

    Attributes:
        name: The function name used in SQL queries.
        state_type: The SQL type of the aggregation state.
        start: The initial, empty state.
        add: Expression that adds a ``value`` to ``state``.
        retract: Expression that removes a previously added ``value`` from ``state``.
        merge: Expression that merges the ``other`` state into ``state``.
        result: Expression that computes the final result from ``state``.
    """

    name: str
    state_type: str
    start: str
    add: str
    retract: str
    merge: str
    result: str

    def register(self, spark: SparkSession) -> None:
        """Register the SQL function ``name(states)``, which merges an array of states and returns the result."""
        merge_sql = f"aggregate(states, {self._typed(self.start)}, (state, other) -> {self._typed(self.merge)}"
        signature = f"{self.name}(states ARRAY<{self.state_type}>)"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {merge_sql}, state -> {self.result})"
        )

    def updated(self, state: str, retracted: str, added: str) -> Column:
        """Apply the ``retracted`` and then the ``added`` array column to ``state``, which is null for a new state."""
        initial_sql = f"coalesce({state}, {self._typed(self.start)})"
        retract_sql = f"aggregate({retracted}, {initial_sql}, (state, value) -> {self._typed(self.retract)})"
        return F.expr(
            f"aggregate({added}, {retract_sql}, (state, value) -> {self._typed(self.add)})"
        )

    def _typed(self, expression: str) -> str:
        return f"CAST(({expression}) AS {self.state_type})"


MEAN = Aggregate(
    name="mean_of",
    state_type="STRUCT<total: DOUBLE, n: BIGINT>",
    start="struct(0, 0)",
    add="struct(state.total + value, state.n + 1)",
    retract="struct(if(state.n = 1, 0, state.total - value), state.n - 1)",
    merge="struct(state.total + other.total, state.n + other.n)",
    result="try_divide(state.total, state.n)",
)
