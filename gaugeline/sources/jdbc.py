"""JDBC source for database and warehouse tables. Requires the JDBC driver JAR on the cluster."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from gaugeline.sources.connection import JdbcConnection


@dataclass(frozen=True)
class JdbcTable:
    """A database table accessed over JDBC.

    Attributes:
        url: The JDBC URL.
        table: The table name in the database's SQL dialect.
        properties: Connection properties, such as the user and password.
        split_by: A numeric, string, date or timestamp column, in the database's SQL dialect, used to range-partition
            the read. Should be indexed. Defaults to the first primary key column, or else the table's first column.
        connections: The maximum number of concurrent connections Spark opens.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: str | None = None
    connections: int = 8

    def connect(self, spark: SparkSession) -> closing[JdbcConnection]:
        return closing(JdbcConnection(spark, self.url, self.table, self.properties))

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the full table. The outer ranges are unbounded and the first includes nulls, so no rows are missed."""
        properties = {"fetchsize": "10000", **self.properties}
        with self.connect(spark) as conn:
            column = self.split_by or conn.leading_key(self.table) or "*"
            schema = spark.read.jdbc(
                self.url,
                f"(SELECT {column} FROM {self.table}) own",
                properties=properties,
            ).schema
            column = conn.quote(schema[0].name) if column == "*" else column
            bounds = self._cut_points(conn, column, schema[0].dataType)
        if not bounds:
            return spark.read.jdbc(self.url, self.table, properties=properties)
        inner_predicates = (
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        )
        predicates = [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {bounds[-1]}",
        ]
        return spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=properties
        )

    def _cut_points(
        self, conn: JdbcConnection, column: str, data_type: DataType
    ) -> list[str]:
        """Return bounds for roughly equal-sized partitions, as SQL literals in the database's ascending sort order."""
        if not isinstance(
            data_type,
            NumericType | StringType | DateType | TimestampType | TimestampNTZType,
        ):
            return []
        stride = (
            conn.number(f"SELECT COUNT({column}) FROM {self.table}") // self.connections
        )
        offset_clause = (
            f"LIMIT 1 OFFSET {stride}"
            if conn.speaks_mysql
            else f"OFFSET {stride} ROWS FETCH FIRST 1 ROW ONLY"
        )
        bounds: list[str] = []
        for _ in range(self.connections - 1):
            condition = f"> {bounds[-1]}" if bounds else "IS NOT NULL"
            value = conn.text(
                f"SELECT {column} FROM {self.table} WHERE {column} {condition} ORDER BY {column} {offset_clause}"
            )
            if value is None:
                break
            bounds.append(
                value if isinstance(data_type, NumericType) else conn.literal(value)
            )
        return bounds
