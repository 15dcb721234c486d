"""Batch sources: Parquet directories, catalog tables, text files and other Spark data sources.

See :mod:`gaugeline.sources.jdbc` for database tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sinks.parquet import ParquetTable


class StoredTable(Protocol):
    def load(self, spark: SparkSession) -> DataFrame:
        """Read the table's current contents with its stored schema."""


TableSource = str | StoredTable


@dataclass(frozen=True)
class CatalogTable:
    name: str

    def load(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)


@dataclass(frozen=True)
class ConnectorTable:
    """A table read through any Spark data source, such as a native warehouse connector."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def load(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load()


def read_source(spark: SparkSession, source: TableSource) -> DataFrame:
    """Read a table source. A string is the path to plain Parquet data or to a table managed by this library."""
    if not isinstance(source, str):
        return source.load(spark)
    table = ParquetTable(spark, source)
    return table.read() if table.exists() else spark.read.parquet(source)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file, or a directory of them recursively, into one row per ``line``."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")
