"""Catalog for looking up and running the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from gaugeline.queries import (
    alerts,
    event_time,
    ingestion,
    joins,
    keyed_tables,
    profiles,
    running,
    sql_views,
    text,
    windows,
)
from gaugeline.sinks.parquet import save_table

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    keyed_tables,
    running,
    windows,
    event_time,
    alerts,
    joins,
    sql_views,
    text,
    profiles,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def catalog() -> dict[str, Query]:
    return {
        name: query
        for module in _MODULES
        for name, query in get_module_queries(module).items()
    }


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a built-in query on a data directory and save the result."""
    queries = catalog()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}; choose one of {', '.join(sorted(queries))}"
        )
    return save_table(queries[name](spark, data_dir), output)
