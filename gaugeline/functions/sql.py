"""SQL UDFs and helpers for running SQL queries over DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Spark inlines SQL UDFs, so they add no overhead over the equivalent expressions.
# The UNICODE collation makes case mapping independent of the system locale; ASCII text does not need it.
UPPER_CASE = """
CREATE OR REPLACE TEMPORARY FUNCTION upper_case(text STRING) RETURNS STRING
RETURN if(octet_length(text) = length(text), upper(text), collate(upper(collate(text, 'UNICODE')), 'UTF8_BINARY'))
"""

UNPACK_PAIRS = """
CREATE OR REPLACE TEMPORARY FUNCTION unpack_pairs(packed STRING)
RETURNS TABLE (pos INT, word1 STRING, word2 STRING)
RETURN SELECT pos + 1, get(split(col, '_'), 0), get(split(col, '_'), 1)
       FROM posexplode(CASE WHEN packed RLIKE '[^-]' THEN split(trim(TRAILING '-' FROM packed), '-') END)
"""


def register_functions(spark: SparkSession) -> None:
    """Register ``upper_case(text)`` and the table function ``unpack_pairs('a_b-c_d')`` in the session."""
    for definition in (UPPER_CASE, UNPACK_PAIRS):
        spark.sql(definition)


def query_views(views: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Register each batch or streaming DataFrame as a temporary view, run ``statement``, then drop the views."""
    spark = next(iter(views.values())).sparkSession
    register_functions(spark)
    registered_views = []
    try:
        for name, df in views.items():
            df.createTempView(name)
            registered_views.append(name)
        return spark.sql(statement)
    finally:
        for name in registered_views:
            spark.catalog.dropTempView(name)
