"""Conversion between rows and unkeyed JSON messages in the format used by Spark's Kafka connector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline import schemas


def to_messages(
    df: DataFrame, columns: Sequence[str] = ("id", "ts", "vc")
) -> DataFrame:
    """Serialize the given columns of each row as a UTF-8 JSON object in a binary ``value`` column."""
    return df.select(F.to_json(F.struct(*columns)).cast("binary").alias("value"))


def from_messages(messages_df: DataFrame, schema: str = schemas.SENSORS) -> DataFrame:
    """Return each message's raw text as ``payload``, followed by the JSON fields parsed with ``schema``."""
    payload = F.col("value").cast("string")
    return messages_df.select(
        payload.alias("payload"), F.inline(F.array(F.from_json(payload, schema)))
    )
