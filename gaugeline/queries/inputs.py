"""Helpers for loading tables from a data directory and creating one-off jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators.cleaning import filter_valid_readings, with_event_time
from gaugeline.operators.parsing import LineFormat, get_valid_rows, parse_lines
from gaugeline.plans.frames import union_all
from gaugeline.session import new_scratch_path
from gaugeline.streaming.job import Job


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(
    spark: SparkSession, data_dir: str, table: str, schema: str = schemas.LINES
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, table))


def load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings that have an ID, a device timestamp and a finite level."""
    return filter_valid_readings(load(spark, data_dir, "readings", schemas.READINGS))


def load_timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid readings whose device timestamp is in range and add ``event_time``."""
    return with_event_time(load_valid_readings(spark, data_dir))


def load_parsed(
    spark: SparkSession, data_dir: str, table: str, line_format: LineFormat
) -> DataFrame:
    """Parse a table of raw lines and return the valid rows."""
    return get_valid_rows(parse_lines(load(spark, data_dir, table), line_format))


def create_one_off_job(spark: SparkSession) -> Job:
    """Create a job in a new scratch directory that treats the available data as bounded input."""
    scratch_dir = new_scratch_path(spark)
    return Job(
        spark,
        f"{scratch_dir}/output",
        f"{scratch_dir}/state",
        input_ends=True,
        fit_partitions=True,
    )


def union_with_labels(label_column: str, **dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, recording each one's keyword name in ``label_column``."""
    return union_all(
        df.withColumn(label_column, F.lit(name)) for name, df in dfs.items()
    )
