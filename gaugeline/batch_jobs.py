"""Batch jobs that read stored tables and write their results to a directory.

Rerunning a job writes a new version of each output; :func:`~gaugeline.sinks.parquet.read_table` reads
the latest one. Each job returns the data written to its main output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.times import HOUR, MINUTE, SECOND
from gaugeline.models import forecast
from gaugeline.models.thresholds import suggest_thresholds
from gaugeline.operators import alerts, parsing
from gaugeline.operators.changes import as_rules, changes_between, rule_history
from gaugeline.operators.cleaning import filter_valid_readings, with_event_time
from gaugeline.operators.dedup import mark_first
from gaugeline.operators.json_parsing import parse_changes, parse_json_readings
from gaugeline.operators.parsing import (
    get_valid_rows,
    parse_lines,
    get_rejected_lines,
    clear_valid_line_text,
)
from gaugeline.operators.routing import shard_round_robin, shard_by_key
from gaugeline.operators.windows import rollup_tiers
from gaugeline.operators.words import word_count
from gaugeline.plans.frames import cached, ensure_parallelism, union_all
from gaugeline.session import JSON_SETTINGS, temporary_settings
from gaugeline.sinks.parquet import save_table
from gaugeline.sources.tables import TableSource, read_source, read_text_lines


def validate_readings(
    spark: SparkSession, lines: TableSource, output: str, strict: bool = False
) -> DataFrame:
    """Parse raw reading lines into ``valid`` and quarantine invalid lines in ``rejects``.

    With ``strict``, the first invalid line fails the job and nothing is written.
    """
    return _save_validated(
        parse_lines(_read_lines(spark, lines), parsing.READING),
        "reading",
        output,
        strict,
    )


def validate_json_readings(
    spark: SparkSession, lines: TableSource, output: str, strict: bool = False
) -> DataFrame:
    """Parse JSON device messages into ``valid`` and quarantine invalid messages in ``rejects``."""
    with temporary_settings(spark, JSON_SETTINGS):
        return _save_validated(
            parse_json_readings(_read_lines(spark, lines)), "json", output, strict
        )


def validate_side_feeds(
    spark: SparkSession,
    tags: TableSource,
    sensor_rules: TableSource,
    global_rules: TableSource,
    output: str,
) -> DataFrame:
    """Parse tag and threshold feeds into ``valid`` and quarantine invalid lines in ``rejects``, labeled by ``feed``."""
    feeds = {
        "tag": (tags, parsing.TAG),
        "sensor_rule": (sensor_rules, parsing.SENSOR_RULE),
        "global_rule": (global_rules, parsing.GLOBAL_RULE),
    }
    parsed_df = union_all(
        parse_lines(read_source(spark, source), layout).withColumn("feed", F.lit(name))
        for name, (source, layout) in feeds.items()
    )
    return _save_validated(parsed_df, F.col("feed"), output, strict=False)


def export_table(spark: SparkSession, table: TableSource, output: str) -> DataFrame:
    """Export a full table to a directory, preserving its schema."""
    return save_table(read_source(spark, table), output)


def count_words(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Count word occurrences in a text file or a directory of text files."""
    return save_table(word_count(read_text_lines(spark, files)), output)


def shard_by_sensor(
    spark: SparkSession, readings: TableSource, output: str, shards: int = 4
) -> DataFrame:
    """Write all rows to ``shard=N`` partitions, keeping each sensor's rows in the same shard."""
    return save_table(
        shard_by_key(read_source(spark, readings), shards), output, ["shard"]
    )


def rebalance(
    spark: SparkSession, table: TableSource, output: str, shards: int = 4
) -> DataFrame:
    """Distribute all rows round-robin across evenly sized ``shard=N`` partitions."""
    return save_table(
        shard_round_robin(read_source(spark, table), shards), output, ["shard"]
    )


def separate_repeats(
    spark: SparkSession, readings: TableSource, output: str
) -> DataFrame:
    """Write each sensor's first reading to ``route=first`` and subsequent readings to ``route=repeat``."""
    return save_table(
        mark_first(filter_valid_readings(read_source(spark, readings))),
        output,
        ["route"],
    )


def backfill_rollups(
    spark: SparkSession,
    readings: TableSource,
    output: str,
    sizes: Sequence[timedelta] = (10 * SECOND, MINUTE, HOUR),
) -> DataFrame:
    """Write per-sensor event-time rollups, with one ``size_s=N`` partition per window size."""
    timestamped_df = with_event_time(
        filter_valid_readings(read_source(spark, readings))
    )
    return save_table(rollup_tiers(timestamped_df, sizes), output, ["size_s"])


def build_rule_history(
    spark: SparkSession, changes: TableSource, output: str
) -> DataFrame:
    """Write each sensor's threshold history, with a validity period for each version."""
    lines = _read_lines(spark, changes)
    with temporary_settings(spark, JSON_SETTINGS), cached(
        as_rules(get_valid_rows(parse_changes(lines)))
    ) as rules:
        return save_table(rule_history(rules), output)


def diff_snapshots(
    spark: SparkSession,
    before: TableSource,
    after: TableSource,
    output: str,
    key: str = "id",
) -> DataFrame:
    """Diff two snapshots by key, writing each change as a JSON ``line`` with its ``op`` and before/after rows."""
    return save_table(
        changes_between(read_source(spark, before), read_source(spark, after), key=key),
        output,
    )


def backfill_change_alerts(
    spark: SparkSession, readings: TableSource, output: str, delta: float = 0.0
) -> DataFrame:
    """Write valid ``readings``, plus ``alerts`` for those that changed by more than ``delta``."""
    return _save_with_alerts(
        spark, readings, output, partial(alerts.change_alerts, delta=delta)
    )


def backfill_high_alerts(
    spark: SparkSession,
    readings: TableSource,
    output: str,
    level: float = alerts.WARNING_LEVEL,
) -> DataFrame:
    """Write valid ``readings``, plus ``alerts`` for the second of two consecutive high readings."""
    return _save_with_alerts(
        spark, readings, output, partial(alerts.consecutive_high_alerts, level=level)
    )


def fit_thresholds(
    spark: SparkSession, readings: TableSource, output: str, deviations: float = 3.0
) -> DataFrame:
    """Write a rule table with a threshold fitted to each sensor's history."""
    return save_table(
        suggest_thresholds(
            filter_valid_readings(read_source(spark, readings)), deviations
        ),
        output,
    )


def train_forecast(spark: SparkSession, readings: TableSource, model: str) -> DataFrame:
    """Train a model on the first half of the readings, save it to a new directory and return forecasts for the rest."""
    fitted_model, forecasts = forecast.backtest(
        filter_valid_readings(read_source(spark, readings))
    )
    fitted_model.save(model)
    return forecasts


def forecast_sensors(
    spark: SparkSession, readings: TableSource, model: str, output: str
) -> DataFrame:
    """Score each sensor with a saved model and write the probability that its next reading will be high."""
    valid_df = filter_valid_readings(read_source(spark, readings))
    return save_table(
        forecast.forecast_latest(PipelineModel.load(model), valid_df), output
    )


def _read_lines(spark: SparkSession, lines: TableSource) -> DataFrame:
    return ensure_parallelism(read_source(spark, lines))


def _save_validated(
    parsed_df: DataFrame, feed: str | Column, output: str, strict: bool
) -> DataFrame:
    with cached(clear_valid_line_text(parsed_df)) as cached_df:
        valid_df = save_table(
            get_valid_rows(cached_df, strict=strict), f"{output}/valid"
        )
        save_table(get_rejected_lines(cached_df, feed), f"{output}/rejects")
    return valid_df


def _save_with_alerts(
    spark: SparkSession,
    readings: TableSource,
    output: str,
    find_alerts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    saved_df = save_table(
        filter_valid_readings(read_source(spark, readings)), f"{output}/readings"
    )
    return save_table(find_alerts(saved_df), f"{output}/alerts")
