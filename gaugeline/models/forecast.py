"""Forecast the probability that a sensor's next reading is high.

The model is a regression tree on a 0/1 label. Its splits minimise squared error, and each leaf predicts
the fraction of positive labels among similar readings, so its predictions are calibrated probabilities.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.rules import DEFAULT_THRESHOLD
from gaugeline.plans import folds
from gaugeline.plans.frames import alias_columns
from gaugeline.plans.timeline import with_running_aggregates
from gaugeline.session import materialize

FEATURES = ("is_high", "level", "last_step", "two_level_mean", "high_share", "pause_s")


def with_features(
    readings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each reading's features and label. Features use only the current and earlier readings.

    ``next_high`` and ``next_arrived_at`` are null for a sensor's latest reading, which is used for forecasting.
    """
    level, arrival = F.col("vc"), F.col("arrived_at")
    is_high = (level >= threshold).cast("bigint")
    aggregates = {
        "_previous": folds.previous(level),
        "_previous_arrival": folds.previous(arrival),
        "_highs": folds.total(is_high),
        "_count": folds.count(),
        "next_high": folds.following(level >= threshold),
        "next_arrived_at": folds.following(arrival),
    }
    previous = F.coalesce("_previous", level)
    features = {
        "is_high": is_high,
        "level": level,
        "last_step": level - previous,
        "two_level_mean": level / 2 + previous / 2,
        "high_share": F.col("_highs") / F.col("_count"),
        "pause_s": (
            F.unix_millis(arrival)
            - F.unix_millis(F.coalesce("_previous_arrival", arrival))
        )
        / 1000,
    }
    with_history = with_running_aggregates(readings, ["id"], ["seq"], aggregates)
    return with_history.select(
        "seq",
        "arrived_at",
        "id",
        *alias_columns(features),
        "next_high",
        "next_arrived_at",
    )


def fit(
    examples: DataFrame, max_depth: int = 5, min_leaf_size: int = 25
) -> PipelineModel:
    """Fit a model on the labelled rows from :func:`with_features`. The model adds a ``probability`` column.

    Without labelled rows, fall back to a baseline that predicts each level stays on the same side of the threshold.
    """
    labelled = examples.filter(F.col("next_high").isNotNull()).withColumn(
        "label", F.col("next_high").cast("double")
    )
    if labelled.isEmpty():
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, double(is_high) AS probability FROM __THIS__"
                )
            ]
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    tree = DecisionTreeRegressor(
        predictionCol="probability",
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_size,
        maxBins=128,
        seed=1,
    )
    return Pipeline(stages=[assembler, tree]).fit(labelled)


def backtest(
    readings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the first half of the arrival period, and return the model with its forecasts for the second."""
    arrival = F.unix_micros("arrived_at")
    start_us, end_us = readings.agg(F.min(arrival), F.max(arrival)).first()
    cutoff = F.timestamp_micros(
        F.lit(0 if start_us is None else (start_us + end_us + 1) // 2)
    )
    examples = materialize(
        with_features(readings, threshold).filter(F.col("next_high").isNotNull())
    )
    model = fit(
        examples.filter(
            (F.col("arrived_at") < cutoff) & (F.col("next_arrived_at") < cutoff)
        )
    )
    forecasts = model.transform(examples.filter(F.col("arrived_at") >= cutoff))
    return model, forecasts.select("seq", "id", "next_high", "probability")


def forecast_latest(
    model: PipelineModel, readings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Predict the ``probability`` that each sensor's next reading will be high, as of its latest reading."""
    latest = with_features(readings, threshold).filter(F.col("next_high").isNull())
    return model.transform(latest).select(
        "id", "seq", F.col("level").alias("vc"), "probability"
    )
