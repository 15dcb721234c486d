"""Derive per-sensor alert thresholds from historical readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.rules import DEFAULT_THRESHOLD


def suggest_thresholds(
    readings: DataFrame, num_stddevs: float = 3.0, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each sensor's reading count ``n`` and a ``threshold`` of ``mean + num_stddevs * stddev``.

    Sensors with fewer than two readings have no sample standard deviation and use the default. Sensors with
    a constant level use that exact value, which avoids floating-point error in the computed mean.
    """
    threshold = (
        F.when(F.count("vc") < 2, float(default))
        .when(F.min("vc") == F.max("vc"), F.max("vc"))
        .otherwise(F.avg("vc") + num_stddevs * F.stddev_samp("vc"))
    )
    return readings.groupBy("id").agg(
        F.count("vc").alias("n"), threshold.alias("threshold")
    )
