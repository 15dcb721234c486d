"""K-means clustering of sensors by the fraction of their readings in each level band."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.routing import LEVEL_BANDS, Band, band_of
from gaugeline.plans.frames import alias_columns
from gaugeline.plans.sorted_list import constant_array
from gaugeline.session import materialize

Point = Sequence[float]

_CONVERGENCE_TOLERANCE = 1e-5


def cluster_sensors(
    readings: DataFrame, groups: int = 4, bands: Sequence[Band] = LEVEL_BANDS
) -> DataFrame:
    """Return each sensor's ``<band>_share`` columns and its zero-based ``cluster_no``.

    No cluster is empty, so there are fewer than ``groups`` clusters only if there are fewer distinct profiles.
    """
    band = band_of(F.col("vc"), bands)
    shares = {
        f"{name}_share": F.count_if(band == name) / F.count("*") for name, _, _ in bands
    }
    profiles = materialize(readings.groupBy("id").agg(*alias_columns(shares)))
    point = F.array(*shares)
    points = materialize(
        profiles.groupBy(point.alias("point")).agg(F.count("*").alias("weight"))
    )
    centroids = _fit_centroids(points, min(groups, points.count()), len(shares))
    return profiles.withColumn(
        "cluster_no", _nearest_centroid(point, centroids)["number"]
    )


def _fit_centroids(points: DataFrame, groups: int, dimensions: int) -> list[Point]:
    if groups < 2:
        return [[0.0] * dimensions]
    kmeans = KMeans(
        k=groups, weightCol="weight", tol=_CONVERGENCE_TOLERANCE, maxIter=100, seed=1
    )
    model = kmeans.fit(points.withColumn("features", array_to_vector("point")))
    return refine_centroids(
        points, [centroid.tolist() for centroid in model.clusterCenters()], groups
    )


def refine_centroids(
    points: DataFrame, centroids: list[Point], groups: int
) -> list[Point]:
    """Run Lloyd's algorithm until there are ``groups`` non-empty clusters and their centroids have converged.

    MLlib caps the number of iterations and may leave a cluster empty. One pass is usually enough to confirm
    its result. Each further pass reduces the sum of squared distances, so the loop terminates.
    """
    weight = F.col("weight")
    mean = F.array(
        *(
            F.sum(F.col("point")[axis] * weight) / F.sum(weight)
            for axis in range(len(centroids[0]))
        )
    )
    farthest_point = F.max(F.struct("nearest.distance", "point"))
    while True:
        by_cluster = points.withColumn(
            "nearest", _nearest_centroid(F.col("point"), centroids)
        ).groupBy("nearest.number")
        clusters = by_cluster.agg(
            mean.alias("mean"), farthest_point.alias("outlier")
        ).collect()
        if len(clusters) == groups and all(
            math.dist(cluster.mean, centroids[cluster.number]) <= _CONVERGENCE_TOLERANCE
            for cluster in clusters
        ):
            return centroids
        centroids = sorted(cluster.mean for cluster in clusters)
        if len(clusters) < groups:
            centroids.append(max(cluster.outlier for cluster in clusters).point)


def _nearest_centroid(point: Column, centroids: Sequence[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's index (``number``)."""

    def compute_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = (
            F.pow(point[axis] - centroid[axis], 2) for axis in range(len(centroids[0]))
        )
        return F.struct(sum(squared_diffs).alias("distance"), index.alias("number"))

    return F.array_min(
        F.transform(constant_array(centroids, "array<double>"), compute_distance)
    )
