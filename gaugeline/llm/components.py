"""Connected components of a graph given as an edge list ``(a, b)`` of 64-bit node IDs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.session import store


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with an edge from each non-root node to the component's smallest node.

    Tasks apply this to their local edges to avoid emitting every pair in a dense cluster.
    """
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    # Materialize so that adaptive query execution can split the skewed partition at a large star's centre.
    min_neighbours = store(_min_neighbours(edges))
    joined = edges.join(
        min_neighbours.hint("merge"), F.col("low") == F.col("node"), "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour, replacing the original edges."""
    joined = edges.join(
        _min_neighbours(edges).hint("merge"), F.col("high") == F.col("node")
    )
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until convergence, which takes about
    log n iterations. The edge count never grows, and each iteration is materialized to shared storage.
    Edges are always sort-merge joined, never broadcast, however small their compressed files are.
    """
    edges = input_edges.filter(F.col("a") != F.col("b"))
    edges = store(
        edges.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
