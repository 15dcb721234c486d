"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

A :class:`~gaugeline.llm.router.Router` fitted on a bounded sample assigns each row to one partition and routes each
query to several. Candidates in those partitions are reranked using their original vectors. The number of partitions
to probe is chosen by measuring recall against a brute-force search.

Rows and queries have a ``vec_id`` and an ``embedding``. They are ignored if the id is null, or if the vector is null,
empty, zero or has a null or non-finite component. Shorter vectors are zero-padded; queries with more dimensions than
every row are ignored. Duplicate rows are separate candidates, but queries are deduplicated. A query never matches a
row with the same id. Ties are broken by the smaller id, and empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.columns import seeded_uniform
from gaugeline.llm.cosine import (
    MATCHES_SCHEMA,
    VectorBlock,
    nearest_in_block,
    to_matrix,
    l2_normalize,
)
from gaugeline.llm.fitting import bounded_sample
from gaugeline.llm.router import Router
from gaugeline.session import distribute_package, store


@dataclass(frozen=True)
class IndexSettings:
    """Size limits for building and searching an index.

    Attributes:
        sample_rows: Maximum number of rows used to fit the router. Increase it along with ``max_partitions``.
        graph_degree: Number of neighbours per sampled row in the k-NN graph used for partitioning.
        max_partitions: Cap on the partition count, which is otherwise half the square root of the row count.
        block_rows: Approximate maximum block size when splitting a partition's rows and queries.
        measured_queries: Maximum number of queries also run by brute force to measure recall.
    """

    sample_rows: int = 8192
    graph_degree: int = 10
    max_partitions: int = 256
    block_rows: int = 16_384
    measured_queries: int = 256
    seed: int = 0


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class PartitionIndex:
    """An index that stores each valid row of ``embeddings`` with its learned partition."""

    def __init__(
        self, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> None:
        distribute_package(embeddings.sparkSession)
        vectors = filter_valid_vectors(embeddings)
        row_count, dimensions = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        self._settings = settings
        self._dimensions = dimensions or 1
        sample = self._sample(vectors, row_count, settings.sample_rows)
        n_partitions = min(math.isqrt(row_count) // 2, settings.max_partitions)
        self.router = Router.fit(
            l2_normalize(sample.vectors),
            n_partitions,
            settings.graph_degree,
            settings.seed,
        )
        self.rows = store(vectors.withColumn("partition", self._routes(1)[0]))

    def recall_by_probes(self, queries: DataFrame, k: int) -> np.ndarray:
        """Estimate recall at ``k`` for 1, 2, ... probed partitions, using a sample of ``queries``."""
        queries = self._usable_queries(queries)
        dimensions = self._dimensions
        sample = self._sample(queries, queries.count(), self._settings.measured_queries)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                nearest_in_block(sample, VectorBlock.of(batch, dimensions), k)
                for batch in batches
            )

        ground_truth = _top_k_matches(
            self.rows.mapInArrow(brute_force_search, MATCHES_SCHEMA), k
        )
        match_partitions = (
            self.rows.join(F.broadcast(ground_truth), "vec_id")
            .groupBy("query_id", "rank")
            .agg(F.min("partition"))
        )
        routes = dict(
            zip(
                sample.ids,
                self.router.route(
                    l2_normalize(sample.vectors), self.router.partitions
                ).tolist(),
            )
        )
        probe_ranks = [
            routes[query_id].index(partition)
            for query_id, _, partition in match_partitions.collect()
        ] or [0]
        return np.cumsum(
            np.bincount(probe_ranks, minlength=self.router.partitions)
        ) / len(probe_ranks)

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Find the ``k`` nearest rows in each query's ``probes`` most probable partitions.

        Queries with fewer matches are retried, doubling the probes until ``k`` are found or all rows are searched.

        Returns:
            ``query_id``, 1-based ``rank``, ``vec_id``, and the double-precision cosine similarity as ``score``.
        """
        if min(k, probes) < 1:
            raise ValueError(
                "Ask for one neighbour or more, from one partition or more"
            )
        routed_queries = store(
            self._usable_queries(queries).withColumn("partition", self._routes(probes))
        )
        matches = self._visit(routed_queries, k)
        if probes >= self.router.partitions:
            return matches
        matches = store(matches)
        completed_ids = matches.filter(F.col("rank") == k).select("query_id")
        retry_queries = store(
            routed_queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if retry_queries.isEmpty():
            return matches
        return matches.join(completed_ids, "query_id", "left_semi").unionByName(
            self.search(retry_queries, k, 2 * probes)
        )

    def _visit(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Find the ``k`` nearest rows in the partitions listed in each query's ``partition`` column."""
        queries = routed_queries.withColumn("partition", F.explode("partition"))
        n_row_blocks = self._block_count(self.rows)
        n_query_blocks = self._block_count(queries)
        dimensions = self._dimensions
        group_keys = ["partition", "row_block", "query_block"]

        def hash_to_block(n_blocks: Column) -> Column:
            return F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")

        def explode_blocks(n_blocks: Column) -> Column:
            return F.explode(F.when(n_blocks > 0, F.sequence(F.lit(0), n_blocks - 1)))

        def rerank(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
            return pa.table(
                nearest_in_block(
                    VectorBlock.of(query_block, dimensions),
                    VectorBlock.of(row_block, dimensions),
                    k,
                )
            )

        rows = self.rows.withColumn(
            "row_block", hash_to_block(n_row_blocks)
        ).withColumn("query_block", explode_blocks(n_query_blocks))
        queries = queries.withColumn(
            "query_block", hash_to_block(n_query_blocks)
        ).withColumn("row_block", explode_blocks(n_row_blocks))
        return _top_k_matches(
            rows.groupBy(*group_keys)
            .cogroup(queries.groupBy(*group_keys))
            .applyInArrow(rerank, MATCHES_SCHEMA),
            k,
        )

    def _usable_queries(self, queries: DataFrame) -> DataFrame:
        valid_queries = filter_valid_vectors(queries).filter(
            F.size("embedding") <= self._dimensions
        )
        return valid_queries.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )

    def _sample(self, vectors: DataFrame, row_count: int, limit: int) -> VectorBlock:
        sample = bounded_sample(
            vectors, row_count, limit, seeded_uniform(self._settings.seed, "vec_id")
        )
        return VectorBlock.of(sample.toArrow(), self._dimensions)

    def _routes(self, probes: int) -> Column:
        router, dimensions = self.router, self._dimensions

        @F.arrow_udf("array<int>")
        def route_vectors(vectors: pa.Array) -> pa.Array:
            routes = router.route(l2_normalize(to_matrix(vectors, dimensions)), probes)
            return pa.FixedSizeListArray.from_arrays(
                routes.ravel(), routes.shape[1]
            ).cast(pa.list_(pa.int32()))

        return route_vectors("embedding")

    def _block_count(self, df: DataFrame) -> Column:
        """Return the number of blocks needed to hold the rows of ``df`` in the current row's partition."""
        sizes = dict(df.groupBy("partition").count().collect())
        block_counts = [
            math.ceil(sizes.get(i, 0) / self._settings.block_rows)
            for i in range(self.router.partitions)
        ]
        return F.lit(block_counts)[F.col("partition")]


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Index and search ``embeddings``, using the fewest probes whose measured recall reaches ``recall``."""
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            "Ask for one neighbour or more, and a recall above 0 and up to 1"
        )
    index = PartitionIndex(embeddings, settings)
    return index.search(
        queries,
        k,
        probes=1 + int(np.searchsorted(index.recall_by_probes(queries, k), recall)),
    )
