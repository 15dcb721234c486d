"""Learn a partitioning of vector space from a sample (Dong et al., "Learning Space Partitions", 2020).

The sample's k-NN graph is split into balanced partitions with few edges between them. A softmax classifier is then
trained to predict the partitions of a vector's neighbours, which extends the partitioning to all vectors and ranks
the partitions for a query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gaugeline.llm.fitting import Adam

_BATCH_ROWS = 256
_WALK_STEPS = 60
_FIT_STEPS = 60


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each unit vector's ``degree`` nearest neighbours, excluding itself."""
    batches = []
    for start in range(0, len(vectors), _BATCH_ROWS):
        distances = -(vectors[start : start + _BATCH_ROWS] @ vectors.T)
        np.fill_diagonal(distances[:, start:], np.inf)
        batches.append(
            np.argpartition(distances, degree - 1, axis=1)[:, :degree].copy()
        )
    return np.concatenate(batches)


def partition_graph(
    src: np.ndarray,
    dst: np.ndarray,
    n_nodes: int,
    n_parts: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign nodes to equal-sized partitions by recursive spectral bisection of the edges from ``src`` to ``dst``.

    Random values that are repeatedly averaged along the edges converge most slowly across the sparsest cut, so
    splitting the nodes by value finds that cut.
    """
    labels = np.zeros(n_nodes, np.int64)
    if n_parts == 1:
        return labels
    tails = np.concatenate([src, dst, np.arange(n_nodes)])
    heads = np.concatenate([dst, src, np.arange(n_nodes)])
    degrees = np.bincount(tails)
    values = rng.normal(size=n_nodes)
    for _ in range(_WALK_STEPS):
        values = np.bincount(tails, values[heads]) / degrees
        values -= np.average(values, weights=degrees)
    n_lower_parts = n_parts // 2
    lower, upper = np.split(
        np.argsort(values, kind="stable"), [n_nodes * n_lower_parts // n_parts]
    )
    for members, first_label, n_subparts in (
        (lower, 0, n_lower_parts),
        (upper, n_lower_parts, n_parts - n_lower_parts),
    ):
        local_ids = np.full(n_nodes, -1)
        local_ids[members] = np.arange(len(members))
        in_subgraph = (local_ids[src] >= 0) & (local_ids[dst] >= 0)
        subgraph_edges = local_ids[src[in_subgraph]], local_ids[dst[in_subgraph]]
        labels[members] = first_label + partition_graph(
            *subgraph_edges, len(members), n_subparts, rng
        )
    return labels


@dataclass(frozen=True)
class Router:
    weights: np.ndarray
    biases: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.biases)

    def route(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the top ``probes`` partitions for each unit vector, most probable first."""
        return np.argsort(
            -(vectors @ self.weights + self.biases), axis=1, kind="stable"
        )[:, :probes].astype(np.int32)

    @classmethod
    def fit(
        cls, vectors: np.ndarray, n_partitions: int, degree: int, seed: int
    ) -> Router:
        """Fit on a sample of unit vectors, reducing ``n_partitions`` if each would get ``degree`` vectors or fewer."""
        vectors = np.unique(vectors.astype(np.float32), axis=0)
        n_partitions = max(1, min(n_partitions, len(vectors) // (degree + 1)))
        biases = np.zeros(n_partitions, np.float32)
        if n_partitions == 1:
            return cls(np.zeros((vectors.shape[1], 1), np.float32), biases)
        graph = neighbour_graph(vectors, degree)
        node_ids = np.arange(len(vectors))
        labels = partition_graph(
            node_ids.repeat(degree),
            graph.ravel(),
            len(vectors),
            n_partitions,
            np.random.default_rng(seed),
        )
        targets = np.zeros((len(vectors), n_partitions), np.float32)
        np.add.at(
            targets,
            (node_ids[:, None], labels[np.column_stack([node_ids, graph])]),
            1 / (degree + 1),
        )

        # Centre and rescale the inputs so that the classifier can separate nearly parallel vectors.
        centroid = vectors.mean(axis=0)
        scale = max(float(np.linalg.norm(vectors - centroid, axis=1).mean()), 1e-6)
        inputs = (vectors - centroid) / scale
        weights = np.zeros((vectors.shape[1], n_partitions), np.float32)
        optimiser = Adam([weights, biases])
        for step in range(_FIT_STEPS):
            logits = inputs @ weights + biases
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            grad_logits = (
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
            ) / len(vectors)
            optimiser.step(
                [inputs.T @ grad_logits, grad_logits.sum(axis=0)],
                0.3 * (1 - step / _FIT_STEPS),
            )
        return cls(weights / scale, biases - centroid @ weights / scale)
