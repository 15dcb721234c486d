"""Exact nearest-neighbour search by cosine similarity between two blocks of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gaugeline.llm.batches import flatten_lists

MATCHES_SCHEMA = "query_id long, vec_id long, score double"

_MAX_CHUNK_CELLS = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert non-zero vectors to the rows of a zero-padded float64 matrix.

    Each row is scaled by a power of two, which preserves cosine similarity exactly while preventing overflow and
    underflow when squaring.
    """
    values, _, lengths = flatten_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute dot products with a fixed summation order so that identical vectors tie exactly."""
    return sum(a[left_rows] * b[right_rows] for a, b in zip(left.T, right.T))


@dataclass(frozen=True)
class VectorBlock:
    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dimensions: int) -> VectorBlock:
        vectors = to_matrix(batch["embedding"], dimensions)
        all_rows = np.arange(len(batch))
        return cls(
            batch["vec_id"].to_numpy(),
            vectors,
            np.sqrt(_dot_products(vectors, all_rows, vectors, all_rows)),
        )


def nearest_in_block(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest candidates as ``MATCHES_SCHEMA`` rows.

    Self-matches are excluded and ties go to the smaller ID. A matrix product shortlists the candidates within
    rounding tolerance of the top ``k``, and only those are scored exactly.
    """
    pairs = [np.empty((2, 0), np.int64)]
    unit_vectors = l2_normalize(candidates.vectors).T
    chunk_size = max(1, _MAX_CHUNK_CELLS // max(len(candidates.ids), 1))
    for start in range(0, len(queries.ids) if len(candidates.ids) else 0, chunk_size):
        chunk_slice = slice(start, start + chunk_size)
        similarities = l2_normalize(queries.vectors[chunk_slice]) @ unit_vectors
        similarities[queries.ids[chunk_slice, None] == candidates.ids] = -np.inf
        kth_index = max(len(candidates.ids) - k, 0)
        query_rows, candidate_rows = np.nonzero(
            similarities
            > np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
            - _ROUNDING_TOLERANCE
        )
        query_rows += start
        order = np.lexsort(
            (
                candidates.ids[candidate_rows],
                -_cosine_similarities(queries, query_rows, candidates, candidate_rows),
                query_rows,
            )
        )
        is_top_k = (
            np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows) < k
        )
        pairs.append(np.stack([query_rows, candidate_rows[order]])[:, is_top_k])
    query_rows, candidate_rows = np.concatenate(pairs, axis=1)
    scores = _cosine_similarities(queries, query_rows, candidates, candidate_rows)
    return pa.record_batch(
        {
            "query_id": queries.ids[query_rows],
            "vec_id": candidates.ids[candidate_rows],
            "score": scores,
        }
    )


def _cosine_similarities(
    queries: VectorBlock,
    query_rows: np.ndarray,
    candidates: VectorBlock,
    candidate_rows: np.ndarray,
) -> np.ndarray:
    return _dot_products(
        queries.vectors, query_rows, candidates.vectors, candidate_rows
    ) / (queries.norms[query_rows] * candidates.norms[candidate_rows])
