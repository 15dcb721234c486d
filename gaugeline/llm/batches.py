"""NumPy helpers for processing Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_CHUNK_BYTES = 1 << 18


def slices_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``budget``. An item over budget gets its own slice."""
    cumulative_costs = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs,
                    cumulative_costs[start] - costs[start] + budget,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_chunks(
    batches: Iterator[pa.RecordBatch], budget: int = _MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``budget`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        for chunk_slice in slices_by_cost(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1, budget
        ):
            yield batch[chunk_slice]


def ragged_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each pair from ``starts`` and ``counts``."""
    ends = np.cumsum(counts, dtype=np.int64)
    return np.repeat(starts - (ends - counts), counts) + np.arange(
        counts.sum(dtype=np.int64)
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, along with the start offset and length of each list."""
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), np.cumsum(lengths) - lengths, lengths


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes unsigned 64-bit values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
