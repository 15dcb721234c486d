"""Bin packing planned from a histogram of item sizes.

Sizes are integers up to the capacity, so the running time and plan size are bounded by the capacity, regardless
of the number of items. A histogram is an array whose element ``s`` is the number of items of size ``s``.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BinGroup:
    """A group of ``count`` bins with identical ``contents``, given as ``(size, items per bin)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    count: int


def find_dominant_set(histogram: np.ndarray, free_space: int) -> tuple[int, ...] | None:
    """Return up to two sizes that provably fill ``free_space`` best, or None if dominance cannot be proven.

    Set A dominates set B if B's items can be partitioned into groups that each fit into a distinct item of A. Some
    optimal packing then uses A (Martello and Toth, 1990). ``histogram`` counts the available items.
    """
    feasible_sizes = np.flatnonzero(histogram[: free_space + 1])
    if not len(feasible_sizes):
        return ()
    largest = int(feasible_sizes[-1])
    if largest == free_space:
        return (largest,)
    items = np.repeat(feasible_sizes, np.minimum(histogram[feasible_sizes], 3))
    if len(items) >= 3 and items[:3].sum() <= free_space:
        return None
    # At most two items fit, so the only candidates pair each item with the largest preceding item that also fits.
    partner_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, side="right"),
            np.arange(len(items)),
        )
        - 1
    )
    partner_sizes = np.where(partner_indices >= 0, items[partner_indices], 0)
    is_dominated = items + partner_sizes <= largest
    if is_dominated.all():
        return (largest,)
    return (
        (largest, int(partner_sizes[-1]))
        if (is_dominated | (partner_sizes <= partner_sizes[-1])).all()
        else None
    )


def reduce_by_dominance(
    histogram: np.ndarray, capacity: int
) -> tuple[list[BinGroup], np.ndarray]:
    """Return bins that can be fixed without losing optimality, largest item first, and the remaining histogram."""
    fixed_bins, remaining = [], histogram.copy()
    for size in np.flatnonzero(histogram)[::-1].tolist():
        while remaining[size]:
            remaining[size] -= 1
            dominant_set = find_dominant_set(remaining, capacity - size)
            remaining[size] += 1
            if dominant_set is None:
                break
            # Removing items adds no new candidates, so the set stays dominant for as long as it can be formed.
            contents = tuple(Counter((size, *dominant_set)).items())
            num_bins = min(
                int(remaining[item_size]) // items_per_bin
                for item_size, items_per_bin in contents
            )
            for item_size, items_per_bin in contents:
                remaining[item_size] -= items_per_bin * num_bins
            fixed_bins.append(BinGroup(contents, num_bins))
    return fixed_bins, remaining


def best_fit_decreasing(histogram: np.ndarray, capacity: int) -> list[BinGroup]:
    """Place each item, largest first, in the fullest bin it fits. Identical bins are filled in one step."""

    def get_free_space(entry: tuple[int, BinGroup]) -> int:
        return entry[0]

    sorted_groups: list[tuple[int, BinGroup]] = []
    for size in np.flatnonzero(histogram)[::-1].tolist():
        num_remaining = int(histogram[size])
        while num_remaining:
            index = bisect_left(sorted_groups, size, key=get_free_space)
            fits_open_bin = index < len(sorted_groups)
            free_space, group = (
                sorted_groups.pop(index)
                if fits_open_bin
                else (capacity, BinGroup((), num_remaining))
            )
            # A bin that receives an item remains the best fit for the next one until it runs out of space.
            items_per_bin = min(free_space // size, num_remaining)
            num_filled = min(group.count, num_remaining // items_per_bin)
            insort(
                sorted_groups,
                (
                    free_space - items_per_bin * size,
                    BinGroup((*group.contents, (size, items_per_bin)), num_filled),
                ),
                key=get_free_space,
            )
            if fits_open_bin and num_filled < group.count:
                insort(
                    sorted_groups,
                    (free_space, BinGroup(group.contents, group.count - num_filled)),
                    key=get_free_space,
                )
            num_remaining -= items_per_bin * num_filled
    return [group for _, group in sorted_groups]


def plan_bins(histogram: np.ndarray, capacity: int) -> list[BinGroup]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)
