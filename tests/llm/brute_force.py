"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Each entry is (secret kind, regex, capture group of the value, minimum value length).
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words covered by repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, match.start(), match.end())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text: str | None, shingle_size: int = 3) -> int:
    """Return the text's SimHash fingerprint as an unsigned 64-bit integer."""
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, 1))
        if tokens
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    ids = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    edges = (
        (ids[i], ids[j])
        for i, value in enumerate(values)
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ value) <= max_distance)
    )
    return components(ids, edges)


def capped_targets(
    sizes: dict, weights: dict, max_repeats: int = 3, scale: float = 1
) -> dict:
    capped: dict = {}
    while True:
        uncapped = [src for src in sizes if src not in capped]
        budget, total_weight = scale * sum(sizes.values()) - sum(capped.values()), sum(
            weights[src] for src in uncapped
        )
        targets = {
            src: budget * weights[src] / total_weight if total_weight else 0
            for src in uncapped
        }
        newly_capped = {
            src: max_repeats * sizes[src]
            for src in uncapped
            if targets[src] > max_repeats * sizes[src]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def sainte_lague(votes: dict[str, int], total_seats: int) -> Counter:
    """Allocate seats one at a time using the Sainte-Lague method."""
    seats = Counter()
    heap = sorted((-Fraction(count), name) for name, count in votes.items())
    for _ in range(total_seats):
        name = heap[0][1]
        seats[name] += 1
        heapq.heapreplace(heap, (-Fraction(votes[name], 2 * seats[name] + 1), name))
    return seats


def best_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    """Return the sorted bin loads from best-fit decreasing bin packing."""
    loads: list[int] = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def optimal_bin_count(sizes: Iterable[int], capacity: int) -> int:
    """Return the minimum number of bins, found by exhaustive search."""
    states = {()}
    for size in sizes:
        candidates = {
            (*loads[:i], loads[i] + size, *loads[i + 1 :])
            for loads in states
            for i in range(len(loads))
        }
        candidates |= {(*loads, size) for loads in states}
        states = {
            tuple(sorted(loads)) for loads in candidates if max(loads) <= capacity
        }
    return min(map(len, states))


def split_into_chunks(
    token_ids: list[int], capacity: int
) -> list[tuple[int, int, bytes]]:
    """Append a 0 terminator, split from the end, and return each chunk's start, length and bytes."""
    token_ids = [*token_ids, 0]
    bounds = [
        (max(end - capacity, 0), end) for end in range(len(token_ids), 0, -capacity)
    ][::-1]
    return [
        (start, end - start, np.array(token_ids[start:end], "<u4").tobytes())
        for start, end in bounds
    ]


def nearest(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    query_vec = np.array(vectors[query_id], float)
    cosines = (matrix * query_vec).sum(axis=1) / np.sqrt(
        (matrix * matrix).sum(axis=1) * (query_vec * query_vec).sum()
    )
    return [
        (int(ids[i]), float(cosines[i]))
        for i in np.lexsort((ids, -cosines))
        if ids[i] != query_id
    ][:k]
