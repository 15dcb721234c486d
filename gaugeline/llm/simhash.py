"""Near-duplicate detection with 64-bit SimHash fingerprints of word shingles.

Texts are read once and only their fingerprints are shuffled. Documents with identical fingerprints are collapsed
into one node before the search, so exact duplicates add no search cost. :mod:`gaugeline.llm.hamming` builds the
edges between nodes, and each connected component is a near-duplicate group.

Join hints prevent Spark from broadcasting the document, node and group tables. Spark would estimate their size
from the compressed files, but they are many times larger in memory.

A text shorter than the shingle size forms a single shingle. A null text or one without words has fingerprint zero,
which is matched like any other. A bit set by exactly half of the shingles resolves to 0. Duplicate rows belong to
the same group. A null ``doc_id`` sorts last, and empty input produces an empty result.
"""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from gaugeline.llm.columns import pack_row
from gaugeline.llm.components import connected_components
from gaugeline.llm.hamming import BITS, hamming_edges
from gaugeline.session import distribute_package, store

HASH_SEED = 42

# The largest chunk that cannot overflow a uint16 counter.
_MAX_CHUNK_SHINGLES = 2**16 - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed fingerprint of a UTF-8 text: the bitwise majority of its shingles' XXH64 hashes."""
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    votes = np.zeros(BITS, np.int64)
    for digests in batched(
        map(xxh64_digest, shingles, repeat(HASH_SEED)), _MAX_CHUNK_SHINGLES
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
            -1, BITS
        )
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(digests)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def _row_key() -> Column:
    """Build a key that uses a text hash to distinguish rows with duplicate or null IDs. Sorts by ID, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("lacks_id"), doc_id, F.xxhash64("text").alias("text_hash")
    ).alias("identity")


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    distribute_package(documents.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return store(
        documents.select(
            _row_key(), simhash_udf(F.col("text").cast("binary")).alias("fingerprint")
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest row key (``first``) and its component's ``root``."""
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(hamming_edges(nodes, max_distance))
    nodes = nodes.join(
        components.hint("merge"), F.col("fingerprint") == F.col("node"), "left"
    )
    return nodes.select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def _select_representatives(nodes: DataFrame) -> DataFrame:
    # Materialize the result, because AQE only splits a skewed key when the join shuffles both sides itself.
    return store(nodes.groupBy("root").agg(F.min("first").alias("leader")))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ``doc_id`` in its group)."""
    fingerprints = _compute_fingerprints(documents, shingle_words)
    nodes = _cluster_fingerprints(fingerprints, max_distance)
    groups = nodes.join(_select_representatives(nodes).hint("merge"), "root")
    groups = groups.select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    ).hint("merge")
    return fingerprints.join(groups, "fingerprint").select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` from each near-duplicate group, unchanged.

    Texts are shuffled once. Ties between rows with the same ID and text are broken by a hash of all columns.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    representatives = _select_representatives(
        _cluster_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("leader", "identity")
    duplicate_keys = store(
        fingerprints.groupBy("identity").count().filter("count > 1")
    ).hint("merge")
    keyed_rows = documents.select(pack_row(), _row_key())

    def lookup_rows(keys: DataFrame) -> DataFrame:
        return keyed_rows.join(keys.hint("shuffle_hash"), "identity")

    if duplicate_keys.isEmpty():
        return lookup_rows(representatives).select("row.*")
    unique_rows, duplicate_rows = (
        lookup_rows(store(representatives.join(duplicate_keys, "identity", how)))
        for how in ("left_anti", "left_semi")
    )
    # Group by a column other than the join key so that AQE can split the skew from a heavily duplicated row.
    deduplicated = duplicate_rows.groupBy("root").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_rows.select("row").union(deduplicated.select("row")).select("row.*")
