"""Verify LSH candidates against their full shingle sets, in groups of bounded size."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode

from opslens.llm.arrays import Batches, map_batches, iter_sorted_groups
from opslens.llm.documents import get_shuffle_partitions
from opslens.llm.near_dedup.signatures import SimilarityConfig

LINKS_PER_BATCH = 2**16


def verify(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified ``node, other`` edges between labels, limited to a spanning forest per part.

    ``seats`` assigns each ``node`` of a ``cluster`` to a list of ``parts``. Nodes with the same
    ``label`` are already known to be connected. Two nodes in a part are compared only if at least
    one has ``is_probe`` set.
    """
    candidates = (
        seats.join(sets, "node").withColumn("part", explode("parts")).drop("parts")
    )
    partitioned = candidates.repartition(
        get_shuffle_partitions(seats.sparkSession), "cluster", "part"
    )
    ordered = partitioned.sortWithinPartitions(
        "cluster", "part", desc("is_probe"), "node"
    )
    return map_batches(
        ordered, _verify_parts, "node bigint, other bigint", similarity=similarity
    )


def _verify_parts(batches: Batches, similarity: SimilarityConfig) -> Batches:
    parts = (
        pa.concat_batches(list(group))
        for _, group in iter_sorted_groups(batches, "cluster", "part")
    )
    edges = (edge for part in parts for edge in _find_spanning_links(part, similarity))
    for edge_batch in batched(edges, LINKS_PER_BATCH):
        yield pa.record_batch(
            list(np.array(edge_batch).T.copy()), names=["node", "other"]
        )


def _find_spanning_links(
    part: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges for similar rows that share a band, skipping pairs that are already connected."""
    labels, roots = np.unique(part["label"].to_numpy(), return_inverse=True)
    bands = part["bands"].flatten().to_numpy().reshape(len(part), -1)
    sizes = part["shingles"].value_lengths().to_numpy().astype(np.int64)
    bitmaps = _build_shingle_bitmaps(part["shingles"].flatten().to_numpy(), sizes)
    for row in range(min(part["is_probe"].true_count, len(part) - 1)):
        candidates = row + np.flatnonzero(roots[row:] != roots[row])
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        nonzero_words = np.flatnonzero(bitmaps[row])
        common_bits = (
            bitmaps[np.ix_(candidates, nonzero_words)] & bitmaps[row, nonzero_words]
        )
        intersections = np.bitwise_count(common_bits).sum(axis=1, dtype=np.int64)
        matched_roots = np.unique(
            roots[
                candidates[
                    similarity.links(intersections, sizes[candidates] + sizes[row])
                ]
            ]
        )
        yield from ((labels[roots[row]], label) for label in labels[matched_roots])
        roots[np.isin(roots, matched_roots)] = roots[row]


def _build_shingle_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitmap, with one bit per shingle that occurs in more than one set."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    bit_indices = np.cumsum(counts > 1)
    is_shared = counts[inverse] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bits = bit_indices[inverse[is_shared]]
    bitmaps = np.zeros((len(sizes), bit_indices[-1] // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bits % 64).astype(np.uint64)
    np.add.at(bitmaps.ravel(), rows * bitmaps.shape[1] + bits // 64, masks)
    return bitmaps
