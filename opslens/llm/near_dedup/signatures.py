"""Shingling, SuperMinHash signatures and LSH banding for near-duplicate detection."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from opslens.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    flatten_bytes,
    to_list_array,
    matrix_to_list_array,
    mix,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    iter_text_blocks,
)

BLOCK_BYTES = 2**19
SIGNATURE_SIZE = 192
SHINGLES_PER_SLICE = 2**17

_UNSET = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle length and maximum false negative rate at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.shingle_words > 0 and self.band_rows):
            raise ValueError("the threshold or the shingle length is out of range")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so comparisons can use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def band_rows(self) -> int:
        """The largest band size within ``miss_rate``; larger bands give fewer false positives."""
        sizes = range(1, SIGNATURE_SIZE + 1)
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (SIGNATURE_SIZE // rows)
            for rows in sizes
        }
        return max(
            (rows for rows in sizes if miss_rates[rows] <= self.miss_rate), default=0
        )

    def links(self, intersections: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return a mask of the set pairs whose Jaccard similarity meets the threshold."""
        ratio = self.ratio
        return (
            intersections * ratio.denominator
            >= (size_sums - intersections) * ratio.numerator
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in 8-byte chunks and return the hashes and the word count of each text."""
    content, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r")))
    is_boundary = np.append(run_start_mask(in_word), True)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    stops = np.flatnonzero(is_boundary[1:] & in_word) + 1

    n_chunks = (stops - starts + 7) // 8
    positions = np.repeat(starts, n_chunks) + 8 * ranges(0 * n_chunks, n_chunks)
    remaining_bytes = (np.repeat(stops, n_chunks) - positions).view(np.uint64)
    chunks = np.ndarray(len(content), "<u8", np.pad(content, (0, 8)), strides=(1,))[
        positions
    ]
    mixed = mix(
        chunks << 64 - 8 * np.minimum(remaining_bytes, 8) ^ mix(remaining_bytes)
    )
    return np.add.reduceat(mixed, lengths_to_offsets(n_chunks)[:-1]), np.diff(
        np.searchsorted(starts, offsets)
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
    hashes, counts = hash_words(texts)
    # Zero-pad each text so that one with too few words still produces a single shingle.
    padded_offsets = lengths_to_offsets(counts + shingle_words - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], counts)] = hashes
    counts = np.maximum(counts - shingle_words + 1, counts > 0)
    starts = ranges(padded_offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    shingles = np.zeros(len(starts), np.uint64)
    for word_index in range(shingle_words):
        shingles = mix(shingles ^ padded[starts + word_index])

    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[offsets[:-1][counts > 0]] = True
    return shingles[is_run_start], lengths_to_offsets(is_run_start)[offsets]


def build_block_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`build_shingle_sets` to a block, in slices if it is one oversized text."""
    content, _ = flatten_bytes(texts)
    if len(content) <= BLOCK_BYTES:
        return build_shingle_sets(texts, shingle_words)
    slices = _iter_overlapping_slices(content.data, shingle_words)
    parts = (pa.array([part]).view(pa.string()) for part in slices)
    shingles = np.concatenate(
        [build_shingle_sets(part, shingle_words)[0] for part in parts]
    )
    shingles.sort()
    distinct = shingles[run_start_mask(shingles)]
    return distinct, np.array([0, len(distinct)])


def super_minhash(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute one signature per set (Ertl, "SuperMinHash", 2017).

    Each element generates its own random permutation of the slots, one Fisher-Yates step at a
    time. The slot at rank j gets the candidate value j + r, with r uniform in [0, 1). An element
    that is the minimum of one slot is thus less likely to be the minimum of another, which lowers
    the variance. A set stops early once all its slots are filled, as later ranks only give larger
    values.
    """
    signatures = np.full((len(offsets) - 1, size), _UNSET, np.uint64)
    set_ids = np.repeat(np.arange(len(signatures)), np.diff(offsets))
    # Entries are stored XORed with their index, so all zeros is the identity permutation.
    permutations = np.zeros(len(elements) * size, np.min_scalar_type(size - 1))
    starts = np.arange(len(elements)) * size
    seeds = elements
    for rank in range(size):
        random = mix(seeds)
        swap_indices = rank + ((random >> 32) * (size - rank) >> 32).view(np.int64)
        slots = permutations[starts + swap_indices] ^ swap_indices
        permutations[starts + swap_indices] = (
            permutations[starts + rank] ^ rank ^ swap_indices
        )
        np.minimum.at(
            signatures.ravel(), set_ids * size + slots, rank << 32 | random & 0xFFFFFFFF
        )
        active = (signatures.max(axis=1) == _UNSET)[set_ids]
        if not active.any():
            break
        set_ids = set_ids[active]
        starts = starts[active]
        seeds = seeds[active] + GOLDEN_GAMMA
    return signatures


def lsh_band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of each signature, seeding the hash with the band index."""
    n_bands = signatures.shape[1] // band_rows
    keys = mix(np.arange(n_bands, dtype=np.uint64))
    for row in range(band_rows):
        keys = mix(keys ^ signatures[:, row * n_bands : (row + 1) * n_bands])
    return keys.view(np.int64)


def sketch_texts(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Replace the ``text`` column with ``n_shingles``, ``set_digest`` and ``bands``."""
    band_rows = similarity.band_rows
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        shingles, offsets = build_block_shingle_sets(
            block["text"], similarity.shingle_words
        )
        digests = [
            xxh3_128_digest(shingles[start:stop]) for start, stop in pairwise(offsets)
        ]
        bands = lsh_band_keys(
            reduce(np.minimum, _partial_signatures(shingles, offsets)), band_rows
        )
        yield (
            block.drop_columns("text")
            .append_column("n_shingles", pa.array(np.diff(offsets)))
            .append_column("set_digest", pa.array(digests, pa.binary()))
            .append_column("bands", matrix_to_list_array(bands))
        )


def shingle_texts(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Replace the ``text`` column with its full set of ``shingles``."""
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        shingles, offsets = build_block_shingle_sets(
            block["text"], similarity.shingle_words
        )
        shingle_sets = to_list_array(shingles.view(np.int64), offsets)
        yield block.drop_columns("text").append_column("shingles", shingle_sets)


def _partial_signatures(
    shingles: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield signatures per slice of shingles. Their element-wise minimum is the full signature."""
    for start in range(0, max(len(shingles), 1), SHINGLES_PER_SLICE):
        part = shingles[start : start + SHINGLES_PER_SLICE]
        yield super_minhash(
            part, np.clip(offsets - start, 0, len(part)), SIGNATURE_SIZE
        )


def _iter_overlapping_slices(text: memoryview, shingle_words: int) -> Iterator[bytes]:
    """Yield slices overlapping by ``shingle_words`` words, so no shingle is lost or truncated."""
    overlap_pattern = re.compile(rb"\s((?:\S++\s++){%d}\S++)" % (shingle_words - 1))
    start = 0
    while overlap := overlap_pattern.search(text, start + BLOCK_BYTES):
        yield bytes(text[start : overlap.end()])
        start = overlap.start(1)
    yield bytes(text[start:])
