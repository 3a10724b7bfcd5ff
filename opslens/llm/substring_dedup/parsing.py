"""Prefix-free parsing (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

A *trigger* is a byte window whose minimum rolling hash is at its first or last position. This
depends only on the window's content and bounds the gap between consecutive triggers. A *phrase*
runs from the start of one trigger (or of the text) to the end of the next trigger (or of the text).
Its *head* is its length minus the trigger length. Phrase suffixes that start before their closing
trigger form a prefix-free set, because each ends with a trigger and has none in its interior.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from opslens.llm.arrays import (
    Batches,
    flatten_bytes,
    mix,
    run_start_mask,
    iter_text_blocks,
)
from opslens.llm.documents import ROW_KEY

HASHED_BYTES = 8
HASH_BASE = np.uint32(0x9E3779B1)
SLICE_BYTES = 2**17
BLOCK_BYTES = 2**21
ROWS_PER_BATCH = 2**15
TRIGGERS_PER_CHUNK = 2**19


@dataclass(frozen=True)
class ParseConfig:
    """Parsing parameters derived from ``min_bytes``.

    They ensure that every substring of ``min_bytes`` contains the rest of the phrase it starts in.
    """

    min_bytes: int

    def __post_init__(self) -> None:
        if self.max_head < 1:
            raise ValueError(f"min_bytes must be at least {HASHED_BYTES + 2}")

    @property
    def max_head(self) -> int:
        """Maximum distance between the starts of consecutive triggers."""
        return (self.min_bytes - HASHED_BYTES) // 2

    @property
    def trigger_bytes(self) -> int:
        """Trigger length in bytes."""
        return self.max_head + HASHED_BYTES

    @property
    def reach(self) -> int:
        """Maximum bytes that a ``min_bytes`` substring starting before a trigger extends past it."""
        return self.min_bytes - self.trigger_bytes - 1


def find_triggers(content: np.ndarray, geometry: ParseConfig) -> np.ndarray:
    """Return the start offsets of all triggers in a byte array."""
    if len(content) < geometry.trigger_bytes:
        return np.empty(0, np.int64)
    hashes = np.zeros(len(content) - HASHED_BYTES + 1, np.uint32)
    for shift in range(HASHED_BYTES):
        hashes += content[shift : shift + len(hashes)]
        hashes *= HASH_BASE
    minima, window_size = hashes, 1
    while step := min(window_size, geometry.max_head + 1 - window_size):
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return np.flatnonzero(
        (hashes[: len(minima)] == minima) | (hashes[geometry.max_head :] == minima)
    )


def list_triggers(batches: Batches, geometry: ParseConfig) -> Batches:
    """Yield each trigger's row key, offset ``at``, fingerprint ``mark`` and ``recurs`` flag.

    ``recurs`` flags triggers that repeat within an input chunk. Only the first occurrence in each
    chunk keeps its fingerprint. The rest are salted, so frequent triggers do not skew ``mark``.
    """
    chunk, n_triggers = [], 0
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        content, offsets = flatten_bytes(block["text"])
        for positions in _iter_batches(_find_text_triggers(content, offsets, geometry)):
            triggers = _iter_byte_slices(
                content, positions, positions + geometry.trigger_bytes
            )
            fingerprints = np.fromiter(
                map(xxh3_64_intdigest, triggers), np.uint64, len(positions)
            )
            chunk.append(
                pa.record_batch(
                    _build_position_columns(block, offsets, positions)
                    | {"mark": fingerprints}
                )
            )
            n_triggers += len(positions)
            if n_triggers >= TRIGGERS_PER_CHUNK:
                yield _flag_recurring_fingerprints(pa.concat_batches(chunk))
                chunk, n_triggers = [], 0
    if n_triggers:
        yield _flag_recurring_fingerprints(pa.concat_batches(chunk))


def cut_phrases(batches: Batches, geometry: ParseConfig) -> Batches:
    """Yield ``copy, at, content`` for the phrases on either side of each offset in ``triggers``."""
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        content, offsets = flatten_bytes(block["text"])
        bounds = np.union1d(_find_text_triggers(content, offsets, geometry), offsets)
        trigger_offsets = block["triggers"].flatten().to_numpy()
        text_starts = np.repeat(offsets[:-1], block["triggers"].value_lengths())
        next_indices = np.searchsorted(bounds, text_starts + trigger_offsets)
        for indices in _iter_batches(
            np.union1d(next_indices, next_indices[trigger_offsets > 0] - 1)
        ):
            starts = bounds[indices]
            rows = np.searchsorted(offsets, starts, "right") - 1
            stops = np.minimum(
                bounds[indices + 1] + geometry.trigger_bytes, offsets[rows + 1]
            )
            phrases = pa.array(
                map(bytes, _iter_byte_slices(content, starts, stops)), pa.binary()
            )
            columns = {"copy": block["copy"].take(rows), "content": phrases}
            yield pa.record_batch(
                _build_position_columns(block, offsets, starts) | columns
            )


def _find_text_triggers(
    content: np.ndarray, offsets: np.ndarray, geometry: ParseConfig
) -> np.ndarray:
    """Return trigger offsets in concatenated texts, excluding any that cross a text boundary."""
    width = SLICE_BYTES + geometry.trigger_bytes - 1
    slice_starts = range(0, len(content), SLICE_BYTES)
    positions = np.concatenate(
        [
            start + find_triggers(content[start : start + width], geometry)
            for start in slice_starts
        ]
    )
    text_ends = offsets[np.searchsorted(offsets, positions, "right")]
    return positions[positions + geometry.trigger_bytes <= text_ends]


def _flag_recurring_fingerprints(triggers: pa.RecordBatch) -> pa.RecordBatch:
    fingerprints = triggers["mark"].to_numpy().copy()
    order = np.argsort(fingerprints, kind="stable")
    is_duplicate = ~run_start_mask(fingerprints[order])
    recurs = np.empty(len(fingerprints), bool)
    recurs[order] = is_duplicate | np.roll(is_duplicate, -1)
    fingerprints[order[is_duplicate]] ^= mix(order[is_duplicate].view(np.uint64))
    position_columns = {name: triggers[name] for name in (*ROW_KEY, "at")}
    return pa.record_batch(
        position_columns | {"mark": fingerprints.view(np.int64), "recurs": recurs}
    )


def _build_position_columns(
    block: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> dict:
    rows = np.searchsorted(offsets, positions, "right") - 1
    keys = {name: block[name].take(rows) for name in ROW_KEY}
    return keys | {"at": (positions - offsets[rows]).astype(np.int32)}


def _iter_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[i : i + ROWS_PER_BATCH] for i in range(0, len(values), ROWS_PER_BATCH)
    )


def _iter_byte_slices(
    content: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[memoryview]:
    return map(content.data.__getitem__, map(slice, starts.tolist(), stops.tolist()))
