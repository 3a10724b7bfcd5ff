"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opslens.workspace import ship_package

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def map_batches(
    frame: DataFrame, task: Callable, schema: str, **arguments
) -> DataFrame:
    """Run ``task(batches, **arguments)`` on the Arrow batches of every partition."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(partial(_run_task, partial(task, **arguments)), schema)


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    # Releasing the system pool trims the C heap, which NumPy and the tokenizers also use.
    pa.system_memory_pool().release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def common_prefix_lengths(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length for each pair of adjacent segments."""
    lengths = np.diff(offsets)
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    idx = ranges(offsets[:-2], min_lengths)
    bounds = lengths_to_offsets(min_lengths)
    mismatches = np.flatnonzero(
        values[idx] != values[idx + np.repeat(lengths[:-1], min_lengths)]
    )
    first_mismatches = np.append(mismatches, bounds[-1])[
        np.searchsorted(mismatches, bounds[:-1])
    ]
    return np.minimum(first_mismatches - bounds[:-1], min_lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a non-null string or binary array, plus its offsets."""
    _, offsets, data = values.buffers()
    is_large = values.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences, which Spark allows in strings, with U+FFFD."""
    binary_values = texts.cast(pa.binary())
    try:
        return binary_values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in binary_values.to_pylist()]
        )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def iter_row_blocks(batches: Batches, max_rows: int) -> Batches:
    """Yield batch slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def iter_text_blocks(batches: Batches, max_bytes: int, max_rows: int = 4096) -> Batches:
    """Yield slices capped by row count and ``text`` bytes. An oversized row gets its own slice."""
    for batch in batches:
        _, offsets = flatten_bytes(batch["text"])
        start = 0
        while start < len(batch):
            num_fitting = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(num_fitting, 1, max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def iter_sorted_groups(batches: Batches, *keys: str) -> Iterator[tuple[tuple, Batches]]:
    """Group consecutive rows by key, yielding the key values and an iterator of batch slices."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            starts = np.flatnonzero(
                np.logical_or.reduce([run_start_mask(key) for key in columns])
            )
            for start, stop in pairwise([*starts, len(batch)]):
                yield tuple(key[start] for key in columns), batch.slice(
                    start, stop - start
                )

    for key_values, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key_values, map(itemgetter(1), group)


def _run_task(task: Callable[[Batches], Batches], batches: Batches) -> Batches:
    yield from task(batches)
    release_memory()
