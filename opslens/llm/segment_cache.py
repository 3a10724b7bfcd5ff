"""Segment-level cache that avoids tokenizing the same word repeatedly.

A tokenizer spends most of its time on words it has already seen. Texts are therefore split between
byte pairs where the tokenizer always resets, and each segment's token ids are cached.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opslens.llm.arrays import to_binary_array, flatten_bytes, release_memory

CACHE_BYTES = 32 * 2**20
SLICE_BYTES = 4 * 2**20
SEARCH_BYTES = 2**16
ID_LISTS = pa.list_(pa.int32())


class SegmentCache:
    """Cache for ``encode``, which maps an array of UTF-8 segments to an :data:`ID_LISTS` array.

    ``safe_cuts[a, b]`` is true if splitting between bytes ``a`` and ``b`` preserves the token ids.
    """

    def __init__(
        self, safe_cuts: np.ndarray, encode: Callable[[pa.Array], pa.Array]
    ) -> None:
        self._safe_cuts = safe_cuts.ravel()
        self._encode = encode
        self._segments = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LISTS)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text.

        Large input is processed in slices to keep memory usage close to the size of the ids.
        """
        content, offsets = flatten_bytes(texts)
        if len(content) <= SLICE_BYTES:
            return self._encode_slice(content, offsets)
        parts = []
        id_offsets = np.zeros_like(offsets)
        start = 0
        while start < len(content):
            stop = self._next_cut(
                content, offsets, min(start + SLICE_BYTES, len(content))
            )
            ids, slice_offsets = self._encode_slice(
                content[start:stop], offsets.clip(start, stop) - start
            )
            parts.append(ids)
            id_offsets += slice_offsets
            start = stop
        return np.concatenate(parts), id_offsets

    def _next_cut(
        self, content: np.ndarray, offsets: np.ndarray, min_offset: int
    ) -> int:
        """Return the first safe split point or text boundary at or after ``min_offset``."""
        text_end = offsets[np.searchsorted(offsets, min_offset)]
        for start in range(min_offset, text_end, SEARCH_BYTES):
            is_cut = self._is_safe(
                content[start - 1 : min(start + SEARCH_BYTES, text_end)]
            )
            if is_cut.any():
                return start + int(is_cut.argmax())
        return int(text_end)

    def _is_safe(self, content: np.ndarray) -> np.ndarray:
        return self._safe_cuts[content[:-1].astype(np.uint16) << 8 | content[1:]]

    def _encode_slice(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_cut = np.zeros(len(content) + 1, bool)
        is_cut[1:-1] = self._is_safe(content)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        segments = to_binary_array(content, cuts).dictionary_encode()
        cache_indices = self._places(segments.dictionary)
        id_lists = self._ids.take(cache_indices).take(segments.indices)
        return (
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(cuts, offsets)],
        )

    def _places(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct segment, encoding and inserting cache misses."""
        while self._segments.nbytes + self._ids.nbytes > CACHE_BYTES:
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._segments, self._ids = self._segments.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used] // 2
        cache_indices = self._known_places(segments)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._uses) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(segments.take(misses))]
            )
            self._segments = pa.concat_arrays([self._segments, segments.take(misses)])
            self._uses = np.pad(self._uses, (0, len(misses)))
            # The old buffers are too small to reuse, and the allocator would otherwise retain them.
            release_memory()
        self._uses[cache_indices] += 1
        return cache_indices

    def _known_places(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct segment, or -1 for a cache miss.

        The hash table is built on ``segments`` and probed with the cache entries, because one built
        on the cache would be several times the cache's size.
        """
        matches = pc.index_in(self._segments, segments)
        cache_indices = np.full(len(segments), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return cache_indices
