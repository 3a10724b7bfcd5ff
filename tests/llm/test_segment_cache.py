"""Tests for the memory overhead of the tokenized segment cache."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from opslens.llm import segment_cache
from opslens.llm.arrays import matrix_to_list_array
from opslens.llm.segment_cache import SegmentCache

# Defined at module level because a memory pool must outlive all of its allocations.
TRACKING_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())
NO_SPLIT_POINTS = np.zeros((256, 256), bool)


def spelled_numbers(segments):
    return matrix_to_list_array(
        segments.cast(pa.string()).cast(pa.int32()).to_numpy()[:, None]
    )


def encoded(cache, numbers):
    return cache.encode(pa.array(numbers).cast(pa.string()))[0].tolist()


def test_lookup_peak_memory_is_below_cache_size():
    mock_encode = Mock(wraps=spelled_numbers)
    count = 200_000
    cache = SegmentCache(NO_SPLIT_POINTS, mock_encode)
    original_pool = pa.default_memory_pool()
    encoded(cache, range(count))
    pa.set_memory_pool(TRACKING_MEMORY_POOL)
    try:
        assert encoded(cache, [count - 1, 0, 7, 0]) == [count - 1, 0, 7, 0]
    finally:
        pa.set_memory_pool(original_pool)
    assert mock_encode.call_count == 1
    assert 0 < TRACKING_MEMORY_POOL.max_memory() < 8 * count


def test_releases_memory_whenever_cache_grows(monkeypatch):
    monkeypatch.setattr(segment_cache, "release_memory", mock_release := Mock())
    cache = SegmentCache(NO_SPLIT_POINTS, spelled_numbers)
    for numbers in ([1, 2], [2, 1], [3, 1, 4]):
        assert encoded(cache, numbers) == numbers
    assert mock_release.call_count == 2
