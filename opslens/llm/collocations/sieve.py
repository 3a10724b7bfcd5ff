"""A blocked Bloom filter of frequent phrases, with all bits of a phrase in one 64-bit slot.

The filter has no false negatives. It grows with the number of phrases up to a fixed size. Beyond
that, the false positive rate rises, which increases run time but does not affect results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from opslens.llm.arrays import Batches, map_batches
from opslens.llm.collocations.chunks import FOLDING
from opslens.llm.words import Words

PHRASES_PER_SLOT = 4

# Cap the filter at 32 MiB, since it is collected to the driver and broadcast.
MAX_SLOTS = 2**22


def build_bloom_filter(phrases: DataFrame, count: int, length: int) -> np.ndarray:
    """Build a Bloom filter from a DataFrame of ``count`` phrases of ``length`` words each."""
    bloom = np.zeros(min(count // PHRASES_PER_SLOT + 1, MAX_SLOTS), np.uint64)
    masks = map_batches(
        phrases.select(col("phrase").cast("binary")),
        _compute_bloom_bits,
        "slot int, bits bigint",
        length=length,
        size=len(bloom),
    )
    merged_masks = masks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    bloom[merged_masks["slot"].to_numpy()] = (
        merged_masks["bits"].to_numpy().view(np.uint64)
    )
    return bloom


def might_contain(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each window hash for membership in the Bloom filter. False positives are possible."""
    slots, masks = _bloom_slots_and_masks(hashes, len(sieve))
    return sieve[slots] & masks == masks


def _bloom_slots_and_masks(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = (
        1 << (hashes >> 8 & 63) | 1 << (hashes >> 16 & 63) | 1 << (hashes >> 24 & 63)
    )
    return ((hashes >> 32) * size >> 32).view(np.int64), masks


def _compute_bloom_bits(batches: Batches, length: int, size: int) -> Batches:
    for batch in batches:
        hashes = Words.of(batch["phrase"], FOLDING).window_hashes(length)[::length]
        slots, masks = _bloom_slots_and_masks(hashes, size)
        yield pa.record_batch(
            {"slot": slots.astype(np.int32), "bits": masks.view(np.int64)}
        )
