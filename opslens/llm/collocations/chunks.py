"""Prefix-free parsing on words (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

A *trigger* is a window of words whose hash is divisible by a fixed number. A *chunk* runs from the
start of one trigger to the end of the next, so adjacent chunks overlap by one window. Chunking is
content-defined: a passage produces the same chunks regardless of its position. The *dictionary*
stores each distinct chunk once, along with its frequency in the parse.

A window is one word shorter than the longest phrase. Each phrase is therefore fully contained in
the last chunk that starts at or before it, and is counted only in that chunk.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from opslens.llm.arrays import Batches, flatten_bytes, map_batches, iter_text_blocks
from opslens.llm.words import Words, build_translation_table

# Both sets delimit words. STOPS also mark boundaries that a phrase cannot cross.
GAPS, STOPS = b" \t", b".,;:!?\n\v\f\r"
FOLDING = build_translation_table(GAPS, STOPS)

BLOCK_BYTES = 2**20
MEAN_CHUNK_WORDS = 32


def build_chunk_dictionary(texts: DataFrame, overlap: int) -> DataFrame:
    """Split ``lang, text`` rows into deduplicated ``lang, text, continued, frequency`` chunks.

    The last ``overlap`` words of a ``continued`` chunk belong to the next chunk. Map-side
    aggregation counts duplicates before the shuffle, so frequent chunks do not become hot keys.
    """
    schema = "lang string, text binary, continued boolean"
    chunks = map_batches(texts, parse_texts, schema, overlap=overlap)
    dictionary = chunks.groupBy("text", "lang", "continued").agg(
        count("*").alias("frequency")
    )
    return dictionary.sortWithinPartitions("lang")


def parse_texts(batches: Batches, overlap: int) -> Batches:
    """Split binary texts into chunks, preserving input order."""
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        for texts, has_more in _iter_overlapping_slices(block["text"], overlap):
            words = Words.of(texts, FOLDING)
            triggers = np.flatnonzero(
                words.window_hashes(overlap) % MEAN_CHUNK_WORDS == 0
            )
            in_bounds = triggers + overlap < words.offsets[words.text_of(triggers) + 1]
            bounds = np.union1d(triggers[in_bounds], words.offsets)
            row_indices = words.text_of(bounds[:-1])
            continued = bounds[1:] < words.offsets[row_indices + 1]
            starts = words.edges[2 * bounds[:-1]]
            stops = words.edges[2 * (bounds[1:] + overlap * continued) - 1]
            data = words.content.tobytes()
            chunks = [
                data[span] for span in map(slice, starts.tolist(), stops.tolist())
            ]
            yield pa.record_batch(
                {
                    "lang": block["lang"].take(row_indices),
                    "text": pa.array(chunks, pa.binary()),
                    "continued": continued | has_more,
                }
            )


def _iter_overlapping_slices(
    texts: pa.Array, overlap: int
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield ``(texts, has_more)``, splitting oversized texts with ``overlap`` words of overlap."""
    data, start = flatten_bytes(texts)[0].data, 0
    delims = re.escape(GAPS + STOPS)
    pattern = re.compile(
        b"[%s]((?:[^%s]++[%s]++){%d}[^%s]++)" % (*[delims] * 3, overlap - 1, delims)
    )
    while match := pattern.search(data, start + BLOCK_BYTES):
        yield pa.array([bytes(data[start : match.end(1)])]), True
        start = match.start(1)
    yield pa.array([bytes(data[start:])]) if start else texts, False
