"""Token counting over text chunks that are processed in parallel and combined by a prefix scan.

A task's texts are concatenated and split into fixed-size chunks, regardless of word boundaries.
Each chunk gets a *state map* from its possible entry states to the resulting exit state and token
count. Map composition is associative, so a scan of logarithmic depth yields the cumulative count
before every chunk (Ladner and Fischer, "Parallel prefix computation", 1980).
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from opslens.llm.arrays import (
    Batches,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    ranges,
    iter_text_blocks,
)
from opslens.llm.documents import text_or_empty
from opslens.llm.token_counts.automata import load_automata
from opslens.llm.token_counts.transducer import (
    END_OF_TEXT,
    START_STATE,
    CountingTransducer,
)
from opslens.llm.vocabularies import broadcast_file

BLOCK_BYTES = 4 * 2**20
CHUNK_SYMBOLS = 128
CHUNKS_PER_SCAN = 4096
LOOKBACK_SYMBOLS = 16

_STATE_BITS = 32


class StateMaps(NamedTuple):
    """``entry, exit, count`` rows sorted by entry. Entries and exits pack a chunk id and a state."""

    entries: np.ndarray
    exits: np.ndarray
    counts: np.ndarray


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for the full text of every row, without a shuffle.

    The counts match the ``tokenizers`` library for a byte-level BPE file, without added special
    tokens, truncation or padding. A special token that appears in the text counts as one token.

    Null text is treated as empty and has no tokens. Null and duplicate ids are preserved. Empty
    input returns no rows, and other columns are ignored.
    """
    definition = broadcast_file(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_batches(texts, _count_batches, schema, definition=definition)


def count_tokens_per_text(
    transducer: CountingTransducer, texts: list[str]
) -> np.ndarray:
    """Return the token count of each text, padding its last chunk with ``END_OF_TEXT``."""
    chunk_counts = np.array(
        [len(text) // CHUNK_SYMBOLS + 1 for text in texts], np.int64
    )
    chunk_offsets = lengths_to_offsets(chunk_counts)
    chunks = np.full((chunk_offsets[-1], CHUNK_SYMBOLS), END_OF_TEXT, np.int32)
    for text, start in zip(texts, chunk_offsets, strict=False):
        chunks[start:].ravel()[: len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<i4"
        )

    state = START_STATE
    totals = [np.zeros(1, np.int64)]
    for start in range(0, len(chunks), CHUNKS_PER_SCAN):
        batch = chunks[start : start + CHUNKS_PER_SCAN]
        state = transducer.make_room(state)
        batch_totals, state = prefix_scan(
            build_state_maps(transducer, batch, state), len(batch)
        )
        totals.append(totals[-1][-1] + batch_totals)
    return np.diff(np.concatenate(totals)[chunk_offsets])


def build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> StateMaps:
    """Build state maps for consecutive chunks, each covering all exit states of the previous one.

    The transducer synchronizes quickly, so a short lookback almost always predicts a chunk's entry
    state. When it does not, as in a long run of one letter, the missing states are added to all
    chunks with the same prediction until none is missing. Mispredictions only affect performance.
    """
    predictions, _ = transducer.run(
        np.full(len(chunks), START_STATE), chunks[:, -LOOKBACK_SYMBOLS:]
    )
    predictions = predictions[:-1]
    sort_order = np.argsort(predictions, kind="stable")
    pending = np.arange(len(chunks)) << _STATE_BITS | np.append(
        initial_state, predictions
    )
    transitions = np.empty((3, 0), np.int64)
    while len(pending):
        chunk_ids, states = np.divmod(pending, 2**_STATE_BITS)
        states, counts = transducer.run(states, chunks[chunk_ids])
        exits = (chunk_ids + 1) << _STATE_BITS | states
        transitions = np.hstack([transitions, [pending, exits, counts]])

        missing = np.setdiff1d(exits[chunk_ids + 1 < len(chunks)], transitions[0])
        chunk_ids, states = np.divmod(missing, 2**_STATE_BITS)
        mispredicted, states = np.unique([predictions[chunk_ids - 1], states], axis=1)
        low, high = (
            np.searchsorted(predictions, mispredicted, side, sort_order)
            for side in ("left", "right")
        )
        affected_ids = sort_order[ranges(low, high - low)] + 1
        pending = np.setdiff1d(
            affected_ids << _STATE_BITS | np.repeat(states, high - low), transitions[0]
        )
    return StateMaps(*transitions[:, np.argsort(transitions[0])])


def prefix_scan(maps: StateMaps, num_chunks: int) -> tuple[np.ndarray, int]:
    """Return the cumulative token count at the end of each chunk, and the final state.

    Each iteration composes every map with its successor, doubling the number of chunks it spans.
    """
    sentinel = len(maps.entries)
    successors = np.append(np.searchsorted(maps.entries, maps.exits), sentinel)
    span_counts = np.append(maps.counts, 0)
    path, prefix_sums = np.zeros((2, 1), np.int64)
    while len(path) < num_chunks:
        path, prefix_sums = np.append(path, successors[path]), np.append(
            prefix_sums, prefix_sums + span_counts[path]
        )
        successors, span_counts = (
            successors[successors],
            span_counts + span_counts[successors],
        )
    path = path[:num_chunks]
    prefix_sums = prefix_sums[:num_chunks]
    return prefix_sums + maps.counts[path], int(maps.exits[path[-1]] % 2**_STATE_BITS)


@lru_cache(maxsize=1)
def _load_transducer(definition: bytes) -> CountingTransducer:
    """Load the transducer, caching it and its compiled transitions across tasks."""
    return CountingTransducer(*load_automata(definition))


def _count_batches(batches: Batches, definition: Broadcast) -> Batches:
    transducer = _load_transducer(definition.value)
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        texts = [text.decode(errors="replace") for text in block["text"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(flatten_bytes(block["text"])[1]),
                "n_tokens": count_tokens_per_text(transducer, texts),
            }
        )
