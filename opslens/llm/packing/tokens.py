"""Tokenize documents and split the token ids into pieces that each fit in a sequence."""

import json
import string
from collections.abc import Iterable
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from opslens.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    ranges,
    iter_text_blocks,
    sanitize_utf8,
)
from opslens.llm.documents import text_or_empty
from opslens.llm.segment_cache import ID_LISTS, SegmentCache
from opslens.llm.vocabularies import broadcast_file, is_plain_byte_bpe

BLOCK_BYTES = 4 * 2**20
SEGMENTS_PER_CALL = 200


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document's full text into ``doc_id, piece, start, length, token_ids`` rows.

    Each text is encoded with a ``tokenizers`` file, without adding special tokens, and ``end_id``
    is appended. Only documents longer than ``capacity`` are split: the first piece holds the
    remainder and the others are full. ``start`` is the piece's token offset within the document,
    and ``token_ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text produces only ``end_id``. Null and duplicate ``doc_id`` values pass
    through. Very long texts are encoded in slices if the tokenizer is a plain byte-level BPE.
    Empty input returns no rows, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return map_batches(
        docs.select(col("doc_id").cast("bigint"), text_or_empty()),
        _tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
        definition=broadcast_file(docs.sparkSession, tokenizer_path),
        capacity=capacity,
        end_id=end_id,
    )


@lru_cache(maxsize=1)
def load_encoder(definition: bytes) -> SegmentCache:
    """Load an encoder from a tokenizer's JSON definition, reusing it and its cache across tasks."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    config = json.loads(definition)
    if not is_plain_byte_bpe(config):
        return SegmentCache(
            np.zeros((256, 256), bool), partial(_encode_each, tokenizer)
        )
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    token_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_bytes[token_id] = len(added_tokens.get(token_id, token))
    cuts = _safe_cuts(added_tokens.values())
    return SegmentCache(cuts, partial(_encode_joined, tokenizer, cuts, token_bytes))


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    decoded_texts = (text.decode(errors="replace") for text in texts.to_pylist())
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return pa.array([encode([text])[0].ids for text in decoded_texts], ID_LISTS)


def _encode_joined(
    tokenizer: Tokenizer,
    safe_cuts: np.ndarray,
    token_bytes: np.ndarray,
    segments: pa.Array,
) -> pa.Array:
    """Encode segments, concatenating them at safe boundaries to reduce per-call overhead."""
    content, offsets = flatten_bytes(segments)
    is_joined = np.pad(safe_cuts[content[offsets[1:-1] - 1], content[offsets[1:-1]]], 1)
    is_joined[::SEGMENTS_PER_CALL] = False
    ids = (
        _encode_each(tokenizer, to_binary_array(content, offsets[~is_joined]))
        .flatten()
        .to_numpy()
    )
    return to_list_array(
        ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
    )


def _safe_cuts(added_tokens: Iterable[bytes]) -> np.ndarray:
    """Return a mask of the byte pairs that the byte-level pre-tokenizer always splits."""
    cuts = np.zeros((256, 256), bool)
    spaces = (character for character in map(chr, range(0x3001)) if character.isspace())
    non_space_end_bytes = sorted(
        set(range(256)) - {space.encode()[-1] for space in spaces}
    )
    cuts[np.ix_(non_space_end_bytes, list(b" \n"))] = True
    alphanumerics = (string.ascii_letters + string.digits).encode()
    cuts[np.ix_(list(alphanumerics), list(string.punctuation.encode()))] = True
    for token in added_tokens:
        for pair in pairwise(token):
            cuts[pair] = False
    return cuts


def _tokenize_and_split(
    batches: Batches, definition: Broadcast, capacity: int, end_id: int
) -> Batches:
    encoder = load_encoder(definition.value)
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        ids, offsets = encoder.encode(sanitize_utf8(block["text"]))
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        rows = np.repeat(np.arange(len(block)), n_pieces)
        piece_indices = ranges(0 * n_pieces, n_pieces)
        stops = doc_lengths[rows] - (n_pieces[rows] - 1 - piece_indices) * capacity
        starts = np.maximum(stops - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": stops - starts,
                "token_ids": to_binary_array(
                    ids.view(np.uint8), 4 * lengths_to_offsets(stops - starts)
                ),
            }
        )
