"""Encode DataFrames of text to SentencePiece ids and decode them again, without a shuffle.

All three transforms pass null and duplicate ``doc_id`` values through, return no rows for empty
input, and ignore other columns. Very long texts are processed in slices; only the results are held
in full. The ``sentencepiece`` library applies the model's normalisation rules.
"""

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from opslens.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    iter_row_blocks,
    iter_text_blocks,
    sanitize_utf8,
)
from opslens.llm.documents import text_or_empty
from opslens.llm.pieces.model import PieceType, SentencePieceModel
from opslens.llm.pieces.viterbi import StreamingViterbi
from opslens.llm.segment_cache import SegmentCache
from opslens.llm.vocabularies import broadcast_file

BLOCK_BYTES = 2 * 2**20
BLOCK_ROWS = 512
CHARACTERS_PER_CALL = 2**18
IDS_PER_SLICE = 2**20

# Matches the last character before a single space between words. Splitting here is safe because
# the text that follows is normalised independently of what precedes it.
_SEAM = re.compile(r"\w(?= \w)")


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row's full ``text`` and return ``doc_id, ids``, without BOS or EOS ids.

    A null or empty text has no ids. Out-of-vocabulary characters use byte fallback, or the unknown
    id if the model has no byte pieces. Ties between paths are broken by the longer last piece.
    """
    return _map_with_model(
        docs.select("doc_id", text_or_empty()), _encode, "ids array<int>", model_path
    )


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id, text``.

    A null list is treated as empty. Control ids produce no text, null and out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = coalesce(col("ids").try_cast("array<int>"), array()).alias("ids")
    return _map_with_model(
        encoded.select("doc_id", ids), _decode_batches, "text string", model_path
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id, ids, decoded, is_exact``.

    ``is_exact`` is false if normalisation changed the text, or if the text contains U+2581, which
    decodes as a space.
    """
    output_schema = "ids array<int>, decoded string, is_exact boolean"
    return _map_with_model(
        docs.select("doc_id", text_or_empty()),
        _round_trip_batches,
        output_schema,
        model_path,
    )


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays with one model."""

    def __init__(self, model_file: bytes) -> None:
        self._model = SentencePieceModel.parse(model_file)
        self._normaliser = SentencePieceProcessor(model_proto=model_file)
        self._search = StreamingViterbi(self._model)
        self._cache = SegmentCache(self._search.safe_cuts(), self._encode_segments)
        self._surfaces = pa.array(
            [piece.surface for piece in self._model.pieces], pa.binary()
        )
        (self._unknown_id,) = self._model.ids_of(PieceType.UNKNOWN)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of ids."""
        ids, offsets = self._cache.encode(self._normalised(texts))
        # Collapse consecutive unknown ids within a text into a single unknown piece.
        unknown_positions = np.flatnonzero(ids == self._unknown_id)
        repeats = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        return to_list_array(
            np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        texts = self._spelled(
            id_lists.flatten(), lengths_to_offsets(id_lists.value_lengths().to_numpy())
        )
        prefix = b" " if self._model.adds_leading_space else b""
        trimmed = (
            text[len(prefix) :] if text[: len(prefix)] == prefix else text
            for text in texts
        )
        return pa.array((str(text, errors="replace") for text in trimmed), pa.string())

    def _normalised(self, texts: pa.Array) -> pa.Array:
        """Normalise texts in slices, since the library needs many times the input size in memory.

        Each slice starts with the last character of the previous one. The normalised form of that
        overlap, including any leading space the model adds, is stripped from the slice's output.
        """
        normalise = self._normaliser.normalize
        content = bytearray()
        offsets = [0]
        for text in sanitize_utf8(texts).to_pylist():
            start, overlap = 0, ""
            while boundary := _SEAM.search(text, start + CHARACTERS_PER_CALL):
                content += (
                    normalise(text[start : boundary.end()])
                    .removeprefix(overlap)
                    .encode()
                )
                start = boundary.start()
                overlap = normalise(boundary.group())
            content += normalise(text[start:]).removeprefix(overlap).encode()
            offsets.append(len(content))
        return to_binary_array(np.frombuffer(content, np.uint8), np.array(offsets))

    def _spelled(self, all_ids: pa.Array, offsets: np.ndarray) -> list[memoryview]:
        """Concatenate the decoded bytes of each list of ids delimited by ``offsets``."""
        content, byte_offsets = bytearray(), np.zeros_like(offsets)
        for start in range(0, len(all_ids), IDS_PER_SLICE):
            ids = all_ids.slice(start, IDS_PER_SLICE).fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
            )
            surfaces, piece_offsets = flatten_bytes(self._surfaces.take(ids))
            content += surfaces.data
            byte_offsets += piece_offsets[(offsets - start).clip(0, len(ids))]
        return [
            memoryview(content)[start:stop] for start, stop in pairwise(byte_offsets)
        ]

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for segment in segments.cast(pa.string()).to_numpy(zero_copy_only=False):
            ids += self._search.encode(segment)
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))


def _map_with_model(
    rows: DataFrame, batch_fn: Callable, output_schema: str, model_path: str
) -> DataFrame:
    model = broadcast_file(rows.sparkSession, model_path)
    typed = rows.withColumn("doc_id", col("doc_id").cast("bigint"))
    return map_batches(typed, batch_fn, f"doc_id bigint, {output_schema}", model=model)


@lru_cache(maxsize=1)
def _load_codec(model_file: bytes) -> SentencePieceCodec:
    """Load the codec, reusing it and its segment cache across tasks."""
    return SentencePieceCodec(model_file)


def _encode(batches: Batches, model: Broadcast) -> Batches:
    codec = _load_codec(model.value)
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "ids": codec.encode(block["text"])}
        )


def _decode_batches(batches: Batches, model: Broadcast) -> Batches:
    codec = _load_codec(model.value)
    for block in iter_row_blocks(batches, BLOCK_ROWS):
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "text": codec.decode(block["ids"])}
        )


def _round_trip_batches(batches: Batches, model: Broadcast) -> Batches:
    codec = _load_codec(model.value)
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        ids = codec.encode(block["text"])
        decoded = codec.decode(ids)
        is_exact = pc.equal(decoded, block["text"])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "ids": ids,
                "decoded": decoded,
                "is_exact": is_exact,
            }
        )
