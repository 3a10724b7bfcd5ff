"""Tests for streaming Viterbi tokenization against the sentencepiece library."""

import struct
from itertools import cycle, islice, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from opslens.llm import segment_cache
from opslens.llm.pieces import codec as codec_module
from opslens.llm.pieces.codec import (
    SentencePieceCodec,
    decode_ids,
    encode_texts,
    round_trip,
)
from opslens.llm.pieces.model import SentencePieceModel
from opslens.llm.pieces.viterbi import StreamingViterbi
from opslens.llm.queries import PIECE_BPE
from opslens.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import sort_rows, rows


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(PIECE_BPE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return SentencePieceCodec(Path(model_path).read_bytes())


def build_unigram_model(scores, kind=1):
    """Serialize a synthetic unigram model from a mapping of pieces to scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, kind):
        return encode_field(
            1,
            encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, kind),
        )

    pieces = b"".join(encode_piece(text, score, kind) for text, score in scores.items())
    return (
        encode_piece("<unk>", 0, 2)
        + pieces
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


def assert_matches_library(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1))
def test_matches_library_on_arbitrary_unicode(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_matches_library_on_concatenated_pieces_and_tied_merges(codec, library):
    rng = Random(1)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    texts = pieces + ["".join(rng.choices(pieces[:3000], k=5)) for _ in range(5000)]
    texts += [
        unit * count + "x"
        for unit in (" ", "a", "-", "= ", "\n")
        for count in range(70)
    ]
    assert_matches_library(codec, library, texts)


def test_unigram_model_matches_library():
    rng = Random(2)
    candidates = [
        "".join(letters) for n in (1, 2, 3, 4) for letters in product("▁abc", repeat=n)
    ]
    vocabulary = candidates[:4] + rng.sample(candidates[4:], 120)
    model = build_unigram_model({text: -rng.uniform(1, 9) for text in vocabulary})
    library = SentencePieceProcessor(model_proto=model)
    codec = SentencePieceCodec(model)
    texts = ["".join(rng.choices("aabbcc ?", k=rng.randrange(30))) for _ in range(500)]
    for text, ids in zip(texts, codec.encode(pa.array(texts)).to_pylist(), strict=True):
        # Ignore order: permutations of the same pieces score equally, so rounding breaks the tie.
        assert sorted(ids) == sorted(library.encode(text))
        assert library.decode(ids) == library.decode(library.encode(text))


def test_emits_ids_incrementally_from_unbounded_stream(model_path, library):
    viterbi = StreamingViterbi(SentencePieceModel.parse(Path(model_path).read_bytes()))
    ids = islice(viterbi.encode(cycle("▁anunbrokenrowofletters")), 500)
    assert list(ids) == library.encode(" ".join(["anunbrokenrowofletters"] * 500))[:500]


def test_handles_edge_case_and_long_documents(spark, model_path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(3), 100_000),
        "ab" * 20_000,
        "twice",
        "twice",
    ]
    doc_ids = [*range(len(texts) - 3), None, 7, 7]
    docs = documents(spark, texts, doc_ids)
    expected = []
    for doc_id, text in zip(doc_ids, (text or "" for text in texts), strict=True):
        expected.append(
            (doc_id, library.encode(text), text.replace("▁", " "), "▁" not in text)
        )
    assert rows(round_trip(docs, model_path)) == sort_rows(expected)
    decoded_df = decode_ids(encode_texts(docs, model_path), model_path)
    assert rows(decoded_df) == sort_rows(
        (doc_id, text) for doc_id, _, text, _ in expected
    )


def test_decodes_null_control_and_invalid_token_ids(spark, model_path, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [3 + 0xFF],
        [3 + 0x41, None, -1, 10**6],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id int, ids array<bigint>"
    )
    texts = [text for _, text in rows(decode_ids(encoded_df, model_path))]
    assert texts == ["", "", "hi", "�", "A" + " ⁇ " * 3]


def test_empty_table(spark, model_path):
    assert rows(round_trip(documents(spark, []), model_path)) == []


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        SentencePieceModel.parse(build_unigram_model({"a": 0}, kind=4))


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.lists(st.text(max_size=4), max_size=6).map(" ".join), max_size=3))
@example([*EDGE_CASE_TEXTS[1:], " ".join(EDGE_CASE_TEXTS[1:])])
def test_minimal_slice_sizes_do_not_affect_encoding_or_decoding(codec, library, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segment_cache, "SLICE_BYTES", 9)
        patch.setattr(segment_cache, "SEARCH_BYTES", 2)
        patch.setattr(codec_module, "CHARACTERS_PER_CALL", 1)
        patch.setattr(codec_module, "IDS_PER_SLICE", 5)
        assert_matches_library(codec, library, [*texts, "a b  c d ", ""])
