"""Tests for splitting documents into pieces and packing the pieces into sequences."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from opslens.llm import segment_cache
from opslens.llm.packing.plan import plan_sequences
from opslens.llm.packing.sequences import assemble_sequences, pack_pieces
from opslens.llm.packing.tokens import load_encoder, tokenize_into_pieces
from opslens.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


def pack_sequentially(lengths, capacity):
    """Pack pieces one at a time and return the sorted loads (tokens per sequence)."""
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    loads = []
    while large_lengths:
        longest = large_lengths.pop(0)
        candidates = [n for n in large_lengths if longest + n <= capacity]
        loads.append(
            longest
            + (
                large_lengths.pop(large_lengths.index(candidates[0]))
                if candidates
                else 0
            )
        )
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_sequential_packing(histogram):
    placements = [
        (
            p.first_sequence + n // p.per_sequence,
            p.first_offset + n % p.per_sequence * size,
            size,
        )
        for p in plan_sequences(histogram, 30)
        for n, size in enumerate([p.length] * (p.stop_rank - p.first_rank))
    ]
    assert Counter(length for _, _, length in placements) == histogram
    assert get_contiguous_loads(placements) == pack_sequentially(
        list(Counter(histogram).elements()), 30
    )


def test_plan_for_trillions_of_pieces_is_small():
    rng = Random(1)
    histogram = {length: rng.randrange(10**12) // length for length in range(1, 2049)}
    assert len(plan_sequences(histogram, 2048)) < 50_000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_matches_library_token_ids(name):
    rng = Random(2)
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_bytes()
    fragments = [*"ab1 \n\t'!<|>é  \x1c\x85à", "  ", "'s", "'ll", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(fragments, k=12)) for _ in range(3000)
    ]
    ids, offsets = load_encoder(tokenizer_json).encode(pa.array(texts))
    expected = Tokenizer.from_buffer(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


def test_documents_round_trip_through_packed_sequences(spark, bpe_path, library_ids):
    rng = Random(3)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randrange(60)) for _ in range(80)]
        + ["same"] * 50
    )
    texts += [generate_text(rng, 30_000), " a" * 63, " a" * 64, " a" * 127]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, texts), bpe_path, 64), 64
    )
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "token_ids"))
    pieces = rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    tokens_by_doc = defaultdict(list)
    for doc_id, piece, start, sequence_id, offset, length in pieces:
        assert start == len(tokens_by_doc[doc_id]) and (piece == 0 or length == 64)
        tokens_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[offset:][
            :length
        ].tolist()
    assert list(tokens_by_doc.values()) == [[*library_ids(text), 0] for text in texts]
    assert get_contiguous_loads(row[3:] for row in pieces) == pack_sequentially(
        [row[5] for row in pieces], 64
    )


def test_handles_edge_case_pieces_regardless_of_partitioning(spark):
    data = [(1, 0, 4, 7)] * 3 + [
        (None, None, 6, 7),
        (2, 0, None, 7),
        (3, 0, 11, 7),
        (4, 0, 2, 7),
    ]
    pieces_df = spark.createDataFrame(
        data, "doc_id bigint, piece int, length int, offset int"
    )
    columns = "sequence_id", "offset", "length", "doc_id"
    packed_rows = rows(pack_pieces(with_conflicting_columns(pieces_df), 10), *columns)
    assert packed_rows[:2] == [(None, None, None, 2), (None, None, 11, 3)]
    assert get_contiguous_loads(row[:3] for row in packed_rows[2:]) == [10, 10]
    assert rows(pack_pieces(pieces_df.coalesce(1), 10), *columns) == packed_rows


def test_empty_table(spark, bpe_path):
    assert (
        rows(
            assemble_sequences(
                pack_pieces(tokenize_into_pieces(documents(spark, []), bpe_path))
            )
        )
        == []
    )


def test_packing_preserves_map_columns(spark):
    pieces_df = spark.range(3).selectExpr(
        "id AS doc_id", "0 AS piece", "4 AS length", "map('weight', id) AS row"
    )
    packed_df = pack_pieces(pieces_df, capacity=8)
    assert rows(packed_df, "sequence_id", "offset") == [(0, 0), (0, 4), (1, 0)]
    assert rows(packed_df.selectExpr("doc_id", "row.weight")) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def record_batch_sizes(batches):
        for batch in batches:
            yield batch.drop_columns("text").append_column(
                "seen", [batch.nbytes] * len(batch)
            )

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "id AS doc_id", "0 AS piece", "1 AS length", "repeat('a', 100000) AS text"
    )
    pieces_df = texts_df.mapInArrow(
        record_batch_sizes, "doc_id bigint, piece int, length int, seen bigint"
    )
    batch_sizes = rows(pack_pieces(pieces_df), "seen")
    assert len(batch_sizes) == 300 and max(batch_sizes) < (8 * 2**20,)


@pytest.mark.parametrize("slice_bytes", [1, 10, 300])
def test_slice_size_does_not_affect_token_ids(
    monkeypatch, bpe_path, library_ids, slice_bytes
):
    monkeypatch.setattr(segment_cache, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(segment_cache, "SEARCH_BYTES", 3)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "x" * 900,
        "",
        generate_text(Random(4), 300, "ru"),
        "",
    ]
    ids, offsets = load_encoder(Path(bpe_path).read_bytes()).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )
