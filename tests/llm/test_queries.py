"""Tests for the built-in queries on the sample tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from opslens.llm import queries
from opslens.llm.vocabularies import resolve_tokenizer_path
from opslens.queries import equivalent_sql
from tests.llm.test_mixing import compute_expected_targets
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.support import assert_matches_sql, rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.archived_pages,
        queries.exact_copies,
        queries.near_copies,
        queries.top_collocations,
        queries.source_divergence,
    ],
)
def test_query_matches_equivalent_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, equivalent_sql(query))


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    labelled_df = queries.read_table(spark, sample_dir, "documents").dropna(
        subset=["lang", "text"]
    )
    held_out_df = queries.document_languages(spark, sample_dir).where("held_out")
    pairs = rows(held_out_df.join(labelled_df, "doc_id"), "lang", "lang_pred")
    outcomes = Counter(lang == predicted for lang, predicted in pairs)
    assert outcomes.total() > 100 and outcomes[True] >= 0.98 * outcomes.total()


def test_token_counts_match_library(spark, sample_dir, texts, library_ids):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in texts.items()}
    assert rows(queries.token_counts(spark, sample_dir)) == [
        (doc_id, len((texts[doc_id] or "").encode()), n, n > 1024)
        for doc_id, n in counts.items()
    ]


def test_packing_preserves_all_tokens_and_is_near_optimal(
    spark, sample_dir, texts, library_ids
):
    ids = {
        doc_id: np.array([*library_ids(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        len({piece.sequence_id for piece in pieces}) <= 1.005 * total_tokens / 2048 + 1
    )


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    assert rows(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in zip(
            texts, brute_force_substring_dedup(texts.values(), 200), strict=True
        )
    ]


def test_sentence_pieces_match_library(spark, sample_dir, texts):
    library = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_BPE)
    )
    assert rows(
        queries.sentence_pieces(spark, sample_dir), "doc_id", "ids", "round_trip"
    ) == [(doc_id, library.encode(text or ""), True) for doc_id, text in texts.items()]


def test_source_mix_meets_its_targets(spark, sample_dir, texts):
    mix = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in mix} == {
        doc_id: len((text or "").encode().split()) for doc_id, text in texts.items()
    }
    sizes, sampled = Counter(), Counter()
    for row in mix:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = compute_expected_targets(sizes, weights, 1.5 * sizes.total(), 2)
    for row in mix:
        assert row.taken <= 2 * row.size and row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert -1 < sampled[row.source] - row.target < len(sizes)
