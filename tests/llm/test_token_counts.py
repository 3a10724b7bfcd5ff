"""Tests for the compiled tokenizer's token counts against the tokenizers library."""

from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opslens.llm.token_counts import counts
from opslens.llm.token_counts.automata import load_automata
from opslens.llm.token_counts.counts import count_tokens_per_text, count_tokens
from opslens.llm.token_counts.transducer import CountingTransducer
from opslens.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import sort_rows, rows


@pytest.fixture(scope="module")
def machines(bpe_path):
    return load_automata(Path(bpe_path).read_bytes())


@pytest.fixture(scope="module")
def transducer(machines):
    return CountingTransducer(*machines)


def assert_counts_match_library(transducer, library_ids, texts):
    assert count_tokens_per_text(transducer, texts).tolist() == [
        len(library_ids(text)) for text in texts
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1))
def test_matches_library_on_arbitrary_unicode(transducer, library_ids, texts):
    assert_counts_match_library(transducer, library_ids, texts)


def test_matches_library_on_whitespace_contractions_and_special_tokens(
    transducer, library_ids
):
    rng = Random(1)
    fragments = [
        *" \n\t \x1c''srevltmd1!<|>é",
        "  ",
        "<|endoftext|>",
        "<|endof",
        "the",
        "ing",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    assert_counts_match_library(transducer, library_ids, [*texts, "".join(texts)])


def test_matches_library_on_runs_where_state_speculation_fails(transducer, library_ids):
    units = ["a", "-", "=", "0", " ", "\n", "ab", "ÃÂ", "xyz", ".", "_"]
    texts = [prefix + unit * 3001 for unit in units for prefix in ("", "the ", "q")]
    assert_counts_match_library(transducer, library_ids, texts)


def test_state_eviction_between_scans_does_not_affect_counts(
    machines, library_ids, monkeypatch
):
    monkeypatch.setattr(counts, "CHUNKS_PER_SCAN", 16)
    rng = Random(2)
    texts = [
        generate_text(rng, 2000),
        generate_text(rng, 900, "ru").replace(" ", ""),
        "x" * 127,
        "x" * 128,
    ]
    assert_counts_match_library(
        CountingTransducer(*machines, table_bits=9), library_ids, texts
    )


def test_handles_edge_case_and_long_documents(spark, bpe_path, library_ids):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(3), 200_000), "twice", "twice"]
    doc_ids = [*range(len(texts) - 3), None, 7, 7]
    assert rows(count_tokens(documents(spark, texts, doc_ids), bpe_path)) == sort_rows(
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in zip(doc_ids, texts, strict=True)
    )


def test_empty_table(spark, bpe_path):
    assert rows(count_tokens(documents(spark, []), bpe_path)) == []


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_automata(Path(resolve_tokenizer_path("word_bpe_49k.json")).read_bytes())
