"""Tests for the source divergence audit against a dense source-by-term reference implementation."""

import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from opslens.llm.divergence import distances, tallies
from opslens.llm.divergence.audit import audit_sources
from opslens.workspace import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import LARGE_DATA_CONF, rows

TERM_COLUMNS = "lang", "source", "term", "excess", "rank"


def extract_terms(text):
    return re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_divergence(texts, langs, sources, min_documents, k):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in zip(texts, langs, sources, strict=True):
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))
    pairs, terms = [], []
    for lang, counts in term_counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        overall_shares = compute_smoothed_shares(sum(counts.values(), Counter()), vocab)
        shares = {
            source: compute_smoothed_shares(counts[source], vocab) for source in counts
        }
        for source, source_shares in shares.items():
            l1_distances = {
                other: sum(
                    abs(source_shares[term] - shares[other][term]) for term in vocab
                )
                for other in shares.keys() - {source}
            }
            excess = {
                t.decode(): source_shares[t] - overall_shares[t]
                for t in vocab
                if counts[source][t]
            }
            pairs += [(lang, source, *row) for row in rank_by_value(l1_distances)]
            terms += [
                (lang, source, *row) for row in rank_by_value(excess)[:k] if row[1] > 0
            ]
    return sorted(pairs), sorted(terms)


def compute_smoothed_shares(counts, vocab):
    total = sum(counts[term] + 5 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}


def rank_by_value(values):
    sorted_keys = sorted(values, key=lambda key: (-values[key], key.encode()))
    return [(key, values[key], rank) for rank, key in enumerate(sorted_keys, 1)]


def build_corpus():
    """Build a corpus with source-specific terms, a hot source and tied terms.

    Some groups and one language have no qualifying terms.
    """
    rng, records = Random(1), []
    for source in ["hot"] * 8 + ["a", "b", "c", "😀", "\uffff", "", None]:
        boilerplate = generate_text(rng, 6, "fi")
        for lang in ["en"] * 6 + [None, ""] * 2:
            records.append(
                (
                    f"{generate_text(rng, rng.randrange(90)).title()}_{boilerplate}",
                    lang,
                    source,
                )
            )
    records += [(text, "en", "odd") for text in EDGE_CASE_TEXTS * 4]
    records += [
        (" ".join(f"tie{letter}" for letter in "zyxwvutsrqé"), "en", "ties")
    ] * 4
    records += [
        ("12", "en", "silent"),
        (None, "en", "mute"),
        ("rare", "fi", "a"),
        ("", "fi", "b"),
    ]
    return [*map(list, zip(*records, ("alone " * 9, "ru", "a"), strict=True))]


def assert_matches_brute_force(
    spark, texts, langs, sources, min_documents, k, **options
):
    docs_df = documents(spark, texts, [None] * len(texts), langs, sources=sources)
    audit = audit_sources(docs_df, min_documents, top_terms=k, **options)
    expected_pairs, expected_terms = brute_force_divergence(
        texts, langs, sources, min_documents, k
    )
    assert rows(audit.pairs) == expected_pairs
    assert rows(audit.terms, *TERM_COLUMNS) == expected_terms


def test_audit_matches_brute_force(spark):
    assert_matches_brute_force(spark, *build_corpus(), 4, 5)


@pytest.mark.parametrize("bits", [1, 10])
def test_resolves_digest_collisions(spark, bits):
    assert_matches_brute_force(spark, *build_corpus(), 4, 5, digest_bits=bits)


def test_distances_do_not_depend_on_tile_size(spark, monkeypatch):
    monkeypatch.setattr(distances, "SOURCES_PER_BLOCK", 3)
    monkeypatch.setattr(distances, "TERMS_PER_BAND", 7)
    with session_settings(spark, LARGE_DATA_CONF):
        assert_matches_brute_force(spark, *build_corpus(), 2, 50)


def test_very_long_text_counts_as_one_document(spark):
    long_text = generate_text(Random(2), 400_000) + " once" * 50
    assert_matches_brute_force(
        spark,
        [long_text, "the ing", long_text[:9_000]],
        ["en"] * 3,
        ["a", "b", "b"],
        2,
        50,
    )


def test_document_frequencies_are_correct_across_flushes(monkeypatch):
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 500)
    monkeypatch.setattr(tallies, "BYTES_PER_TALLY", 4_000)
    texts = [(text or "").encode() for text in build_corpus()[0]]
    batch = pa.record_batch(
        {"lang": [""] * len(texts), "source": [""] * len(texts), "text": texts}
    )
    output_batches = list(tallies.tally_terms([batch]))
    doc_freqs = Counter()
    for row in pa.Table.from_batches(output_batches).to_pylist():
        doc_freqs[row["term"]] += row["documents"]
    assert len(output_batches) > 5
    assert doc_freqs == Counter(
        term for text in build_corpus()[0] for term in set(extract_terms(text))
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 300])
def test_text_split_across_blocks_yields_one_row_per_term(monkeypatch, block_bytes):
    monkeypatch.setattr(tallies, "BLOCK_BYTES", block_bytes)
    for text in (
        "1 " * 200,
        "é" * 400,
        "".join(EDGE_CASE_TEXTS[1:]) + generate_text(Random(3), 500).title(),
    ):
        batch = pa.record_batch(
            {"lang": ["en"], "source": ["a"], "text": [text.encode()]}
        )
        (output_batch,) = tallies.tally_terms([batch])
        assert sorted(tuple(row.values()) for row in output_batch.to_pylist()) == [
            ("en", term, 1, count, [{"source": "a", "count": count}])
            for term, count in sorted(Counter(extract_terms(text)).items())
        ]


def test_supports_one_source_per_document_when_pairs_are_disabled(spark):
    texts = ["common", "common rare rare"] + ["common common"] * 20_000
    docs_df = documents(spark, texts, sources=[f"host-{i}" for i in range(len(texts))])
    audit = audit_sources(docs_df, 1, with_pairs=False)
    assert rows(audit.pairs) == []
    assert rows(audit.terms, "source", "term", "count") == [("host-1", "rare", 2)]


def test_empty_input_and_invalid_parameters(spark):
    assert_matches_brute_force(spark, [], [], [], 30, 50)
    for options in ({"digest_bits": 64}, {"smoothing": 0}):
        with pytest.raises(ValueError):
            audit_sources(documents(spark, []), **options)
