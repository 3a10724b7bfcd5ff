"""Tests for collocation mining against a brute-force n-gram count."""

import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from opslens.llm.collocations import chunks, sieve
from opslens.llm.collocations.mining import mine_collocations, score_phrases
from opslens.workspace import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import LARGE_DATA_CONF, rows


def brute_force_collocations(texts, langs, max_words, min_count):
    for lang in sorted({"und" if lang is None else lang for lang in langs}):
        counts = Counter()
        for text, label in zip(texts, langs, strict=True):
            if lang == ("und" if label is None else label):
                for clause in re.split(
                    rb"[.,;:!?\n-\r]", (text or "").encode().lower()
                ):
                    counts.update(
                        iter_ngrams(tuple(re.findall(rb"[^ \t]+", clause)), max_words)
                    )
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            p for p, count in counts.items() if len(p) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for candidate in candidates
            for subphrase in iter_ngrams(candidate, len(candidate) - 1)
            if 100 * counts[candidate] >= 80 * counts[subphrase]
        }
        scored_phrases = []
        for phrase in candidates - subsumed:
            split_counts = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [2_000_000 * counts[phrase] // sum(pair) for pair in split_counts]
            weakest_split = split_counts[scores.index(min(scores))]
            scored_phrases.append(
                (-min(scores), -counts[phrase], b" ".join(phrase), weakest_split)
            )
        for rank, (score, count, phrase, weakest_split) in enumerate(
            sorted(scored_phrases), 1
        ):
            yield lang, rank, phrase.decode(), -count, *weakest_split, total_words, -score


def iter_ngrams(words, max_words):
    for size in range(1, max_words + 1):
        yield from zip(*(words[offset:] for offset in range(size)), strict=False)


def generate_repetitive_text(rng, num_words):
    """Generate small-vocabulary text with all separator types. Some words share an 8-byte prefix."""
    vocab = [
        "A",
        "a",
        "b",
        "É",
        "é",
        "c\0",
        "x\xa0y",
        "-",
        "longword1",
        "longword2",
        "😀",
        "\uffff",
    ]
    separators = [" "] * 30 + ["  ", "\t", " . ", *".,;:!?\n\v\f\r"]
    weights = range(len(vocab), 0, -1)
    return "".join(
        word + rng.choice(separators)
        for word in rng.choices(vocab, weights, k=num_words)
    )


def build_corpus():
    rng = Random(1)
    passage = generate_text(rng, 150)
    texts = [generate_repetitive_text(rng, rng.randrange(300)) for _ in range(90)]
    texts += [
        f"{generate_text(rng, 40)} {passage} {generate_repetitive_text(rng, 9)}"
        for _ in range(30)
    ]
    texts += ["la " * 200, "one two three four five"] * 20 + EDGE_CASE_TEXTS * 20
    return texts, rng.choices(["en", "", "und", None], k=len(texts))


def parse(text, overlap):
    batch = pa.record_batch({"lang": ["en"], "text": [text.encode()]})
    table = pa.Table.from_batches(chunks.parse_texts([batch], overlap))
    return [(row["text"].split(), row["continued"]) for row in table.to_pylist()]


@pytest.mark.parametrize(("max_words", "min_count"), [(4, 5), (2, 1)])
def test_collocations_match_brute_force(spark, max_words, min_count):
    texts, langs = build_corpus()
    with session_settings(spark, LARGE_DATA_CONF):
        result_df = mine_collocations(
            documents(spark, texts, langs=langs), max_words, min_count
        )
    assert rows(result_df) == list(
        brute_force_collocations(texts, langs, max_words, min_count)
    )


def test_top_k_per_language_is_exact_with_saturated_sieve(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_SLOTS", 2)
    texts, langs = build_corpus()
    result_df = mine_collocations(documents(spark, texts, langs=langs), 5, 3, top=40)
    assert rows(result_df) == [
        row for row in brute_force_collocations(texts, langs, 5, 3) if row[1] <= 40
    ]


@pytest.mark.parametrize("block_bytes", [50, 2**20])
def test_chunks_overlap_by_one_window_and_cover_the_text(monkeypatch, block_bytes):
    monkeypatch.setattr(chunks, "BLOCK_BYTES", block_bytes)
    text = generate_text(Random(2), 2_000)
    *leading, (last_words, last_continued) = parse(text, 3)
    assert (
        len(leading) > 30
        and all(continued for _, continued in leading)
        and not last_continued
    )
    assert [
        word for words, _ in leading for word in words[:-3]
    ] + last_words == text.encode().split()
    assert [words[-3:] for words, _ in leading] == [
        words[:3] for words, _ in [*leading[1:], (last_words, 0)]
    ]


def test_chunk_dictionary_deduplicates_repeated_passage(spark):
    rng = Random(3)
    passage = generate_text(rng, 3_000)
    texts = [f"{generate_text(rng, size)} {passage}" for size in range(100)]
    df = documents(spark, texts, langs=["en"] * 100).select(
        "lang", col("text").cast("binary")
    )
    dictionary = rows(chunks.build_chunk_dictionary(df, 3), "text", "frequency")
    assert sum(len(text) for text, _ in dictionary) < 0.05 * sum(map(len, texts))
    assert max(frequency for _, frequency in dictionary) == 100


def test_very_long_texts(spark):
    texts = [
        generate_repetitive_text(Random(4), 600_000),
        "x" * 1_500_000 + " a b",
        "a b " * 400_000,
    ]
    result_df = mine_collocations(documents(spark, texts, ids=[None, 1, 1]))
    assert rows(result_df) == list(brute_force_collocations(texts, [None] * 3, 4, 30))


def test_scores_are_exact_beyond_64_bits(spark):
    max_int64 = 2**63 - 1
    counts = [
        ("", max_int64, 0),
        ("a", max_int64, 1),
        ("b", max_int64 - 2, 1),
        ("a b", max_int64 - 2, 2),
    ]
    counts_df = spark.createDataFrame(
        counts, "phrase string, count bigint, n_words int"
    )
    scored_df = score_phrases(counts_df.withColumn("lang", lit("en")), 80)
    assert rows(scored_df, "phrase", "score") == [("a b", 999_999)]


def test_empty_input_and_invalid_max_words(spark):
    assert rows(mine_collocations(documents(spark, []))) == []
    with pytest.raises(ValueError, match="two words"):
        mine_collocations(documents(spark, []), max_words=1)
