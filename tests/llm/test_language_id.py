"""Tests for language identification with hyperdimensional language profiles."""

import math
import re
import unicodedata
from base64 import b64encode
from collections import Counter
from random import Random

import numpy as np
import pytest

from opslens.llm import language_id
from opslens.llm.arrays import mix
from opslens.llm.language_id import (
    identify_languages,
    filter_by_language,
    learn_profiles,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import rows


def create_training_df(spark, partitions=3):
    rng, langs = Random(1), list(SYLLABLES) * 10
    texts = [generate_text(rng, 100, lang) for lang in langs]
    invalid_texts = [None, "123", "unlabelled"]
    invalid_langs = ["en", "digits", None]
    return documents(
        spark, texts + invalid_texts, langs=langs + invalid_langs, partitions=partitions
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(create_training_df(spark))


def number(trigram):
    return sum(ord(letter) << 18 * pos for pos, letter in enumerate(reversed(trigram)))


def compute_reference_vector(texts):
    """Compute the texts' unit vector character by character, using unpacked +1/-1 components."""
    counts, total = Counter(), np.zeros(2048)
    for text in texts:
        # The only Unicode marks beyond 18 bits are variation selectors, which are treated as spaces.
        categories = [
            unicodedata.category(c)[0] if ord(c) < 2**18 else " " for c in text
        ]
        letters = (
            c.lower()[0] if cat in "LM" else " "
            for c, cat in zip(text, categories, strict=True)
        )
        normalised = (
            re.sub(" +", " ", f" {''.join(letters)} ") if "L" in categories else ""
        )
        counts.update(normalised[i : i + 3] for i in range(len(normalised) - 2))
    for trigram, count in counts.items():
        rotated = (
            np.roll(letter_vector(c), 8 * (2 - pos)) for pos, c in enumerate(trigram)
        )
        total += round(4 * math.sqrt(count)) * math.prod(rotated)
    return total / max(np.linalg.norm(total), 1)


def letter_vector(letter):
    hashes = mix(
        mix(np.array([ord(letter)], np.uint64)) + np.arange(32, dtype=np.uint64)
    )
    return 1 - 2 * np.unpackbits(hashes.astype("<u8").view(np.uint8)).astype(int)


def test_predictions_and_scores_match_reference_implementation(spark, profiles):
    training_rows = rows(
        create_training_df(spark).dropna(subset="text"), "lang", "text"
    )
    prototypes = {
        lang: compute_reference_vector(
            text for label, text in training_rows if label == lang
        )
        for lang in SYLLABLES
    }
    rng = Random(7)
    texts = [
        generate_text(rng, size, lang) for size in (1, 3, 200) for lang in SYLLABLES
    ] + EDGE_CASE_TEXTS
    predictions = rows(identify_languages(documents(spark, texts), profiles))
    for text, (_, lang, score) in zip(texts, predictions, strict=True):
        vector = compute_reference_vector([text or ""])
        best_lang = max(prototypes, key=lambda name: vector @ prototypes[name])
        assert lang == (best_lang if vector.any() else "und")
        assert score == pytest.approx(max(vector @ prototypes[best_lang], 0), abs=1e-8)


def test_classifies_unseen_texts(spark, profiles):
    rng, langs = Random(2), list(SYLLABLES) * 30
    texts = [generate_text(rng, 4, lang).upper() for lang in langs]
    predictions_df = identify_languages(documents(spark, texts), profiles)
    assert rows(predictions_df, "doc_id", "lang_pred") == list(enumerate(langs))


def test_profiles_do_not_depend_on_partitioning(spark, profiles):
    single_partition_profiles = learn_profiles(create_training_df(spark, partitions=1))
    assert single_partition_profiles.languages == ("en", "fi", "ru")
    assert np.array_equal(single_partition_profiles.prototypes, profiles.prototypes)
    assert np.array_equal(single_partition_profiles.affinities, profiles.affinities)


def test_texts_without_letters_are_undetermined(spark, profiles):
    predictions = rows(identify_languages(documents(spark, EDGE_CASE_TEXTS), profiles))
    for text, (_, lang, score) in zip(EDGE_CASE_TEXTS, predictions, strict=True):
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= 1


def test_classifies_very_long_text_without_truncation(spark, profiles):
    text = "kkaja " * 100_000 + generate_text(Random(3), 200_000, "ru")
    predictions_df = identify_languages(
        documents(spark, [text, text], ids=[None, None]), profiles
    )
    assert rows(predictions_df, "doc_id", "lang_pred") == [(None, "ru")] * 2


def test_counts_trigrams_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 7)
    trigrams, text_indices, counts = language_id.count_trigrams(
        [b"Banana, BANANA!! 12 bandana", b"an"]
    )
    expected = Counter(
        (number(text[i : i + 3]), text_index)
        for text_index, text in enumerate([" banana banana bandana ", " an "])
        for i in range(len(text) - 2)
    )
    assert (
        dict(zip(zip(trigrams, text_indices, strict=True), counts, strict=True))
        == expected
    )


def test_binding_is_order_sensitive_and_bundling_is_a_weighted_sum():
    trigrams = np.array([number("abc"), number("cba")])
    vectors = 1 - 2 * np.unpackbits(
        language_id.bind_trigrams(trigrams, 2048), axis=1
    ).astype(int)
    assert abs(vectors[0] @ vectors[1]) < 0.1 * 2048
    bundled = language_id.bundle_trigrams(
        trigrams, np.zeros(2, int), np.array([1, 4]), (1, 2048)
    )
    assert np.array_equal(bundled[0], 4 * vectors[0] + 8 * vectors[1])


def test_filter_keeps_requested_languages_and_preserves_columns(spark, profiles):
    rng = Random(4)
    texts = [
        generate_text(rng, 30),
        generate_text(rng, 30, "fi"),
        "ελληνικό κείμενο εδώ",
        "42",
        None,
    ]
    docs_df = documents(spark, texts)
    assert rows(filter_by_language(docs_df, profiles)) == rows(docs_df)[:2]
    assert rows(filter_by_language(docs_df, profiles, ["fi", "und"]), "doc_id") == [
        (1,)
    ]


def test_filter_keeps_prose_of_any_length_and_rejects_encoded_data(spark, profiles):
    rng = Random(5)
    prose_texts = [
        generate_text(rng, n, lang)
        for n in (1, 1, 1, 2, 10, 100, 20_000)
        for lang in SYLLABLES
    ]
    # Synthetic payloads: Base64-encoded random bytes.
    encoded_texts = [
        b64encode(rng.randbytes(size)).decode() for size in (300, 3_000, 300_000)
    ]
    filtered_df = filter_by_language(
        documents(spark, prose_texts + encoded_texts), profiles
    )
    assert rows(filtered_df, "doc_id", "text") == list(enumerate(prose_texts))


def test_filter_keeps_large_alphabet_language_despite_low_cosine_similarity(spark):
    rng = Random(6)
    # Synthetic language with 3,000 words of two ideographs each.
    words = [chr(0x4E00 + 2 * n) + chr(0x4E01 + 2 * n) for n in range(3_000)]
    training_text, *texts = (
        "".join(rng.choices(words, k=n)) for n in (100_000, 3, 5, 10, 300, 1_000)
    )
    zh_profiles = learn_profiles(documents(spark, [training_text], langs=["zh"]))
    docs_df = documents(spark, texts)
    assert (
        min(score for *_, score in rows(identify_languages(docs_df, zh_profiles)))
        < 0.05
    )
    assert rows(filter_by_language(docs_df, zh_profiles)) == rows(docs_df)


def test_empty_inputs(spark, profiles):
    assert rows(identify_languages(documents(spark, []), profiles)) == []
    empty_profiles = learn_profiles(documents(spark, []))
    assert rows(identify_languages(documents(spark, ["word"]), empty_profiles)) == [
        (0, "und", 0.0)
    ]
