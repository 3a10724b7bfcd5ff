"""Tests for substring deduplication against brute-force substring counting."""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opslens.llm.substring_dedup import dictionary, suffix_order
from opslens.llm.substring_dedup.parsing import ParseConfig, find_triggers
from opslens.llm.substring_dedup.repeats import remove_repeats, without_repeats
from opslens.workspace import ScratchSpace, session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import LARGE_DATA_CONF, collect_in_order, sort_rows, rows


def brute_force_substring_dedup(texts, min_length):
    """Yield the byte length, removed spans and remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[i : i + min_length] for c in contents for i in range(len(c) - min_length + 1)
    )
    for content in contents:
        mask = bytearray(len(content))
        for i in range(len(content) - min_length + 1):
            if counts[content[i : i + min_length]] > 1:
                mask[i : i + min_length] = b"x" * min_length
        remaining = b"".join(
            content[slice(*gap.span())] for gap in re.finditer(b"\0+", mask)
        )
        yield len(content), [run.span() for run in re.finditer(b"x+", mask)], remaining


def generate_overlapping_texts(rng, min_length):
    """Generate texts with fully or partially shared substrings of around `min_length` bytes."""
    source = "".join(rng.choices("abé\0", k=12 * min_length))
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(4)):
            parts.append(generate_text(rng, rng.randrange(min_length // 4)))
            parts.append(
                source[rng.randrange(len(source)) :][: rng.randint(1, min_length)]
            )
        texts.append("".join(parts))
    return texts + [
        "z" * min_length,
        "y" * (min_length + 1),
        "abc" * min_length,
        "q" * (min_length - 1),
        "q" * (min_length - 1),
    ]


def assert_matches_brute_force(spark, texts, min_length, ids=None):
    ids = ids or list(range(len(texts)))
    expected = [
        (i, *row)
        for i, row in zip(
            ids, brute_force_substring_dedup(texts, min_length), strict=True
        )
    ]
    assert rows(remove_repeats(documents(spark, texts, ids), min_length)) == sort_rows(
        expected
    )


def list_triggers(content, config):
    return find_triggers(np.frombuffer(content, np.uint8), config).tolist()


def test_phrase_length_is_bounded_and_suffixes_are_prefix_free():
    config = ParseConfig(24)
    content = bytes(Random(1).choices(b"ab", k=5000))
    triggers = list_triggers(content, config)
    assert max(np.diff(triggers)) <= config.max_head
    suffixes = {
        content[offset : stop + config.trigger_bytes]
        for start, stop in pairwise(triggers)
        for offset in range(start, stop)
    }
    assert not any(
        longer.startswith(shorter) for shorter, longer in pairwise(sorted(suffixes))
    )


def test_dictionary_and_parse_produce_sorted_suffixes(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "PHRASES_PER_CHUNK", 5)
    rng, config = Random(2), ParseConfig(24)
    content = b"".join(rng.choices([b"\0\xff\0\0", b"\xff" * 5, b"\0\xff"], k=1500))
    triggers = list_triggers(content, config)
    phrase_rows = [
        (0, 0, 1, a, content[a : b + config.trigger_bytes])
        for a, b in pairwise(triggers)
    ]
    schema = "id_key bigint, text_hash bigint, copy int, at int, content binary"
    phrases_df = spark.createDataFrame(phrase_rows, schema)
    with session_settings(spark, LARGE_DATA_CONF), ScratchSpace() as scratch:
        ranked_df = dictionary.build_ranked_dictionary(phrases_df, scratch)
        assert [row[1] for row in rows(ranked_df, "rank", "content")] == sorted(
            {p[-1] for p in phrase_rows}
        )
        parse = dictionary.encode_phrases_as_ranks(phrases_df, ranked_df, config)
        blocks = dictionary.build_suffix_blocks(ranked_df, config, scratch)
        suffix_rows = collect_in_order(
            suffix_order.corpus_order(blocks, parse, config), "block", "back", "at"
        )

    actual = defaultdict(list)
    expected = defaultdict(list)
    for block, lookback, trigger_offset in suffix_rows:
        actual[block, lookback].append(trigger_offset - lookback)
    for start, trigger_offset in pairwise(triggers[:-1]):
        for offset in range(start, trigger_offset):
            expected[content[offset : trigger_offset + config.trigger_bytes]].append(
                offset
            )
    assert len(actual) > 100
    for (_, lookback), offsets in actual.items():
        suffix = content[offsets[0] :][: lookback + config.trigger_bytes]
        substrings = [
            content[: triggers[-1] + config.trigger_bytes][i:][:24] for i in offsets
        ]
        assert sorted(offsets) == expected[suffix] and substrings == sorted(substrings)


def test_removes_nothing_when_suffix_order_is_empty(spark, monkeypatch):
    original_corpus_order = suffix_order.corpus_order
    monkeypatch.setattr(
        suffix_order,
        "corpus_order",
        lambda *args: original_corpus_order(*args).limit(0),
    )
    duplicates_df = documents(spark, [generate_text(Random(5), 200)] * 3)
    assert rows(remove_repeats(duplicates_df).select(F.size("removed"))) == [(0,)] * 3


@pytest.mark.parametrize("size", [13, 40, 200])
def test_matches_brute_force_on_overlapping_texts(spark, size):
    assert_matches_brute_force(
        spark, generate_overlapping_texts(Random(size), size) + EDGE_CASE_TEXTS, size
    )


def test_detects_frequent_passage_across_range_partitions(spark):
    rng = Random(3)
    passage = generate_text(rng, 60)
    short_passage = generate_text(rng, 60)[:190]
    skewed_texts = [
        f"{generate_text(rng, 9)} {part} {generate_text(rng, 9)}"
        for part in [passage, short_passage] * 1000
    ]
    with session_settings(spark, LARGE_DATA_CONF):
        assert_matches_brute_force(spark, skewed_texts, 200)


def test_matches_brute_force_with_small_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "PHRASES_PER_CHUNK", 1)
    rng = Random(6)
    texts = [
        f"{generate_text(rng, 2)}{part}"
        for _ in range(6)
        for part in [generate_text(rng, 9)[:41]] * 2
    ]
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "23"}
    ):
        assert_matches_brute_force(spark, texts, 40)


@pytest.mark.parametrize("size", [10, 30])
def test_matches_brute_force_on_periodic_texts(spark, size):
    rng = Random(size)

    def generate_periodic_text():
        unit = "".join(rng.choices("ab", k=rng.randint(1, size)))
        return (unit * 99)[: rng.randrange(4 * size)] + generate_text(
            rng, rng.randrange(3)
        )

    assert_matches_brute_force(
        spark,
        ["".join(generate_periodic_text() for _ in range(4)) for _ in range(400)],
        size,
    )


def test_handles_long_texts_and_null_or_duplicate_ids(spark):
    rng = Random(4)
    long_text = generate_text(rng, 100_000)
    duplicate = generate_text(rng, 60)
    other = generate_text(rng, 60)
    texts = [
        long_text,
        long_text[262_000:262_300],
        "a" * 600_000,
        duplicate,
        duplicate,
        other,
        other[:199],
        None,
    ]
    assert_matches_brute_force(spark, texts, 200, ids=[1, None, None, 2, 2, 2, 3, 3])


def test_deduplication_preserves_character_boundaries_and_columns(spark):
    shared = "0123456789abcdef"
    docs = documents(
        spark, [f"one é{shared}😀 end", f"two ĩ{shared}😁 end", shared, "clean", None]
    )
    deduplicated_df = without_repeats(docs, 16)
    assert deduplicated_df.columns == docs.columns
    assert [row[1] for row in rows(deduplicated_df)] == [
        "one  end",
        "two  end",
        "",
        "clean",
        None,
    ]


def test_handles_empty_table_and_rejects_length_below_minimum(spark):
    assert rows(remove_repeats(documents(spark, []))) == []
    with pytest.raises(ValueError, match="at least 10"):
        remove_repeats(documents(spark, []), 9)
