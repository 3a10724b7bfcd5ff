"""Tests for exact deduplication and its extendible-hash index."""

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import input_file_name

from opslens.llm import exact_dedup
from opslens.llm.exact_dedup import HashIndex, find_exact_duplicates
from opslens.workspace import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import LARGE_DATA_CONF, sort_rows, rows


def brute_force_exact_dedup(ids, texts):
    groups = defaultdict(list)
    for doc_id, text in zip(ids, texts, strict=True):
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()
        groups[key].append((-len(text or ""), doc_id is None, doc_id))
    return sort_rows(
        (
            member[2],
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(key).hexdigest(),
        )
        for key, members in groups.items()
        for rank, member in enumerate(sorted(members))
    )


def build_corpus():
    rng = Random(1)
    long_text = generate_text(rng, 200_000)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randint(1, 2)) for _ in range(400)]
        + ["hot"] * 200
    )
    texts += [
        long_text,
        f"{long_text}\n",
        f"{long_text}.",
        "é a",
        "éa  ",
        "a b",
        "ab",
        "AB",
    ]
    edge_cases = [
        (900, "twice"),
        (900, "twice"),
        (900, "other"),
        (None, "h ot"),
        (None, "ab"),
        (-1, "a"),
    ]
    return [*range(len(texts)), *(i for i, _ in edge_cases)], texts + [
        text for _, text in edge_cases
    ]


@pytest.mark.parametrize("hash_bits", [64, 4])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, hash_bits):
    ids, texts = build_corpus()
    result_df = find_exact_duplicates(
        documents(spark, texts, ids), bucket_capacity=8, hash_bits=hash_bits
    )
    assert rows(result_df.drop("text_hash")) == brute_force_exact_dedup(ids, texts)


def test_index_splits_only_overflowing_buckets_and_supports_lookups(spark, tmp_path):
    ids, texts = build_corpus()
    with session_settings(spark, LARGE_DATA_CONF):
        find_exact_duplicates(
            documents(spark, texts, ids), str(tmp_path), bucket_capacity=12
        )
    index = HashIndex(spark, str(tmp_path))
    directory = index.directory().collect()
    depth = directory[0].global_depth
    assert sorted(row.slot for row in directory) == list(
        range(2**depth, 2 ** (depth + 1))
    )
    assert all(row.bucket == row.slot >> depth - row.local_depth for row in directory)
    assert len({row.local_depth for row in directory}) > 1

    entries = rows(index.entries().select("bucket", input_file_name()))
    assert max(Counter(bucket for bucket, _ in entries).values()) <= 12
    assert (
        len(set(entries)) == len(dict(entries)) and len(set(dict(entries).values())) > 1
    )

    new_batch_df = documents(spark, ["h\to\tt", "A B", "never seen"])
    assert rows(index.find(new_batch_df)) == [(0, None), (1, texts.index("AB"))]
    for probes in (["hot"], []):
        input_files = index.find(documents(spark, probes)).inputFiles()
        assert sum("/buckets/" in path for path in input_files) == len(probes)


def test_index_respects_max_depth_and_works_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "BROADCAST_DEPTH", 1)
    ids, texts = build_corpus()
    with session_settings(spark, LARGE_DATA_CONF):
        result_df = find_exact_duplicates(
            documents(spark, texts, ids), str(tmp_path), 8, max_depth=3
        )
    assert rows(result_df.drop("text_hash")) == brute_force_exact_dedup(ids, texts)
    assert HashIndex(spark, str(tmp_path)).directory().count() == 2**3
    with pytest.raises(ValueError, match="depth"):
        find_exact_duplicates(documents(spark, []), max_depth=0)


def test_empty_input(spark):
    assert rows(find_exact_duplicates(documents(spark, []))) == []
