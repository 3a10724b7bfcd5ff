"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from opslens.llm.arrays import GOLDEN_GAMMA, mix
from opslens.llm.near_dedup import groups as search
from opslens.llm.near_dedup.groups import TaskLimits, find_near_duplicates
from opslens.llm.near_dedup.signatures import SimilarityConfig, super_minhash
from opslens.llm.near_dedup.union_find import find_roots, union_find
from opslens.workspace import ScratchSpace
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import sort_rows, rows

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_near_dedup(texts, threshold_percent):
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def build_near_duplicate_corpus():
    """Build star, near-threshold and chain clusters, plus boilerplate and threshold-boundary pairs."""
    rng = Random(1)
    star_center, borderline_base, footer = (generate_text(rng, 120) for _ in range(3))
    texts = [apply_random_edits(rng, star_center, 1) for _ in range(120)] + [
        star_center
    ] * 20
    texts += [
        apply_random_edits(rng, borderline_base, rng.randint(1, 3)) for _ in range(80)
    ]
    words = generate_text(rng, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{generate_text(rng, rng.randrange(8, 50))} {footer}" for _ in range(80)]
    for size in (20, 21):
        words = [f"w{size}-{n}" for n in range(24)]
        texts += [" ".join(words), " ".join(words[:size])]
    texts += [
        "Few  WORDS",
        "few words\n",
        "few",
        "É",
        "é",
        "a b",
        "a b",
        "la " * 40,
        "la " * 5,
    ]
    rng.shuffle(texts)
    return texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("percent", "sizes"),
    [(80, TaskLimits()), (85, TaskLimits(block_shingles=6000, tile_shingles=15_000))],
)
def test_components_match_brute_force_regardless_of_task_limits(spark, percent, sizes):
    texts = build_near_duplicate_corpus()
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(percent / 100), sizes
    )
    assert rows(result_df, *COLUMNS) == brute_force_near_dedup(texts, percent)


def test_shingle_set_shuffle_scales_linearly_for_templated_pages(spark, monkeypatch):
    def count_and_verify(assignments_df, *args, verify=search.verify):
        shuffle_counts[-1] += sum(
            len(parts) for (parts,) in rows(assignments_df, "parts")
        )
        return verify(assignments_df, *args)

    monkeypatch.setattr(search, "verify", count_and_verify)
    rng, shuffle_counts = Random(3), []
    template = " ".join(f"s{n}-{{}}" if n % 40 == 20 else f"w{n}" for n in range(200))
    for num_pages in (1_000, 2_000):
        slot_values = [rng.choices(range(200), k=5) for _ in range(num_pages)]
        shuffle_counts.append(0)
        docs = documents(spark, [template.format(*values) for values in slot_values])
        result_df = find_near_duplicates(
            docs, SimilarityConfig(0.85), TaskLimits(tile_shingles=2**16)
        )
        assert [
            label for _, label in rows(result_df, "doc_id", "component_id")
        ] == compute_expected_components(slot_values)
    assert shuffle_counts[1] < 2.2 * shuffle_counts[0] < 2.2 * 8_000


def compute_expected_components(slot_values):
    """Return connected components of pages sharing two slot values, i.e. reaching 85% similarity."""
    first_page_by_pair, edges = {}, []
    for page, values in enumerate(slot_values):
        for slot_pair in combinations(enumerate(values), 2):
            edges.append((first_page_by_pair.setdefault(slot_pair, page), page))
    return union_find(len(slot_values), *np.array(edges).T).tolist()


def test_handles_long_texts_and_null_or_duplicate_ids(spark):
    words = [str(n) for n in range(200_004)]
    long_text = " ".join(words)
    reversed_tail_text = " ".join(words[:150_000] + words[:149_999:-1])
    texts = [
        long_text,
        f"{long_text} more",
        reversed_tail_text,
        "a b",
        "a b",
        "a b",
        "c d",
        "e f",
    ]
    result_df = find_near_duplicates(
        documents(spark, texts, [5, 4, 3, 7, 7, None, 7, None])
    )
    assert rows(result_df, *COLUMNS) == sort_rows(
        [(5, 200_000, 4, False), (4, 200_001, 4, True), (3, 200_000, 3, True)]
        + [(7, 1, 7, True)] * 3
        + [(None, 1, 7, False), (None, 1, None, True)]
    )


def test_empty_table(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_merges_union_find_trees_across_tasks(spark):
    edges = [(n, n + 2) for n in range(60)]
    Random(2).shuffle(edges)
    with ScratchSpace() as scratch:
        edges_df = scratch.store(
            spark.createDataFrame(edges, "node bigint, other bigint")
        )
        assert rows(find_roots(edges_df, scratch, 35)) == [
            (n, n % 2) for n in range(62)
        ]


def test_early_stopping_matches_full_permutation_signatures():
    elements = mix(np.arange(40, dtype=np.uint64))
    size = 16
    hash_values = np.zeros((len(elements), size), np.uint64)
    for row, element in zip(hash_values, elements, strict=True):
        slots = list(range(size))
        draws = mix(element + np.arange(size, dtype=np.uint64) * GOLDEN_GAMMA)
        for rank, draw in enumerate(draws.tolist()):
            swap_index = rank + ((draw >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            row[slots[rank]] = rank << 32 | draw % 2**32
    signatures = super_minhash(elements, np.array([0, 1, 5, 40]), size)
    assert np.array_equal(signatures, np.minimum.reduceat(hash_values, [0, 1, 5]))


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix(np.arange(2000 * 30, dtype=np.uint64)).reshape(2000, 30)
    left, right = (
        super_minhash(side.ravel(), np.arange(2001) * 20, 128)
        for side in (unions[:, :20], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.005)
    assert estimates.var() < 0.7 * (1 / 3) * (2 / 3) / 128


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(threshold=0.01)
