"""Tests for source mixing against iterative budget allocation and a sequential fair queue."""

import heapq
import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest

from opslens.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    build_mixed_texts,
    temperature_weights,
)
from opslens.workspace import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import LARGE_DATA_CONF, collect_in_order, rows

WEIGHTS = {"hot": 1, "mid": 3, "tiny": 5, "small": 2, None: 0.5}
RECIPE = MixConfig(share=1.5, max_epochs=2)


def compute_expected_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets by iteratively redistributing the excess of capped sources."""
    targets, budget = {}, Fraction(budget)
    active = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    while True:
        allocations = {
            s: budget * weight / sum(active.values()) for s, weight in active.items()
        }
        capped = [
            source
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not capped:
            return {
                source: float((targets | allocations).get(source, 0))
                for source in sizes
            }
        for source in capped:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del active[source]


def create_weights_df(spark, weights):
    data = [
        (source, None if weight is None else float(weight))
        for source, weight in weights
    ]
    return spark.createDataFrame(data, "source string, weight double")


def build_corpus():
    rng = Random(1)
    sources = (
        ["hot"] * 300 + ["mid"] * 150 + ["tiny"] * 3 + ["small"] * 20 + [None] * 100
    )
    return [generate_text(rng, rng.randrange(40)) for _ in sources], sources


def mixed(spark, config, partitions=3):
    texts, sources = build_corpus()
    docs = documents(spark, texts, sources=sources, partitions=partitions)
    return mix_sources(docs, create_weights_df(spark, WEIGHTS.items()), config)


@pytest.fixture(scope="module")
def mix(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        return mixed(spark, RECIPE)


def test_targets_are_capped_redistributed_and_met(mix):
    sizes = Counter()
    for text, source in zip(*build_corpus(), strict=True):
        sizes[source] += len(text.split())
    targets = compute_expected_targets(sizes, WEIGHTS, 1.5 * sizes.total(), 2)
    assert dict(rows(mix.sources, "source", "target")) == pytest.approx(targets)
    assert (
        1 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )

    sampled = Counter()
    for source, size, word_count in rows(mix.documents, "source", "size", "taken"):
        assert word_count <= 2 * size
        sampled[source] += word_count
    assert all(
        0 <= sampled[source] - math.floor(targets[source]) < len(sizes)
        for source in sizes
    )
    assert sampled.total() <= 1.5 * sizes.total()


def test_schedule_matches_weighted_fair_queuing(mix):
    schedule = sorted(mix.schedule.collect())
    queues = defaultdict(list)
    targets = dict(rows(mix.sources, "source", "target"))
    for piece in schedule:
        queues[piece.source].append(piece)

    def iter_finish_times(source):
        cumulative_words = accumulate(piece.words for piece in queues[source])
        for word_count, piece in zip(cumulative_words, queues[source], strict=True):
            yield word_count / targets[source], source or "", piece

    assert [
        piece for *_, piece in heapq.merge(*map(iter_finish_times, queues))
    ] == schedule
    end_positions = accumulate(piece.words for piece in schedule)
    assert [piece.position + piece.words for piece in schedule] == list(end_positions)


def test_each_epoch_reshuffles_the_whole_source(mix):
    schedule = rows(
        mix.schedule.where("source = 'small'"), "position", "epoch", "doc_id"
    )
    first, second = (
        [doc_id for _, epoch, doc_id in schedule if epoch == n] for n in (0, 1)
    )
    assert [doc_id for *_, doc_id in schedule] == first + second
    assert sorted(first) == sorted(second) and sorted(first) != first != second


def test_schedule_depends_on_seed_but_not_partitioning(spark, mix):
    assert rows(mixed(spark, RECIPE, partitions=1).schedule) == rows(mix.schedule)
    reseeded_mix = mixed(spark, MixConfig(share=1.5, max_epochs=2, seed=1))
    assert rows(reseeded_mix.schedule) != rows(mix.schedule)


def test_whole_documents_mode_never_truncates(spark):
    result = mixed(spark, MixConfig(words=5_000, max_epochs=3, whole_documents=True))
    sampled = rows(result.documents, "size", "taken")
    assert all(
        word_count in range(0, 3 * size + 1, size or 1) for size, word_count in sampled
    )
    assert 5_000 - 40 < sum(word_count for _, word_count in sampled) <= 5_000


def test_texts_are_ordered_and_long_text_is_truncated_to_target(spark):
    long_text = " ".join(map(str, range(200_000)))
    docs = documents(spark, [long_text, " a\tb\n"], sources=["long", "short"])
    mix = mix_sources(
        docs, create_weights_df(spark, [("long", 1), ("short", 1)]), MixConfig(1, 8, 2)
    )
    assert collect_in_order(build_mixed_texts(docs, mix)) == [
        (0, "short", 1, 0, " a\tb\n"),
        (2, "long", 0, 0, "0 1 2 3 "),
        (6, "short", 1, 1, " a\tb\n"),
    ]


def test_truncating_long_text_preserves_whitespace(spark):
    words = [f"é{number}\t\n " for number in range(300_000)]
    docs = documents(spark, ["\v" + "".join(words)])
    mix = mix_sources(
        docs, create_weights_df(spark, [(None, 1)]), MixConfig(words=250_000)
    )
    assert collect_in_order(build_mixed_texts(docs, mix), "text") == [
        ("\v" + "".join(words[:250_000]),)
    ]


def test_higher_temperature_flattens_source_weights(spark):
    docs = documents(
        spark, ["x " * 60, " x" * 40, "a b c d", None], sources=["a", "a", None, "b"]
    )
    for temperature, large, small in ((1, 100, 4), (2, 10, 2), (math.inf, 1, 1)):
        assert dict(rows(temperature_weights(docs, temperature))) == {
            "a": large,
            None: small,
            "b": 0,
        }
    with pytest.raises(ValueError, match="temperature"):
        temperature_weights(docs, math.nan)


def test_handles_edge_case_rows_and_weights(spark):
    texts = [*EDGE_CASE_TEXTS, "a b", "a b", "c", "unweighed", "weightless", None]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 51, 52, 53]
    sources = [None] * len(EDGE_CASE_TEXTS) + [
        "",
        "",
        "",
        "unweighed",
        "weightless",
        "blank",
    ]
    weights = create_weights_df(
        spark, [(None, 1), ("", 1), ("", 1), ("weightless", None), ("blank", 9)]
    )
    mix = mix_sources(
        documents(spark, texts, ids, sources=sources), weights, MixConfig(10, None, 2)
    )
    sizes = [len((text or "").encode().split()) for text in texts]
    assert Counter(rows(mix.documents, "doc_id", "size", "taken")) == Counter(
        (doc_id, size, 0 if source else 2 * size)
        for doc_id, size, source in zip(ids, sizes, sources, strict=True)
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "\uffff", "😀", None]
    docs = documents(spark, ["x"] * 12, sources=sources * 2)
    assert dict(rows(cyclic_weights(docs, (3, 1, 2, 7)))) == dict(
        zip(sources, (3, 1, 2, 7, 3, 1), strict=True)
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    mix = mix_sources(docs, cyclic_weights(docs, [1]))
    assert rows(mix.documents) == rows(mix.schedule) == rows(mix.sources) == []


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="weights must"):
        mix_sources(documents(spark, []), create_weights_df(spark, [("a", weight)]))
