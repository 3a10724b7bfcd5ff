"""Tests that mixes resumed from earlier phases match the word order of a single long mix."""

from collections import defaultdict

import pytest

from opslens.llm.mixing import MixConfig, mix_sources
from tests.support import collect_in_order, rows

SOURCES = ("books", "web", None)


@pytest.fixture(scope="module")
def docs(spark):
    data = [(n, "word " * (n * 7 % 23) or None, SOURCES[n % 3]) for n in range(24)]
    return spark.createDataFrame(
        [*data, data[1]], "doc_id bigint, text string, source string"
    )


def create_weights_df(spark, *weights):
    return spark.createDataFrame(
        zip(SOURCES, weights, strict=True), "source string, weight double"
    )


def collect_word_positions(mix):
    pieces = collect_in_order(
        mix.schedule.orderBy("position"), *"source doc_id epoch start words".split()
    )
    return [
        (*key, start + offset)
        for *key, start, word_count in pieces
        for offset in range(word_count)
    ]


def group_by_source(word_positions):
    positions_by_source = defaultdict(list)
    for source, *position in word_positions:
        positions_by_source[source].append(position)
    return positions_by_source


def test_phases_resume_without_gaps_and_share_epoch_limit(spark, docs):
    uniform_weights = create_weights_df(spark, 1.0, 1.0, 1.0)
    full_config = MixConfig(share=9, max_epochs=2)
    expected = group_by_source(
        collect_word_positions(mix_sources(docs, uniform_weights, full_config))
    )

    first = mix_sources(
        docs,
        create_weights_df(spark, 8.0, 1.0, 0.0),
        MixConfig(words=180, max_epochs=2),
    )
    second_weights = create_weights_df(spark, 1.0, 0.0, 9.0)
    second = mix_sources(
        docs, second_weights, MixConfig(words=30, max_epochs=2), first.progress(131)
    )
    last = mix_sources(docs, uniform_weights, full_config, second.progress())

    assert {
        s: len(words)
        for s, words in group_by_source(collect_word_positions(second)).items()
    } == {"books": 3, None: 27}
    assert (
        group_by_source(
            collect_word_positions(first)[:131]
            + collect_word_positions(second)
            + collect_word_positions(last)
        )
        == expected
    )
    assert dict(rows(last.progress())) == {
        source: len(expected[source]) for source in SOURCES
    }


def test_redistributes_budget_of_exhausted_sources(spark, docs):
    progress = spark.createDataFrame(
        [("web", 10**6), ("gone", 5)], "source string, used bigint"
    )
    uniform_weights = create_weights_df(spark, 1.0, 1.0, 1.0)
    mix = mix_sources(docs, uniform_weights, MixConfig(words=40), progress)
    assert rows(mix.sources, "source", "target") == [
        (None, 20),
        ("books", 20),
        ("web", 0),
    ]
    with pytest.raises(ValueError, match="fewer than 0"):
        mix_sources(
            docs, uniform_weights, None, progress.selectExpr("source", "-used AS used")
        )
