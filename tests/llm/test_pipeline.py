"""Tests for the corpus pipeline on synthetic documents with known data quality issues."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, regexp_count, when

import corpus_pipeline
from opslens.workspace import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    duplicate = generate_text(rng, 80)
    near_duplicate = generate_text(rng, 200, "fi")
    passage = generate_text(rng, 60)
    return [
        generate_text(rng, 100_000),
        generate_text(rng, 3, "fi"),
        None,
        "12 + 34",
        duplicate,
        duplicate.replace(" ", "  "),
        near_duplicate,
        f"{near_duplicate} kkaja",
        f"{generate_text(rng, 40)}({passage})",
        f"[{passage}]{generate_text(rng, 40)}",
        passage,
        "",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    langs = ["en", None, "en", "en", "en", "en", "fi", "fi", "en", "en", "en", "en"]
    df = documents(spark, texts, langs=langs).withColumn("n_chars", length("text"))
    return df.unionByName(df.where("doc_id = 6"))


def test_each_stage_removes_expected_documents(spark, docs, texts):
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert ids_by_stage == [
        [0, 1, 4, 5, 6, 6, 7, 8, 9, 10],
        [0, 1, 5, 6, 7, 8, 9, 10],
        [0, 1, 5, 6, 8, 9, 10],
        [0, 1, 5, 6, 8, 9],
    ]
    expected = {n: texts[n].replace(texts[10], "") for n in ids_by_stage[-1]}
    assert rows(docs, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected.items()
    ]


def test_run_packs_cleaned_documents(spark, docs, texts, tmp_path, library_ids):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids")
    assert list(dict(pieces)) == [0, 1, 5, 6, 8, 9]
    expected_ids = library_ids(texts[9].replace(texts[10], ""))
    assert np.frombuffer(dict(pieces)[9], "<u4").tolist() == [*expected_ids, 0]


def test_language_id_without_labels_drops_only_texts_with_no_letters(spark):
    unlabelled_df = documents(spark, ["word", "12", None])
    for df in (unlabelled_df, unlabelled_df.drop("lang")):
        assert rows(corpus_pipeline.language_id(spark, df, "unused"), "text") == [
            ("word",)
        ]


@pytest.mark.parametrize("withheld", ["de", "en", "es", "fr"])
def test_language_id_drops_languages_unseen_in_training(spark, data_root, withheld):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumns(
        {
            "is_learned": col("lang") != withheld,
            "words": regexp_count("text", lit(r"\S+")),
        }
    )
    docs = docs.withColumn("lang", when(col("is_learned"), col("lang")))
    filtered_df = corpus_pipeline.language_id(spark, docs, "unused")
    before, after = (
        Counter(
            label
            for (label,) in rows(df.where("is_learned OR words >= 50"), "is_learned")
        )
        for df in (docs, filtered_df)
    )
    assert after[False] <= 0.1 * before[False] and after[True] >= 0.99 * before[True]


def test_language_id_keeps_only_requested_languages(spark, docs):
    filtered_df = corpus_pipeline.language_id(spark, docs, "unused", languages=["fi"])
    assert rows(filtered_df, "doc_id") == [(1,), (6,), (6,), (7,)]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 4, 4, 5, 5]),
        ("exact_dedup", [None, 3, 4, 5]),
        ("near_dedup", [None, 1, 2, 3, 4, 5]),
        ("suffix_array_dedup", [None, 3, 5, 5]),
        ("best_fit_packing", [None, 1, 1, 2, 3, 4, 4, 5, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, expected):
    rng = Random(2)
    long_text = generate_text(rng, 80)
    short_text = generate_text(rng, 5)
    null_id_text = generate_text(rng, 30)
    texts = [
        None,
        None,
        "",
        " \n",
        long_text,
        long_text,
        short_text,
        short_text,
        null_id_text,
    ]
    edge_case_df = documents(
        spark, texts, [1, 1, 2, 3, 4, 4, 5, 5, None], ["en"] * 8 + [None]
    )
    extra_df = documents(
        spark, EDGE_CASE_TEXTS[4:], range(100, 96 + len(EDGE_CASE_TEXTS))
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, edge_case_df.union(extra_df), "unused"
    )
    assert [n for (n,) in rows(result_df, "doc_id") if (n or 0) < 100] == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_table(spark, docs, stage):
    assert rows(stage(spark, docs.limit(0), "unused")) == []
