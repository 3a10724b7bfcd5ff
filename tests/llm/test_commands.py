"""End-to-end tests for the corpus CLI commands. All texts and chat turns are synthetic."""

import shlex
from random import Random

import numpy as np
import pytest

from opslens.cli import EXIT_USAGE_ERROR, main
from opslens.llm.commands import PROGRAM
from opslens.llm.queries import PIECE_BPE
from opslens.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import documents, generate_text
from tests.support import rows

ENGLISH = generate_text(Random(1), 120)
FINNISH = generate_text(Random(2), 30, "fi")
TEXTS = [ENGLISH, ENGLISH, f"{ENGLISH} thing", FINNISH]


@pytest.fixture
def call(spark, tmp_path, bpe_path):
    """Write a temporary ``docs`` table and provide a CLI runner that returns the exit code."""
    documents(spark, TEXTS, langs=["en", "en", "en", "fi"]).write.parquet(
        f"{tmp_path}/docs"
    )
    paths = {
        "tmp": tmp_path,
        "bpe": bpe_path,
        "pieces": resolve_tokenizer_path(PIECE_BPE),
    }
    return lambda command: main(
        [arg.format(**paths) for arg in shlex.split(command)], PROGRAM
    )


@pytest.fixture
def result(spark, tmp_path, call):
    def run_and_read_output(command):
        assert call(command + " --output {tmp}/result") == 0
        return spark.read.parquet(f"{tmp_path}/result")

    return run_and_read_output


@pytest.mark.parametrize(
    ("line", "kept"),
    [
        ("filter-languages --languages fi", [3]),
        ("drop-copies --index {tmp}/index", [0, 2, 3]),
        ("drop-near-copies --similarity 0.9", [0, 3]),
    ],
)
def test_filter_commands_keep_expected_documents(result, line, kept):
    actual = rows(result(line + " --docs {tmp}/docs"), "doc_id", "text")
    assert actual == [(doc_id, TEXTS[doc_id]) for doc_id in kept]


def test_cut_repeats_removes_duplicate_substrings(result):
    actual = rows(result("cut-repeats --docs {tmp}/docs"), "doc_id", "text")
    assert actual == list(enumerate(["", "", " thing", FINNISH]))


def test_token_counts(result, library_ids):
    actual = rows(
        result("token-counts --docs {tmp}/docs --tokenizer {bpe}"), "doc_id", "n_tokens"
    )
    assert actual == [
        (doc_id, len(library_ids(text))) for doc_id, text in enumerate(TEXTS)
    ]


def test_pack(result, library_ids):
    packed_df = result(
        "pack --docs {tmp}/docs --tokenizer {bpe} --capacity 64 --end-id 7"
    )
    sequences = [np.frombuffer(ids, "<u4") for (ids,) in rows(packed_df, "token_ids")]
    assert max(map(len, sequences)) == 64
    expected = [token for text in TEXTS for token in [*library_ids(text), 7]]
    assert sorted(np.concatenate(sequences)) == sorted(expected)


def test_encode_decode_round_trip(call, result):
    call("encode --docs {tmp}/docs --model {pieces} --output {tmp}/ids.jsonl")
    decoded_df = result("decode --encoded {tmp}/ids.jsonl --model {pieces}")
    assert rows(decoded_df) == list(enumerate(TEXTS))


def test_warc_round_trip(spark, tmp_path, call, result):
    page_sql = "SELECT 1 AS page_id, 'http://a.example/' AS url, '<p>é</p>' AS html"
    spark.sql(page_sql).write.parquet(f"{tmp_path}/pages")
    call(
        "write-warc --pages {tmp}/pages --captured-at 2024-03-31T12:00 --output {tmp}/archive"
    )
    records_df = result("read-warc --archive {tmp}/archive")
    assert rows(records_df, "url", "payload") == [
        ("http://a.example/", "<p>é</p>".encode())
    ]


def test_format_chats(spark, tmp_path, result):
    turn_sql = "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, 'hi' AS text"
    spark.sql(turn_sql).write.parquet(f"{tmp_path}/turns")
    chats_df = result("format-chats --turns {tmp}/turns")
    assert rows(chats_df, "formatted") == [("<|user|>\nhi</s>\n",)]


def test_nearest(spark, tmp_path, result):
    vectors_df = spark.range(1, 4).selectExpr(
        "id AS vec_id", "array(id / 4, 0.25) AS vector"
    )
    vectors_df.write.parquet(f"{tmp_path}/vectors")
    result_df = result(
        "nearest --queries {tmp}/vectors --vectors {tmp}/vectors --k 1 --scale 4"
    )
    assert rows(result_df, "query_id", "vec_id", "score") == [
        (1, 3, 4),
        (2, 3, 7),
        (3, 2, 7),
    ]


def test_rejects_existing_output_and_unknown_language(call, tmp_path, capsys):
    assert call("drop-copies --docs {tmp}/docs --output {tmp}/docs") == EXIT_USAGE_ERROR
    assert (
        call("filter-languages --docs {tmp}/docs --languages xx --output {tmp}/new")
        == EXIT_USAGE_ERROR
    )
    stderr = capsys.readouterr().err
    assert "exists already" in stderr and "no text is labelled xx" in stderr
    assert not (tmp_path / "new").exists()


def test_mix_collocations_and_divergence(spark, tmp_path, call, result):
    (tmp_path / "weights.json").write_text('{"source": null, "weight": 1}')
    mixed_df = result("mix --docs {tmp}/docs --weights {tmp}/weights.json")
    assert rows(mixed_df, "doc_id", "text") == list(enumerate(TEXTS))
    assert (
        call("collocations --docs {tmp}/docs --min-count 3 --output {tmp}/phrases") == 0
    )
    assert set(rows(spark.read.parquet(f"{tmp_path}/phrases"), "lang")) == {("en",)}
    assert call("divergence --docs {tmp}/docs --output {tmp}/audit") == 0
    assert spark.read.parquet(f"{tmp_path}/audit/pairs").count() == 0


def test_mix_accepts_temperature_instead_of_weights(call, result):
    assert call("mix --docs {tmp}/docs --output {tmp}/unweighed") == EXIT_USAGE_ERROR
    mixed_df = result("mix --docs {tmp}/docs --temperature 2")
    assert rows(mixed_df, "doc_id", "text") == list(enumerate(TEXTS))
