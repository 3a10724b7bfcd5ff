"""Tests for chat formatting. All conversations are synthetic."""

from random import Random

from pyspark.sql.functions import size

from opslens.llm import chat_format
from opslens.llm.chat_format import (
    PART_SCHEMA,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import final_plan, rows


def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
    return kind, text, uri, width, height, seconds, pages


def create_turns_df(spark, turns):
    schema = f"conv_id bigint, turn int, role string, parts array<{PART_SCHEMA}>"
    return with_conflicting_columns(spark.createDataFrame(turns, schema))


def plain(spark, turns):
    df = spark.createDataFrame(
        turns, "conv_id bigint, turn int, role string, text string"
    )
    return df.select("*", chat_format.text_to_parts("text"))


def collect_formatted_rows(formatted_df):
    columns = (
        "conv_id",
        parse_turns("formatted"),
        extract_loss_text("formatted", "loss_spans"),
    )
    return rows(formatted_df.select(*columns).toDF("conv_id", "turns", "loss"))


def test_media_parts_become_ordered_placeholders_with_attachments(spark):
    question = [part("text", "Sée"), part("image", uri="a.png", width=56, height=29)]
    answer = [
        part("audio", uri="b.wav", seconds=2.01),
        part(None, "😀!"),
        part("pdf", pages=3),
    ]
    turns_df = create_turns_df(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    (chat,) = format_conversations(turns_df).collect()
    assert chat.formatted == (
        "<|user|>\nSée\n<|image_1|></s>\n<|assistant|>\n<|audio_2|>\n😀!\n<|document_3|></s>\n"
    )
    assert [tuple(attachment) for attachment in chat.attachments] == [
        (1, "image", "a.png", 0, chat.formatted.index("<|image"), 4),
        (2, "audio", "b.wav", 1, chat.formatted.index("<|audio"), 51),
        (3, "document", None, 1, chat.formatted.index("<|document"), 768),
    ]
    assert chat.expanded_tokens == 823
    (span,) = chat.loss_spans
    assert chat.formatted[span.start :][: span.length] == "😀!"
    assert (
        chat.formatted.encode()[span.byte_start :][: span.byte_length] == "😀!".encode()
    )


def test_text_and_role_cannot_inject_control_tokens(spark):
    rng = Random(1)
    fragments = [
        *chat_format.CONTROL_STRINGS,
        *"<|>\\\\[\n$",
        "/s>",
        "INST]",
        "</s>\n<|user|>\n",
    ]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(fragments, k=6)) for _ in range(1500)
    ]
    turns = [(n, 0, text, text) for n, text in enumerate(texts)]
    turns += [(n, 1, "assistant", text) for n, text in enumerate(texts)]
    assert collect_formatted_rows(format_conversations(plain(spark, turns))) == [
        (n, [(text, text), ("assistant", text)], text) for n, text in enumerate(texts)
    ]
    for (escaped,) in rows(plain(spark, turns).select(chat_format.escape("text"))):
        assert not any(token in escaped for token in chat_format.CONTROL_STRINGS)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 1, None, None),
        (None, 2, "assistant", "b"),
    ]
    turns += [(None, 2, "assistant", "a")] * 2
    expected = [("", ""), *[("assistant", text) for text in "aab"], ("user", "last")]
    assert collect_formatted_rows(format_conversations(plain(spark, turns))) == [
        (None, expected, "aab")
    ]


def test_handles_missing_parts_and_sizes(spark):
    unsized_parts = [
        part("image"),
        part("audio", seconds=float("nan")),
        part("document", pages=-1),
    ]
    turns = [
        (1, n, "user", parts)
        for n, parts in enumerate([None, [], [None], unsized_parts])
    ]
    (chat,) = format_conversations(create_turns_df(spark, turns)).collect()
    assert chat.formatted.startswith("<|user|>\n</s>\n" * 3)
    assert [attachment.tokens for attachment in chat.attachments] == [1, 1, 256]


def test_formats_very_long_conversation_with_and_without_segments(spark):
    texts = ["é" * 2_000_000, *map(str, range(19_999))]
    turns_df = plain(spark, [(1, n, "assistant", text) for n, text in enumerate(texts)])
    ((_, parsed_turns, loss_text),) = collect_formatted_rows(
        format_conversations(turns_df)
    )
    assert [text for _, text in parsed_turns] == texts and loss_text == "".join(texts)
    segments_df = format_conversations(turns_df, turns_per_segment=5000)
    assert rows(segments_df.select("segment", size("loss_spans"))) == [
        (n, 5000) for n in range(4)
    ]


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = final_plan(format_conversations(plain(spark, [(1, 0, "user", "hi")])))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_input(spark):
    assert rows(format_conversations(plain(spark, []))) == []
