r"""Chat formatting for conversations with typed content parts, using DataFrame functions.

A turn is rendered as ``<|role|>\n``, its newline-separated parts, and ``</s>\n``. Text parts are
rendered inline. An image, audio or document part becomes a placeholder such as ``<|image_2|>``,
numbered sequentially within the conversation, and is recorded as an attachment together with the
number of tokens that a model will expand it to.

Text is escaped to prevent special token injection: a backslash is inserted after the first
character of every control string, even if backslashes are already there. For example, ``</s>``
becomes ``<\/s>``. The escaping is reversible.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    greatest,
    least,
    length,
    lit,
    nanvl,
    octet_length,
    posexplode_outer,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from opslens.functions.basics import ColumnOrName, as_column, floor_div, once, fill_null
from opslens.functions.lists import bind_once

PART_SCHEMA = (
    "struct<kind: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)

TAG_OPEN = "<|"
TAG_CLOSE = "|>"
HEADER_CLOSE = "|>\n"
TURN_END = "</s>\n"

# This template's delimiters, plus special tokens used by tokenizers of the same family.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


@dataclass(frozen=True)
class PartVisitor:
    """Converts each content part to ``kind, text, tokens``. Subclass it for another model.

    The fields determine how many tokens an attachment expands to. A null, NaN or non-positive
    size defaults to the minimum: one patch, one token or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on ``kind``, treating null as text and unknown kinds as documents."""
        kind = fill_null(part["kind"], "text")
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Return the escaped text, with no attachment tokens."""
        return _build_part_result("text", lit(0), escape(fill_null(part["text"], "")))

    def visit_image(self, part: Column) -> Column:
        """Count one token per square image patch, including partial patches."""
        n_cols, n_rows = (
            _count(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _build_part_result("image", n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        """Count tokens in proportion to the audio duration."""
        return _build_part_result(
            "audio", _count(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Count a fixed number of tokens per page."""
        return _build_part_result(
            "document", _count(part["pages"]) * self.tokens_per_page
        )


def text_to_parts(text: ColumnOrName) -> Column:
    """Wrap plain text in a single-element ``parts`` array."""
    null_fields = (lit(None) for _ in range(5))
    return array(
        struct(lit("text"), as_column(text), *null_fields).cast(PART_SCHEMA)
    ).alias("parts")


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor | None = None,
    trained_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format ``conv_id, turn, role, parts`` rows; ``parts`` is an array of :data:`PART_SCHEMA`.

    Returns one row per conversation, with these columns:

    - ``conv_id``, ``segment`` and the ``formatted`` text.
    - ``loss_spans``: zero-based spans of the text parts of ``trained_role``, both in code points
      (``start``, ``length``) and in UTF-8 bytes (``byte_start``, ``byte_length``).
    - ``attachments``: ``number, kind, uri, turn, start, tokens`` for each placeholder, in order.
    - ``expanded_tokens``: the total number of attachment tokens.

    Each output row is built in a single task. If conversations may be too large for that, set
    ``turns_per_segment`` to split them by turn number into independently formatted segments.

    A null role, text, part or parts array is treated as empty. Null IDs form one conversation.
    Null turn numbers sort last, ties are broken by role and then by content, and duplicate rows
    are kept as separate turns. Empty input returns no rows, and extra columns are ignored.
    """
    keys = ["conv_id", "segment"]
    segment = floor_div(col("turn"), turns_per_segment) if turns_per_segment else lit(0)
    turn_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("turn"), "role", "parts"
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("turn_no", "part_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    parts = (
        turns.select("conv_id", "turn", fill_null("role", "").alias("role"), "parts")
        .withColumn("segment", segment.cast("bigint"))
        .withColumns(
            {"turn_no": row_number().over(turn_window), "n_parts": size("parts")}
        )
        .select("*", posexplode_outer("parts").alias("part_no", "part"))
        .withColumn("visited", once((visitor or PartVisitor()).visit(col("part"))))
        .select(
            *keys,
            "turn",
            "role",
            "turn_no",
            "part_no",
            "n_parts",
            "part.uri",
            "visited.*",
        )
    )

    is_text = col("kind") == "text"
    header = concat(lit(TAG_OPEN), escape("role"), lit(HEADER_CLOSE))
    placeholder = concat(lit(TAG_OPEN), "kind", lit("_"), "number", lit(TAG_CLOSE))
    rendered = parts.withColumn(
        "number", count_if(~is_text).over(running_window)
    ).withColumns(
        {
            "before": when(col("part_no") > 0, "\n").otherwise(header),
            "text": when(is_text, col("text")).otherwise(placeholder),
            "after": when(col("part_no") < col("n_parts") - 1, "").otherwise(TURN_END),
        }
    )
    span_cols = {}
    for prefix, size_fn in (("", length), ("byte_", octet_length)):
        tail_size = size_fn("text") + size_fn("after")
        span_cols[f"{prefix}start"] = (
            F.sum(size_fn("before") + tail_size).over(running_window) - tail_size
        )
        span_cols[f"{prefix}length"] = size_fn("text")

    def collect_sorted(condition: Column, *fields: ColumnOrName) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    pieces = collect_sorted(
        lit(True), "start", concat("before", "text", "after").alias("piece")
    )
    attachments = collect_sorted(
        ~is_text, "number", "kind", "uri", "turn", "start", "tokens"
    )
    return (
        rendered.withColumns(span_cols)
        .groupBy(*keys)
        .agg(
            concat_ws("", pieces["piece"]).alias("formatted"),
            collect_sorted(is_text & (col("role") == trained_role), *span_cols).alias(
                "loss_spans"
            ),
            attachments.alias("attachments"),
            F.sum("tokens").alias("expanded_tokens"),
        )
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse formatted text into one ``role, text`` struct per turn, preserving placeholders."""

    def parse_turn(turn_text: Column) -> Column:
        inner = substr(turn_text, lit(len(TAG_OPEN) + 1))
        fields = split(inner, re.escape(HEADER_CLOSE), 2)
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return transform(
        F.filter(split(formatted, TURN_END), lambda text: text != ""), parse_turn
    )


def extract_loss_text(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Extract and unescape the text of each loss span, then concatenate without a separator."""

    def extract_spans(formatted_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = (span["byte_start"] + 1).cast("int")
            return unescape(
                substring(formatted_bytes, start, span["byte_length"]).cast("string")
            )

        return transform(loss_spans, extract_span)

    return concat_ws("", bind_once(as_column(formatted).cast("binary"), extract_spans))


def escape(text: ColumnOrName) -> Column:
    """Escape each control string by inserting a backslash after its first character."""
    return regexp_replace(text, _control_prefix_pattern(""), r"$0\\")


def unescape(text: ColumnOrName) -> Column:
    """Remove the backslashes inserted by :func:`escape`."""
    return regexp_replace(text, "(" + _control_prefix_pattern(r"\\") + r")\\", "$1")


def _control_prefix_pattern(required_escape: str) -> str:
    """Build a regex for the first character of a control string, allowing backslashes after it."""
    return "|".join(
        rf"{re.escape(control[0])}(?={required_escape}\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )


def _build_part_result(kind: str, tokens: Column, text: Column | None = None) -> Column:
    return struct(
        lit(kind).alias("kind"),
        lit(text).cast("string").alias("text"),
        tokens.cast("bigint").alias("tokens"),
    )


def _count(value: Column) -> Column:
    """Round a value up and clamp it to the positive 32-bit integer range."""
    number = nanvl(value.cast("double"), lit(1.0))
    return ceil(least(greatest(number, lit(1.0)), lit(2.0**31 - 1)))
