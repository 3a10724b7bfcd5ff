"""Find and remove all bytes covered by a long substring that occurs more than once.

1. Find the triggers that occur more than once. A repeat cannot contain any other trigger, so only
   the phrases adjacent to these are extracted. This step prunes candidates and removes no text.
2. Store the distinct phrases as a dictionary, ranked in byte order.
3. Build the parse by encoding each text as a sequence of those ranks.
4. Combine the suffix orders of the dictionary and the parse into the corpus suffix order. Every
   removed span is the common prefix of two adjacent suffixes in that order.

All sorts use range partitioning, so even a very frequent phrase or trigger is spread across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    length,
    octet_length,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from opslens.functions.basics import fill_null
from opslens.functions.lists import bind_once
from opslens.llm.arrays import map_batches
from opslens.llm.documents import ROW_KEY, id_key, with_row_keys, staged_job, text_hash
from opslens.llm.substring_dedup.dictionary import (
    build_ranked_dictionary,
    encode_phrases_as_ranks,
)
from opslens.llm.substring_dedup.parsing import ParseConfig, cut_phrases, list_triggers
from opslens.llm.substring_dedup.suffix_order import find_repeated_spans
from opslens.workspace import materialize

_POSITION_SCHEMA = "id_key bigint, text_hash bigint, at int"


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove repeated substrings and return ``doc_id, n_bytes, removed, kept`` for every row.

    Each text is processed in full as UTF-8 bytes. A byte is removed if it is part of a substring of
    ``min_bytes`` that also occurs elsewhere in the input, including in the same text. All
    occurrences are removed, and matches never cross text boundaries. ``removed`` lists the maximal
    spans as zero-based ``start, stop`` offsets, and ``kept`` holds the remaining bytes.

    Null text is treated as empty. Duplicate rows count as repeated text regardless of id, and ids
    pass through unchanged, including nulls. A very long text is parsed in slices and needs a few
    times its size in memory. Empty input returns no rows, and other columns are ignored.
    """
    return _with_removed_spans(docs, min_bytes).select(
        "row.doc_id",
        length("content").cast("bigint").alias("n_bytes"),
        "removed",
        _remaining_content(whole_characters=False).cast("binary").alias("kept"),
    )


def without_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return all rows and columns, with ``text`` deduplicated as in :func:`remove_repeats`.

    A character is dropped entirely if any of its bytes is removed. Null text stays null.
    """
    text = when(size("removed") > 0, _remaining_content(whole_characters=True))
    row = col("row").withField("text", text.otherwise(col("row.text")))
    return _with_removed_spans(docs, min_bytes).select(row.alias("row")).select("row.*")


def find_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return ``id_key, text_hash, spans`` for each text that contains repeated substrings."""
    geometry = ParseConfig(min_bytes)
    texts = docs.where(octet_length("text") >= min_bytes).select(
        id_key(), text_hash(), col("text").cast("binary")
    )
    with staged_job(docs.sparkSession) as scratch:
        triggers = scratch.store(_find_recurring_triggers(texts, geometry))
        phrases = scratch.store(_extract_adjacent_phrases(triggers, texts, geometry))
        dictionary = build_ranked_dictionary(phrases, scratch)
        parse = scratch.store(encode_phrases_as_ranks(phrases, dictionary, geometry))
        scratch.release(triggers, phrases)
        return materialize(
            _merge_overlapping_spans(
                find_repeated_spans(dictionary, parse, geometry, scratch)
            )
        )


def _find_recurring_triggers(texts: DataFrame, geometry: ParseConfig) -> DataFrame:
    schema = f"{_POSITION_SCHEMA}, mark bigint, recurs boolean"
    return (
        map_batches(texts, list_triggers, schema, geometry=geometry)
        .withColumn("sharing", count("*").over(Window.partitionBy("mark")))
        .where(col("recurs") | (col("sharing") > 1))
        .groupBy(*ROW_KEY)
        .agg(collect_set("at").alias("triggers"))
    )


def _extract_adjacent_phrases(
    triggers: DataFrame, texts: DataFrame, geometry: ParseConfig
) -> DataFrame:
    """Extract the phrases adjacent to the given triggers.

    Rows with the same id and text share one result, so at most two copies are processed.
    """
    copy_number = row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    candidates = (
        texts.join(triggers, ROW_KEY)
        .withColumn("copy", copy_number)
        .where(col("copy") <= 2)
    )
    schema = f"{_POSITION_SCHEMA}, copy int, content binary"
    return map_batches(candidates, cut_phrases, schema, geometry=geometry)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_stop)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*ROW_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _with_removed_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each ``row`` with its text as binary ``content`` and its ``removed`` spans."""
    return (
        with_row_keys(docs)
        .join(find_repeats(docs, min_bytes), ROW_KEY, "left")
        .select("row", coalesce("spans", array()).alias("removed"))
        .withColumn("content", fill_null("row.text", "").cast("binary"))
    )


def _remaining_content(whole_characters: bool) -> Column:
    """Concatenate the content outside the removed spans. Binary/string casts preserve the bytes."""

    def extract_segments(content: Column) -> Column:
        def slice_content(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = _align_to_utf8_boundary(content, start, 1)
                stop = _align_to_utf8_boundary(content, stop, -1)
            return substring(content, start + 1, stop - start).cast("string")

        starts = array_prepend("removed.stop", 0)
        return zip_with(
            starts, array_append("removed.start", length(content)), slice_content
        )

    return concat_ws("", bind_once(col("content"), extract_segments))


def _align_to_utf8_boundary(content: Column, offset: Column, step: int) -> Column:
    """Move ``offset`` to the nearest UTF-8 character boundary in the direction of ``step``."""

    def boundary_or_null(position: Column) -> Column:
        return when(
            ~substring(content, position + 1, 1).between(b"\x80", b"\xbf"), position
        )

    return coalesce(
        *(boundary_or_null(offset + step * distance) for distance in range(4)), offset
    )
