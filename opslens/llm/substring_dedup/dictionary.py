"""Build the phrase dictionary, encode the parse as ranks, and group equal phrase suffixes.

Corpus suffixes that start with the same dictionary suffix form a contiguous *block* of the suffix
array. Sorting phrases by their reversed bytes makes those with a common suffix adjacent, so a block
is an interval in that order. Suffix lengths that give the same interval also give the same order
within the block, so only the longest is kept.

The sorted phrases are processed in chunks. An interval can span any number of chunks, because the
bounds of each chunk's first and last intervals are resolved from small per-chunk summaries.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    reverse,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from opslens.functions.basics import fill_null
from opslens.llm.arrays import (
    Batches,
    common_prefix_lengths,
    flatten_bytes,
    map_batches,
    matrix_to_list_array,
    iter_row_blocks,
)
from opslens.llm.substring_dedup.parsing import ParseConfig
from opslens.operators.joins import lookup_join
from opslens.workspace import ScratchSpace

PHRASES_PER_CHUNK = 2**18
PHRASES_PER_STEP = 2**12

_NOWHERE = np.iinfo(np.int64).max

# A break is the position of a phrase whose common suffix with the previous phrase is shorter than
# a given length.
_PER_PHRASE = ["ranks", "frequencies", "heads", "shared"]
_LISTS = ["first_breaks", "last_breaks", *_PER_PHRASE]
_CHUNK = "place bigint, first binary, last binary" + "".join(
    f", {n} array<bigint>" for n in _LISTS
)


def build_ranked_dictionary(phrases: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``content, frequency, rank`` per distinct phrase, ranked in byte order with gaps."""
    phrase_counts = scratch.store(
        phrases.groupBy("content").agg(count("*").alias("frequency"))
    )
    sorted_phrases = phrase_counts.orderBy("content")
    dictionary = scratch.store(
        sorted_phrases.withColumn("rank", monotonically_increasing_id())
    )
    scratch.release(phrase_counts)
    return dictionary


def encode_phrases_as_ranks(
    phrases: DataFrame, dictionary: DataFrame, geometry: ParseConfig
) -> DataFrame:
    """Replace each phrase's content with ``rank, head``, using a 128-bit hash as the join key."""
    digest = {"high": xxhash64("content"), "low": xxhash64(lit(1), "content")}
    head_length = length("content") - geometry.trigger_bytes
    entries = dictionary.withColumns(digest).select(
        *digest, "rank", head_length.alias("head")
    )
    hashed = phrases.withColumns(digest).drop("content")
    return lookup_join(hashed, entries, list(digest)).drop(*digest)


def build_suffix_blocks(
    dictionary: DataFrame, geometry: ParseConfig, scratch: ScratchSpace
) -> DataFrame:
    """Assign phrase suffixes to blocks and return ``rank, block, back``.

    Each suffix starts ``back`` bytes before its phrase's closing trigger. Rows with equal ``block``
    and ``back`` have the same suffix. Suffixes that occur only once in the corpus are omitted.
    """
    # Reversing the hex digits also swaps each byte's nibbles, which preserves byte equality.
    reversed_content = unhex(reverse(F.hex("content"))).alias("backwards")
    sorted_phrases = dictionary.select("rank", "frequency", reversed_content).orderBy(
        "backwards"
    )
    indexed = sorted_phrases.withColumn("place", monotonically_increasing_id())
    chunks = scratch.store(
        map_batches(
            indexed,
            _summarise_chunks,
            _CHUNK,
            geometry=geometry,
            size=PHRASES_PER_CHUNK,
        )
    )
    with_bounds = chunks.select("place", *_PER_PHRASE).join(
        _cross_chunk_breaks(chunks, geometry), "place"
    )
    return scratch.store(
        map_batches(
            with_bounds, _assign_suffix_blocks, "rank bigint, block bigint, back int"
        )
    )


def _summarise_chunks(batches: Batches, geometry: ParseConfig, size: int) -> Batches:
    """Yield one summary row per chunk, keeping the bytes of only its first and last phrases."""
    sub_batches = iter_row_blocks(batches, min(size, PHRASES_PER_STEP))
    for _, chunk in groupby(
        sub_batches, lambda batch: batch["place"][0].as_py() // size
    ):
        parts = []
        first_row = None
        last_phrase = pa.array([b""])
        for batch in chunk:
            first_row = first_row or batch[:1].to_pylist()[0]
            content, offsets = flatten_bytes(
                pa.concat_arrays([last_phrase, batch["backwards"]])
            )
            heads = np.diff(offsets[1:]) - geometry.trigger_bytes
            common_lengths = (
                common_prefix_lengths(content, offsets) - geometry.trigger_bytes
            )
            parts.append(
                np.stack([batch["rank"], batch["frequency"], heads, common_lengths])
            )
            last_phrase = batch["backwards"][-1:]
        phrase_stats = np.hstack(parts)
        breaks = np.array(
            list(_first_and_last_breaks(phrase_stats[-1], first_row["place"], geometry))
        )
        list_columns = zip(_LISTS, [*breaks.T, *phrase_stats], strict=True)
        yield pa.record_batch(
            {
                "place": [first_row["place"]],
                "first": [first_row["backwards"]],
                "last": last_phrase,
            }
            | {
                name: matrix_to_list_array(values[None])
                for name, values in list_columns
            }
        )


def _first_and_last_breaks(
    common_lengths: np.ndarray, place: int, geometry: ParseConfig
) -> Iterator[tuple[int, int]]:
    """Yield the first and last break within a chunk for each suffix length before the trigger."""
    for lookback in range(1, geometry.max_head + 1):
        breaks = place + 1 + np.flatnonzero(common_lengths[1:] < lookback)
        yield breaks.min(initial=_NOWHERE), breaks.max(initial=-1)


def _cross_chunk_breaks(chunks: DataFrame, geometry: ParseConfig) -> DataFrame:
    """Find where each chunk's first interval starts and last interval stops, per suffix length."""
    breaks = posexplode(arrays_zip("first_breaks", "last_breaks")).alias(
        "depth", "ends"
    )
    suffix_length = col("depth") + 1 + geometry.trigger_bytes
    depth_window = Window.partitionBy("depth")

    def preceding_window(order: Column) -> WindowSpec:
        return depth_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    prev_suffix = lag(substring("last", 1, suffix_length)).over(
        depth_window.orderBy("place")
    )
    start_break = when(
        ~fill_null(substring("first", 1, suffix_length) == prev_suffix, False),
        col("place"),
    )
    prev_break = F.max(greatest("opening", "ends.last_breaks")).over(
        preceding_window(asc("place"))
    )
    next_break = F.min(least("opening", "ends.first_breaks")).over(
        preceding_window(desc("place"))
    )
    return (
        chunks.select("place", "first", "last", breaks)
        .withColumn("opening", start_break)
        .withColumns(
            {
                "start": coalesce("opening", prev_break),
                "stop": fill_null(next_break, _NOWHERE),
            }
        )
        .groupBy("place")
        .agg(sort_array(collect_list(struct("depth", "start", "stop"))).alias("outer"))
    )


def _assign_suffix_blocks(batches: Batches) -> Batches:
    """Scan suffixes longest first, assigning a phrase to a block whenever its interval widens."""
    for chunk in iter_row_blocks(batches, 1):
        ranks, frequencies, heads, common_lengths = (
            chunk[n].flatten().to_numpy() for n in _PER_PHRASE
        )
        chunk_start = chunk["place"][0].as_py()
        assigned_widths = np.full(len(ranks), -1)
        for outer_bounds in reversed(chunk["outer"][0].as_py()):
            lookback = outer_bounds["depth"] + 1
            breaks = 1 + np.flatnonzero(common_lengths[1:] < lookback)
            bounds = np.concatenate(
                [[outer_bounds["start"]], chunk_start + breaks, [outer_bounds["stop"]]]
            )
            counts = np.diff(breaks, prepend=0, append=len(ranks))
            starts = np.repeat(bounds[:-1], counts)
            widths = np.repeat(np.diff(bounds), counts)
            in_new_block = (
                (heads >= lookback)
                & (widths > assigned_widths)
                & ((widths > 1) | (frequencies > 1))
            )
            assigned_widths[in_new_block] = widths[in_new_block]
            lookbacks = np.full(in_new_block.sum(), lookback, np.int32)
            yield pa.record_batch(
                {
                    "rank": ranks[in_new_block],
                    "block": starts[in_new_block],
                    "back": lookbacks,
                }
            )
