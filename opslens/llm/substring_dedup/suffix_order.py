"""Derive the corpus suffix order from the suffix orders of the dictionary and the parse.

A corpus suffix is a phrase suffix followed by a parse suffix. Phrase suffixes are prefix-free, so
each has its own block of the suffix array, ordered by the parse suffixes as rank sequences. These
are compared only as far as a substring of the minimum match length extends. No such substring spans
two blocks, so the order between blocks does not matter.

A suffix has its longest common prefix (LCP) with one of its two neighbours. Neighbours are compared
rank by rank, and only the first mismatched pair of phrases is fetched from the dictionary and
compared as bytes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, substr, substring, when
from pyspark.sql.pandas.types import from_arrow_schema

from opslens.llm.arrays import (
    Batches,
    common_prefix_lengths,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from opslens.llm.documents import ROW_KEY
from opslens.llm.substring_dedup.dictionary import build_suffix_blocks
from opslens.llm.substring_dedup.parsing import ParseConfig
from opslens.operators.joins import lookup_join
from opslens.workspace import ScratchSpace

# Corpus position is the final tiebreaker, so equal suffixes can be split across range partitions.
_ORDER = ["block", "back", "ranks", *ROW_KEY, "at"]

_TEXT = dict.fromkeys(ROW_KEY, pa.int64())
_ONWARD = {"ranks": pa.list_(pa.int64()), "heads": pa.list_(pa.int32())}
_FROM_TRIGGER = _TEXT | {"at": pa.int32(), "extent": pa.int32()} | _ONWARD
_PARSE_SUFFIX = pa.schema(_FROM_TRIGGER | {"rank": pa.int64()})
_SUFFIX = _FROM_TRIGGER | {"block": pa.int64(), "back": pa.int32()}
_MATCH = _TEXT | {
    "start": pa.int32(),
    "stop": pa.int32(),
    "own": pa.int64(),
    "other": pa.int64(),
}
_COMPARED = pa.schema(_MATCH | {"border": pa.struct(_SUFFIX)})


def find_repeated_spans(
    dictionary: DataFrame,
    parse: DataFrame,
    geometry: ParseConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``start, stop`` spans where adjacent suffixes share at least ``min_bytes`` bytes."""

    def compare(suffixes: DataFrame) -> DataFrame:
        schema = from_arrow_schema(_COMPARED).toDDL()
        compared = map_batches(
            suffixes.select(*_SUFFIX),
            _match_adjacent_suffixes,
            schema,
            geometry=geometry,
        )
        return scratch.store(compared)

    within_partitions = compare(
        corpus_order(
            build_suffix_blocks(dictionary, geometry, scratch), parse, geometry
        )
    )
    # A second pass over each partition's first and last rows compares neighbours across partitions.
    boundary_rows = within_partitions.dropna(subset="border").select("border.*")
    across_partitions = compare(
        boundary_rows.repartition(1).sortWithinPartitions(*_ORDER)
    )
    matches = within_partitions.unionByName(across_partitions).drop("border")

    partial_matches = matches.where(col("own").isNotNull())
    for side in ("own", "other"):
        tails = dictionary.select(
            "rank", substr("content", lit(geometry.trigger_bytes + 1))
        )
        partial_matches = lookup_join(
            partial_matches, tails.toDF(side, f"{side}_tail"), side
        )
    tail_lcp = _common_prefix_length("own_tail", "other_tail", geometry.max_head)
    extended_matches = partial_matches.withColumn(
        "stop", col("stop") + tail_lcp
    ).select(*matches.columns)
    spans = (
        matches.where(col("own").isNull())
        .unionByName(extended_matches)
        .drop("own", "other")
    )
    return spans.where(col("stop") - col("start") >= geometry.min_bytes)


def corpus_order(
    blocks: DataFrame, parse: DataFrame, geometry: ParseConfig
) -> DataFrame:
    """Return the suffixes starting ``back`` bytes before trigger offset ``at``, sorted by block.

    ``ranks`` and ``heads`` describe the phrases from that trigger onward. Where the parse has a
    short period, as in a line of dashes, one suffix represents those in the next ``extent`` bytes.
    """
    sorted_parse = parse.repartition(*ROW_KEY).sortWithinPartitions(
        *ROW_KEY, "copy", "at"
    )
    schema = from_arrow_schema(_PARSE_SUFFIX).toDDL()
    suffixes = map_batches(sorted_parse, _parse_suffixes, schema, geometry=geometry)
    return lookup_join(suffixes, blocks, "rank").drop("rank").orderBy(*_ORDER)


def _parse_suffixes(batches: Batches, geometry: ParseConfig) -> Batches:
    """Yield parse suffixes, buffering trailing rows whose suffixes may span into the next batch."""
    buffered, n_processed = [], 0
    for batch in batches:
        phrases = pa.concat_batches([*buffered, batch])
        n_ready = max(len(phrases) - geometry.reach, n_processed)
        yield _suffixes_at(np.arange(n_processed, n_ready), phrases, geometry)
        n_processed = min(n_ready, 1)
        buffered = [phrases[n_ready - n_processed :]]
    for phrases in buffered:
        yield _suffixes_at(np.arange(n_processed, len(phrases)), phrases, geometry)


def _suffixes_at(
    rows: np.ndarray, phrases: pa.RecordBatch, geometry: ParseConfig
) -> pa.RecordBatch:
    """Return the parse suffixes starting at ``rows``, each with the preceding phrase's ``rank``."""
    positions, ranks, heads = (
        phrases[name].to_numpy() for name in ("at", "rank", "head")
    )
    key_changes = (
        run_start_mask(phrases[name].to_numpy()) for name in (*ROW_KEY, "copy")
    )
    is_run_start = np.logical_or.reduce(
        [*key_changes, positions != np.roll(positions + heads, 1)]
    )
    # Pad the offsets between non-contiguous phrases so that no suffix can extend across the gap.
    offsets = (
        lengths_to_offsets(heads)[:-1] + np.cumsum(is_run_start) * geometry.min_bytes
    )
    rows = rows[~is_run_start[rows]]
    last_rows = np.searchsorted(offsets, offsets[rows] + geometry.reach, "right") - 1

    order = np.argsort(ranks, kind="stable")
    periods = np.zeros_like(offsets)
    periods[order[1:]] = np.diff(offsets[order]) * ~run_start_mask(ranks[order])[1:]
    cycle_ids = np.cumsum(
        run_start_mask(periods) | (periods == 0) | (periods > geometry.max_head)
    )
    is_full_length = (
        offsets[last_rows] + heads[last_rows] >= offsets[rows] + geometry.reach
    )
    is_periodic = is_full_length & (cycle_ids[rows - 1] == cycle_ids[last_rows])
    group_starts = np.flatnonzero(
        run_start_mask(np.where(is_periodic, cycle_ids[rows], -rows))
    )
    extents = (
        np.maximum.reduceat(positions[rows], group_starts)
        - positions[rows[group_starts]]
    )

    rows, lengths = rows[group_starts], (last_rows - rows + 1)[group_starts]
    list_columns = (
        to_list_array(c[ranges(rows, lengths)], lengths_to_offsets(lengths))
        for c in (ranks, heads)
    )
    columns = [phrases[name].take(rows) for name in (*ROW_KEY, "at")]
    return pa.record_batch(
        [*columns, extents, *list_columns, ranks[rows - 1]], schema=_PARSE_SUFFIX
    )


def _match_adjacent_suffixes(batches: Batches, geometry: ParseConfig) -> Batches:
    """Yield matches between adjacent rows of a sorted partition, then its first and last rows."""
    boundary_rows: list[pa.RecordBatch] = []
    for batch in batches:
        suffixes = pa.concat_batches([*boundary_rows[-1:], batch])
        boundary_rows = [boundary_rows[0] if boundary_rows else batch[:1], batch[-1:]][
            : len(suffixes)
        ]
        matches = _build_match_columns(suffixes, geometry)
        yield pa.record_batch([*matches, pa.nulls(len(matches[0]))], schema=_COMPARED)
    for row in boundary_rows:
        yield pa.RecordBatch.from_pylist([{"border": row.to_pylist()[0]}], _COMPARED)


def _build_match_columns(suffixes: pa.RecordBatch, geometry: ParseConfig) -> list:
    """Build the :data:`_MATCH` columns: a span and the two phrases the match may extend into."""
    ranks, heads = (suffixes[name].flatten().to_numpy() for name in ("ranks", "heads"))
    lengths = suffixes["ranks"].value_lengths().to_numpy()
    lookbacks = suffixes["back"].to_numpy()
    positions = suffixes["at"].to_numpy()
    offsets = lengths_to_offsets(lengths)
    same_block = ~(
        run_start_mask(suffixes["block"].to_numpy()) | run_start_mask(lookbacks)
    )[1:]

    lcp_phrases = common_prefix_lengths(ranks, offsets)
    byte_offsets = lengths_to_offsets(heads)
    lcp_bytes = byte_offsets[offsets[:-2] + lcp_phrases] - byte_offsets[offsets[:-2]]
    can_extend = (lcp_bytes < geometry.reach) & (
        lcp_phrases < np.minimum(lengths[:-1], lengths[1:])
    )
    mismatch_indices = (
        np.stack([offsets[:-2], offsets[1:-1]]) + lcp_phrases * can_extend
    )
    max_match_bytes = (
        lookbacks[1:]
        + geometry.trigger_bytes
        + lcp_bytes
        + can_extend * heads[mismatch_indices].min(axis=0)
    )
    is_candidate = same_block & (max_match_bytes >= geometry.min_bytes)

    # If a suffix matches one neighbour to the full comparison depth, its other match is redundant.
    is_full_match = same_block & (lcp_bytes >= geometry.reach)
    emit_mask = np.stack([is_candidate, is_candidate])
    emit_mask[0, 1:] &= ~is_full_match[:-1]
    emit_mask[1, :-1] &= is_full_match[:-1] | ~is_full_match[1:]
    sides, pairs = np.nonzero(emit_mask)
    rows = pairs + sides
    full_match_bytes = geometry.reach + suffixes["extent"].to_numpy()[rows]
    return [
        *(suffixes[name].take(rows) for name in ROW_KEY),
        positions[rows] - lookbacks[rows],
        positions[rows]
        + geometry.trigger_bytes
        + np.where(is_full_match[pairs], full_match_bytes, lcp_bytes[pairs]),
        *(
            pa.array(ranks[mismatch_indices[s, pairs]], mask=~can_extend[pairs])
            for s in (sides, 1 - sides)
        ),
    ]


def _common_prefix_length(left: str, right: str, max_length: int) -> Column:
    """Compute the common prefix length in bytes of two unequal values, using binary search."""

    def extend_prefix(acc: Column, stride: Column) -> Column:
        is_match = substring(left, 1, acc + stride) == substring(right, 1, acc + stride)
        return when(is_match, acc + stride).otherwise(acc)

    strides = [2**power for power in reversed(range(max_length.bit_length()))]
    return aggregate(lit(strides), lit(0), extend_prefix)
