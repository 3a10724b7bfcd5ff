"""Range partitioning on a string key, so that each range can be read and replaced independently.

Ranges are disjoint and defined by their ascending *start keys*. Each ends where the next starts.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from opslens.sources.filesystem import list_child_names, allocate_unique_path

SAMPLES_PER_RANGE = 8


def find_range_index(key_col: str, start_keys: Sequence[str]) -> Column:
    """Return the zero-based index of the range containing the key, using binary search."""
    bounds = from_json(lit(json.dumps(start_keys)), "array<string>")
    strides = [2**power for power in reversed(range(len(start_keys).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return when(get(bounds, candidate) <= col(key_col), candidate).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)


def split_oversized_ranges(
    df: DataFrame,
    key_cols: Sequence[str],
    size: Column,
    start_keys: Sequence[str],
    limit: int,
) -> list[str]:
    """Return the start keys, adding split points to ranges of at least twice ``limit`` bytes.

    ``key_cols`` identifies a row and starts with the range key. Rows are sampled by its hash, with
    probability proportional to size, so only a few keys are collected per range, with no shuffle.
    """
    stride = max(limit // SAMPLES_PER_RANGE, 1)
    sampled = df.where(pmod(xxhash64(*key_cols), lit(stride)) < size).select(*key_cols)
    sample_keys = sorted(key for key, *_ in set(sampled.collect()))
    offsets = [
        *(bisect_left(sample_keys, start_key) for start_key in start_keys),
        len(sample_keys),
    ]
    split_keys = (
        sample_keys[offset]
        for start, stop in pairwise(offsets)
        for offset in range(start, stop - SAMPLES_PER_RANGE + 1, SAMPLES_PER_RANGE)[1:]
    )
    return sorted({*start_keys, *split_keys})


def write_ranges(
    df: DataFrame, key_cols: Sequence[str], start_keys: Sequence[str], prefix: str
) -> dict[str, str | None]:
    """Write sorted rows to a new directory and map each start key to its path, or None if empty.

    A key never spans multiple ranges, but a large range is written by several tasks.
    """
    names = [f"range_no={index}" for index in range(len(start_keys))]
    output_dir = allocate_unique_path(prefix, names)
    indexed = df.withColumn("range_no", find_range_index(key_cols[0], start_keys))
    ordered = indexed.hint("rebalance", "range_no").sortWithinPartitions(
        "range_no", *key_cols
    )
    ordered.write.partitionBy("range_no").parquet(output_dir)
    written = set(list_child_names(df.sparkSession, output_dir))
    paths = (f"{output_dir}/{name}" if name in written else None for name in names)
    return dict(zip(start_keys, paths, strict=True))
