"""Bloom filter for pruning join input before the shuffle.

The filter is built from 64-bit hashes and stored as a table of words. Its size is bounded, so it
can always be broadcast. It has no false negatives, but the false positive rate is about 1% at a
million hashes and rises as the filter fills, so it must be followed by an exact join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

WORD_BITS = 18
BITS_PER_HASH = 3


def build_bloom_filter(rows: DataFrame, hash_col: str) -> DataFrame:
    """Build a Bloom filter of at most ``2**WORD_BITS`` rows from a hash column."""
    return rows.groupBy(_word(hash_col).alias("_word")).agg(
        bit_or(_bit_mask(hash_col)).alias("_bits")
    )


def split_by_bloom_filter(
    rows: DataFrame, hash_col: str, sieve: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of the Bloom filter ``sieve``."""
    joined = rows.withColumn("_word", _word(hash_col)).join(
        broadcast(sieve), "_word", "left"
    )
    may_match = (
        col("_bits").bitwiseAND(_bit_mask(hash_col)).eqNullSafe(_bit_mask(hash_col))
    )
    return joined.where(may_match).drop(*sieve.columns), joined.where(~may_match).drop(
        *sieve.columns
    )


def _word(hash_col: str) -> Column:
    return shiftrightunsigned(hash_col, 64 - WORD_BITS)


def _bit_mask(hash_col: str) -> Column:
    offsets = (
        shiftright(hash_col, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_HASH)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
