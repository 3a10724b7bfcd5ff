"""Compute exact counts of all frequent phrases from the chunk dictionary.

Each phrase occurrence is weighted by its chunk's frequency. The dictionary is scanned once per
phrase length to allow Apriori pruning: an n-gram can be frequent only if both of its (n-1)-grams
are. Phrases are grouped by their bytes; hashes are used only to prune candidates.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from opslens.llm.arrays import (
    Batches,
    map_batches,
    iter_sorted_groups,
    iter_text_blocks,
)
from opslens.llm.collocations.chunks import BLOCK_BYTES, FOLDING, build_chunk_dictionary
from opslens.llm.collocations.sieve import build_bloom_filter, might_contain
from opslens.llm.words import GAP, Words
from opslens.workspace import ScratchSpace


def count_frequent_phrases(
    texts: DataFrame, max_words: int, min_count: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``lang, phrase, count, n_words`` for phrases occurring at least ``min_count`` times.

    The result includes the empty phrase, which holds the total word count for its language.
    """
    sc = texts.sparkSession.sparkContext
    overlap = max_words - 1
    dictionary = scratch.store(build_chunk_dictionary(texts, overlap))
    schema = "lang string, phrase binary, count bigint"
    levels, bloom = [], None
    for length in range(1, max_words + 1):
        counts = (
            map_batches(
                dictionary, _count, schema, length=length, overlap=overlap, sieve=bloom
            )
            .groupBy(col("phrase").cast("string").alias("phrase"), "lang")
            .agg(F.sum("count").alias("count"))
            .withColumn("n_words", when(col("phrase") == "", 0).otherwise(length))
        )
        levels.append(scratch.store(counts.where(col("count") >= min_count)))
        if bloom:
            bloom.destroy()
        if length < max_words:
            bloom = sc.broadcast(
                build_bloom_filter(_spelled(levels[-1]), levels[-1].count(), length)
            )
    scratch.release(dictionary)
    return reduce(DataFrame.unionByName, levels)


def _spelled(phrases: DataFrame) -> DataFrame:
    return phrases.where(col("n_words") > 0)


def _count(
    batches: Batches, length: int, overlap: int, sieve: Broadcast | None
) -> Batches:
    """Count phrases of ``length`` words in each block of chunks, weighted by chunk frequency."""
    for _, group in iter_sorted_groups(map(_with_lang_bytes, batches), "lang_bytes"):
        for chunks in iter_text_blocks(group, BLOCK_BYTES, max_rows=BLOCK_BYTES):
            words = Words.of(chunks["text"], FOLDING)
            is_start = _owned_phrase_mask(words, chunks["continued"], length, overlap)
            if sieve:
                may_be_frequent = might_contain(
                    sieve.value, words.window_hashes(length - 1)
                )
                is_start &= may_be_frequent[:-1] & may_be_frequent[1:]
            starts = np.flatnonzero(is_start)
            columns = [words.take(starts + offset) for offset in range(length)]
            ngrams = (
                pc.binary_join_element_wise(*columns, GAP) if length > 1 else columns[0]
            )
            encoded = ngrams.dictionary_encode()
            phrases = encoded.dictionary
            counts = np.zeros(len(encoded.dictionary), np.int64)
            weights = chunks["frequency"].to_numpy()[words.text_of(starts)]
            np.add.at(counts, encoded.indices.to_numpy(), weights)
            if length == 1:
                phrases = pa.concat_arrays([phrases, pa.array([b""])])
                counts = np.append(counts, counts.sum())
            langs = pa.repeat(chunks["lang"][0], len(phrases))
            yield pa.record_batch({"lang": langs, "phrase": phrases, "count": counts})


def _with_lang_bytes(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("lang_bytes", batch["lang"].cast(pa.binary()))


def _owned_phrase_mask(
    words: Words, continued: pa.Array, length: int, overlap: int
) -> np.ndarray:
    """Mark valid starts of ``length``-word phrases, excluding those counted by the next chunk."""
    is_owned = np.ones(len(words), bool)
    ends = words.offsets[1:][continued.to_numpy(zero_copy_only=False)]
    is_owned[ends[:, None] - np.arange(1, overlap + 1)] = False
    is_start = is_owned[: max(len(words) - length + 1, 0)]
    if length > 1:
        is_run_start = words.opens_run()
        for offset in range(1, length):
            is_start &= ~is_run_start[offset : offset + len(is_start)]
    return is_start
