"""Language identification with hyperdimensional profiles.

This follows Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Every
letter has a fixed random vector of +1 and -1. A trigram *binds* its letters: their vectors are
rotated by their distance from its end and multiplied. A text *bundles* its trigrams by summing
their vectors, each weighted by the square root of its count so that frequent trigrams do not
dominate. A language's prototype is the bundle of all its training texts, and a document is assigned
the language whose prototype has the highest cosine similarity with its own bundle.

Cosine similarity alone is not a usable rejection criterion, since it increases with text length and
decreases with the language's trigram diversity. A text's *fit* is therefore its similarity relative
to that expected of a typical text in that language with the same number of distinct trigrams.

Text is case-folded, and each run of characters other than letters and marks collapses to one space.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from opslens.llm.arrays import (
    Batches,
    map_batches,
    mix,
    release_memory,
    iter_sorted_groups,
    run_start_mask,
    iter_text_blocks,
)
from opslens.llm.documents import text_or_empty
from opslens.workspace import ship_package

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
MIN_FIT = 0.25

# Every letter's code point fits in 18 bits, so a trigram and a row index fit in 63.
LETTER_BITS, ROW_BITS = 18, 9
BLOCK_BYTES = 2**19
TRIGRAMS_PER_PRODUCT = 512
PENDING_TRIGRAMS = 2**20

_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages in ascending order, with a unit-length prototype vector for each.

    A language's affinity is the mean cosine similarity between its trigrams and its prototype.
    """

    languages: tuple[str, ...]
    prototypes: np.ndarray
    affinities: np.ndarray

    def fits(
        self, lang_indices: np.ndarray, cosines: np.ndarray, n_trigrams: np.ndarray
    ) -> np.ndarray:
        """Compute each text's fit to its predicted language, adding a margin for vector noise."""
        noise = self.prototypes.shape[1] ** -0.5
        signal = np.maximum(self.affinities[lang_indices] * np.sqrt(n_trigrams), noise)
        return (cosines + noise) * np.hypot(1, signal) / signal


def learn_profiles(labelled: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Train one prototype per ``lang`` by bundling the full ``text`` of its rows.

    Rows without a label or without letters are ignored, and duplicate rows count each time.
    The sums are integers, so the result does not depend on partitioning. Only the prototypes are
    collected to the driver. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    texts = labelled.where(col("lang").isNotNull()).select("lang", _text_bytes())
    counts = (
        map_batches(
            texts, _count_by_language, "lang string, trigram bigint, count bigint"
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("lang")
    )
    schema = "lang string, dimension bigint, value double"
    width = dimensions + 2
    sums = (
        map_batches(counts, _bundle_by_language, schema, dimensions=dimensions)
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .orderBy("lang", "dimension")
        .limit(MAX_LANGUAGES * width + 1)
        .toArrow()
    )
    if len(sums) > MAX_LANGUAGES * width:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    bundles, totals = np.hsplit(
        sums["value"].to_numpy().reshape(-1, width), [dimensions]
    )
    mean_weights = totals[:, 1] / totals[:, 0]
    affinities = mean_weights * np.sqrt(dimensions) / np.linalg.norm(bundles, axis=1)
    languages = tuple(sums["lang"][::width].to_pylist())
    return LanguageProfiles(languages, _normalise_rows(bundles), affinities)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row, using only its full text and no shuffle.

    The score is the cosine similarity with the closest prototype, clipped at 0. Ties resolve to the
    first language in ascending order. Null texts and texts without letters get ``und`` with score
    0, as do all texts if the profiles are empty. Null and duplicate ids pass through. A very long
    text needs about 15 times its size in memory. Empty input gives empty output, and other columns
    are ignored.
    """
    predicted = docs.select(
        "doc_id", prediction(docs.sparkSession, profiles).alias("prediction")
    )
    return predicted.select("doc_id", "prediction.lang_pred", "prediction.score")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: list[str] | None = None,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Return the rows in one of ``languages`` (default: all learned), preserving all columns.

    ``und`` is always rejected. Ordinary prose has a fit near 1 at any length. The default
    ``min_fit`` rejects other scripts and encoded data, and keeps texts too short to assess. To also
    reject related languages, use the calibrated thresholds in :mod:`opslens.llm.language_filter`.
    """
    predicted = prediction(docs.sparkSession, profiles)
    target_languages = set(profiles.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.where(
        predicted["lang_pred"].isin(target_languages) & (predicted["fit"] >= min_fit)
    )


def count_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count trigrams per text, returning trigram, text index and count arrays sorted by trigram."""
    symbol_table, is_letter = _build_alphabet_tables()
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    pending = []
    for row, text in enumerate(texts):
        code_points = np.frombuffer(
            f" {text.decode(errors='replace')} ".encode("utf-32-le"), np.uint32
        )
        if not is_letter.take(code_points, mode="clip").any():
            continue
        symbols = symbol_table.take(code_points, mode="clip")
        symbols = symbols[(symbols != _SPACE) | run_start_mask(symbols)]
        for start in range(0, len(symbols), BLOCK_BYTES):
            chunk = symbols[start : start + BLOCK_BYTES + 2].astype(np.int64)
            trigrams = (chunk[:-2] << LETTER_BITS | chunk[1:-1]) << LETTER_BITS | chunk[
                2:
            ]
            pending.append(trigrams << ROW_BITS | row)
            if start:
                keys, counts, pending = *_merge_key_counts(keys, counts, pending), []
    keys, counts = _merge_key_counts(keys, counts, pending)
    return keys >> ROW_BITS, keys & (2**ROW_BITS - 1), counts


def bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit-packed vectors. A set bit represents -1, so multiplication is XOR."""
    bound = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        code_points = trigrams >> position * LETTER_BITS & (2**LETTER_BITS - 1)
        letters, inverse = np.unique(code_points, return_inverse=True)
        word_offsets = np.arange(dimensions // 64, dtype=np.uint64)
        vectors = (
            mix(mix(letters.astype(np.uint64))[:, None] + word_offsets)
            .astype("<u8")
            .view(np.uint8)
        )
        bound ^= np.roll(vectors, position, axis=1)[inverse]
    return bound


def bundle_trigrams(
    trigrams: np.ndarray, rows: np.ndarray, counts: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return the weighted sum of each row's trigram vectors. Equal trigrams must be adjacent."""
    weights = _trigram_weights(counts)
    totals = np.bincount(rows, weights, shape[0])
    # Integer sums are exact in float32 as long as they stay below 2^24.
    dtype = np.float32 if totals.max() < 2**24 else np.float64
    is_run_start = run_start_mask(trigrams)
    columns = np.cumsum(is_run_start) - 1
    vectors = bind_trigrams(trigrams[is_run_start], shape[1])
    negative_sums = np.zeros(shape, dtype)
    for start in range(0, len(vectors), TRIGRAMS_PER_PRODUCT):
        bits = np.unpackbits(
            vectors[start : start + TRIGRAMS_PER_PRODUCT], axis=1
        ).astype(dtype)
        chunk = slice(*np.searchsorted(columns, [start, start + len(bits)]))
        matrix = np.zeros((shape[0], len(bits)), dtype)
        matrix[rows[chunk], columns[chunk] - start] = weights[chunk]
        negative_sums += matrix @ bits
    return totals[:, None] - 2.0 * negative_sums


def prediction(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    """Return a struct column of ``lang_pred, score, fit`` predicted from each row's ``text``."""
    ship_package(spark)

    @arrow_udf("struct<lang_pred: string, score: double, fit: double>")
    def predict(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for block in iter_text_blocks(batches, BLOCK_BYTES, 2**ROW_BITS):
            yield _predict_languages(block["text"].to_pylist(), profiles)
        release_memory()

    return predict(_text_bytes())


def _predict_languages(texts: list[bytes], profiles: LanguageProfiles) -> pa.Array:
    labels, (scores, fits) = np.full(len(texts), UNDETERMINED, object), np.zeros(
        (2, len(texts))
    )
    if profiles.languages:
        trigrams, rows, counts = count_trigrams(texts)
        bundles = bundle_trigrams(
            trigrams, rows, counts, (len(texts), profiles.prototypes.shape[1])
        )
        cosines = np.round(_normalise_rows(bundles) @ profiles.prototypes.T, 9)
        best_indices = cosines.argmax(axis=1)
        n_trigrams = np.bincount(rows, minlength=len(texts))
        labels = np.where(
            n_trigrams > 0, np.array(profiles.languages, object)[best_indices], labels
        )
        scores = cosines.max(axis=1).clip(0, 1)
        fits = profiles.fits(best_indices, scores, n_trigrams)
    columns = [pa.array(labels, pa.string()), pa.array(scores), pa.array(fits)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "fit"])


def _count_by_language(batches: Batches) -> Batches:
    """Count trigrams per language, pre-aggregating within the task in a bounded buffer."""
    pending: list[pa.Table] = []
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch.filter(pc.equal(batch["lang"], lang))
            for block in iter_text_blocks([texts], BLOCK_BYTES, 2**ROW_BITS):
                trigrams, _, counts = count_trigrams(block["text"].to_pylist())
                trigrams, counts = _sum_by_sorted_key(trigrams, counts)
                langs = pa.repeat(lang, len(trigrams))
                pending.append(
                    pa.table({"lang": langs, "trigram": trigrams, "count": counts})
                )
                if sum(map(len, pending)) > PENDING_TRIGRAMS:
                    yield from _merge_trigram_counts(pending)
                    pending = []
    if pending:
        yield from _merge_trigram_counts(pending)


def _merge_trigram_counts(tables: list[pa.Table]) -> Batches:
    grouped = pa.concat_tables(tables).group_by(["lang", "trigram"], use_threads=False)
    return (
        grouped.aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
        .to_batches()
    )


def _bundle_by_language(batches: Batches, dimensions: int) -> Batches:
    """Yield each language's bundle, followed by its trigram count and total trigram weight.

    The total uses leave-one-out weights, as if each occurrence came from an unseen text.
    """
    for (lang,), group in iter_sorted_groups(batches, "lang"):
        total = np.zeros(dimensions + 2)
        for rows in group:
            trigrams = rows["trigram"].to_numpy()
            counts = rows["count"].to_numpy()
            bundled = bundle_trigrams(
                trigrams, np.zeros_like(trigrams), counts, (1, dimensions)
            )
            total += np.append(
                bundled, [counts.sum(), counts @ _trigram_weights(counts - 1)]
            )
        langs = pa.repeat(lang, len(total))
        yield pa.record_batch(
            {"lang": langs, "dimension": range(len(total)), "value": total}
        )


def _trigram_weights(counts: np.ndarray) -> np.ndarray:
    return np.round(4 * np.sqrt(counts))


def _merge_key_counts(
    keys: np.ndarray, counts: np.ndarray, pending: list
) -> tuple[np.ndarray, np.ndarray]:
    """Merge in the pending key occurrences and return sorted distinct keys with their counts."""
    new_keys, new_counts = np.unique(
        np.concatenate([keys[:0], *pending]), return_counts=True
    )
    if not len(keys):
        return new_keys, new_counts
    keys = np.concatenate([keys, new_keys])
    counts = np.concatenate([counts, new_counts])
    order = np.argsort(keys, kind="stable")
    return _sum_by_sorted_key(keys[order], counts[order])


def _sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(counts, starts)


@cache
def _build_alphabet_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to normalised symbol and to an is-letter flag."""
    characters = list(map(chr, range(2**LETTER_BITS)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    lowercased = np.array(
        [ord(character.lower()[0]) for character in characters], np.int32
    )
    return (
        np.where(np.isin(categories, ["L", "M"]), lowercased, _SPACE),
        categories == "L",
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
