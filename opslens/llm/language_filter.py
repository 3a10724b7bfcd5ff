"""Filter out documents that are not in one of the target languages.

Text in an unknown language still resembles some learned language, so the highest cosine similarity
is not enough. Such text is detected by a *fit* well below that of real texts in the predicted
language. Fit thresholds depend on language and text length, and are calibrated on all labelled rows.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    floor,
    from_json,
    greatest,
    least,
    length,
    lit,
    log2,
    struct,
)

from opslens.llm.documents import limit_arrow_batch_size, text_hash, text_or_empty
from opslens.llm.language_id import MIN_FIT, UNDETERMINED, LanguageProfiles, prediction
from opslens.operators.joins import lookup_join
from opslens.workspace import ScratchSpace, materialize

# The threshold is STRICTNESS times the WEAKEST quantile of labelled fits, per language and band.
STRICTNESS, WEAKEST = 0.7, 0.05

# Lengths are bucketed into power-of-two bands. Bands with too few texts are pooled with neighbours.
BANDS, TEXTS_PER_BAND = 24, 50

# Texts in lower bands (under 16 characters) are too short for a calibrated threshold.
MIN_FILTERED_BAND = 4

# Fits are binned in steps of 0.01, up to 2. With BANDS, this bounds the collected histogram's size.
LEVELS_PER_UNIT, LEVELS = 100, 200


def filter_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    labelled: DataFrame | None = None,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Return the rows in one of ``languages`` (default: all learned), preserving all columns.

    Thresholds are calibrated on the ``text, lang`` columns of ``labelled`` (default: ``docs``) and
    are never below ``min_fit``. Each text is classified once, in full, and a row's own label is not
    checked when filtering it.

    Null texts and texts without letters are dropped. Identical texts and duplicate rows get the
    same result, and ties resolve to the first language in ascending order. A very long text needs
    about 15 times its size in memory. Empty input gives empty output, and other columns may have
    any name.
    """
    target_languages = set(profiles.languages if languages is None else languages) - {
        UNDETERMINED
    }
    with limit_arrow_batch_size(docs.sparkSession), ScratchSpace() as scratch:
        scored = scratch.store(_score_documents(docs, profiles))
        examples = scored if labelled is None else _score_documents(labelled, profiles)
        threshold = greatest(
            _lookup_threshold(compute_fit_thresholds(examples, profiles.languages)),
            lit(min_fit),
        )
        is_accepted = col("lang_pred").isin(target_languages) & (
            col("fit") >= threshold
        )
        rejected = materialize(
            scored.where(~is_accepted).select("text_hash").distinct()
        )
    rows = docs.select(text_hash(), struct("*").alias("row"))
    return lookup_join(rows, rejected, "text_hash", "left_anti").select("row.*")


def compute_fit_thresholds(
    scored: DataFrame, languages: Sequence[str]
) -> dict[str, list[float]]:
    """Compute thresholds per language and length band from rows where ``lang_pred`` equals ``lang``."""
    fit_bin = least(floor(col("fit") * LEVELS_PER_UNIT), lit(LEVELS - 1))
    lang_index = (
        array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    )
    correct_predictions = scored.where(
        (col("lang") == col("lang_pred")) & (lang_index >= 0)
    )
    *indices, count = (
        correct_predictions.groupBy(lang_index, "band", fit_bin)
        .count()
        .toArrow()
        .columns
    )
    histograms = np.zeros((len(languages), BANDS, LEVELS), np.int64)
    histograms[tuple(axis.to_numpy() for axis in indices)] = count.to_numpy()
    return {
        language: [_compute_band_threshold(histogram, band) for band in range(BANDS)]
        for language, histogram in zip(languages, histograms, strict=True)
    }


def _compute_band_threshold(histogram: np.ndarray, band: int) -> float:
    pools = (
        histogram[max(band - radius, 0) : band + radius + 1].sum(axis=0)
        for radius in range(BANDS)
    )
    pool = next((pool for pool in pools if pool.sum() >= TEXTS_PER_BAND), None)
    if pool is None or band < MIN_FILTERED_BAND:
        return 0.0
    return (
        STRICTNESS
        * int(np.searchsorted(pool.cumsum(), WEAKEST * pool.sum()))
        / LEVELS_PER_UNIT
    )


def _score_documents(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    band = least(floor(log2(greatest(length(text_or_empty()), lit(1)))), lit(BANDS - 1))
    label = col("lang") if "lang" in docs.columns else lit(None)
    predicted = docs.select(
        text_hash(),
        label.cast("string").alias("lang"),
        band.cast("int").alias("band"),
        prediction(docs.sparkSession, profiles).alias("prediction"),
    )
    return predicted.select(
        "text_hash", "lang", "band", "prediction.lang_pred", "prediction.fit"
    )


def _lookup_threshold(thresholds: dict[str, list[float]]) -> Column:
    threshold_map = from_json(lit(json.dumps(thresholds)), "map<string, array<double>>")
    return threshold_map[col("lang_pred")][col("band")]
