"""Score and rank frequent phrases by association strength (Dice coefficient)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from opslens.functions.basics import fill_null, scaled_ratio
from opslens.llm.collocations.counts import count_frequent_phrases
from opslens.llm.documents import staged_job, text_or_empty
from opslens.operators.joins import lookup_join
from opslens.operators.ordering import number_rows, sort_into_partitions
from opslens.workspace import materialize

UNDETERMINED_LANG = "und"

# The score of a phrase whose parts always occur together.
MAX_SCORE = 10**6


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_percent: int = 80,
    top: int | None = None,
) -> DataFrame:
    """Return ``lang, rank, phrase, count, left_count, right_count, lang_words, score`` per phrase.

    Texts are lower-cased (ASCII only), split into segments at ``.,;:!?`` and line breaks, and
    tokenized on spaces and tabs. A phrase has 2 to ``max_words`` adjacent words from one segment
    and occurs at least ``min_count`` times, including overlapping occurrences. Its score is the
    minimum Dice coefficient over all left/right splits, in integer millionths; ties use the first
    split. A phrase is dropped if a longer phrase containing it has at least
    ``subsumption_percent`` percent of its count, even if the longer phrase is also dropped.
    Phrases are ranked per language by score and count, both descending, then by byte order.
    ``top`` limits the number of phrases per language.

    Null text is treated as empty and a null ``lang`` as ``und``. Duplicate rows are counted
    separately. Very long texts are parsed in 1 MiB slices. Empty input returns no rows, and extra
    columns are ignored.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    lang = fill_null(col("lang").cast("string"), UNDETERMINED_LANG).alias("lang")
    texts = docs.select(lang, text_or_empty().cast("binary").alias("text"))
    with staged_job(docs.sparkSession) as scratch:
        counts = count_frequent_phrases(texts, max_words, min_count, scratch)
        scored = scratch.store(score_phrases(counts, subsumption_percent))
        sorted_df = sort_into_partitions(
            scored, "lang", desc("score"), desc("count"), "phrase"
        )
        ranked = number_rows(sorted_df, ["lang"]).withColumnRenamed("row_no", "rank")
        if top is not None:
            ranked = ranked.where(col("rank") <= top)
        return materialize(ranked.select("lang", "rank", *scored.drop("lang").columns))


def score_phrases(counts: DataFrame, subsumption_percent: int) -> DataFrame:
    """Drop subsumed phrases from ``lang, phrase, count, n_words`` rows and score the rest."""
    count = col("count")
    n_words = col("n_words")
    split_pos = col("cut")
    candidates = counts.where(n_words > 1)

    # Any subsumed phrase is also subsumed by a one-word extension, so only those need checking.
    subphrase = explode(array(_take_words(n_words - 1), _take_words(1 - n_words)))
    extension_counts = (
        candidates.where(n_words > 2)
        .select("lang", subphrase.alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max(count).alias("longer"))
    )
    is_subsumed = scaled_ratio(col("longer"), count, 100) >= subsumption_percent
    splits = (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .where(~fill_null(is_subsumed, False))
        .withColumn("cut", explode(sequence(lit(1), n_words - 1)))
        .withColumns(
            {"left": _take_words(split_pos), "right": _take_words(split_pos - n_words)}
        )
    )
    for side in ("left", "right"):
        side_counts = counts.select("lang", "phrase", "count").toDF(
            "lang", side, f"{side}_count"
        )
        splits = lookup_join(splits, side_counts, ["lang", side])

    marginal_sum = col("left_count").cast("decimal(19)") + col("right_count")
    score = scaled_ratio(count, marginal_sum, 2 * MAX_SCORE).alias("score")
    min_scores = splits.groupBy("lang", "phrase", "count").agg(
        F.min(struct(score, split_pos, "left_count", "right_count")).alias("cut")
    )
    totals = counts.where(n_words == 0).select("lang", count.alias("lang_words"))
    return lookup_join(min_scores, totals, "lang").select(
        "lang",
        "phrase",
        "count",
        "cut.left_count",
        "cut.right_count",
        "lang_words",
        "cut.score",
    )


def _take_words(n: Column) -> Column:
    """Return the first ``n`` words of the phrase, or the last ``-n`` if ``n`` is negative."""
    return call_function("substring_index", "phrase", lit(" "), n)
