"""Audit which sources have divergent term distributions, and which terms are overrepresented.

Texts are scanned once into partial term counts, stored in a columnar format. Later stages (counts
per source, shares, distances and rankings) identify terms by digest only. The term strings are
joined back at the end, for the few top-k candidates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, inline, lit, row_number

from opslens.functions.basics import fill_null, scaled_ratio
from opslens.llm.arrays import map_batches
from opslens.llm.divergence.distances import compute_source_distances
from opslens.llm.divergence.tallies import TALLY, tally_terms
from opslens.llm.divergence.vocabulary import TERM_KEY, build_vocabulary, term_digest
from opslens.llm.documents import staged_job, text_or_empty
from opslens.operators.joins import lookup_join
from opslens.operators.ordering import (
    running_total,
    sort_into_partitions,
    top_per_group,
)
from opslens.workspace import materialize

GROUP = ["lang", "source"]

# Shares are fixed-point integers (parts per billion), so all sums are exact.
SHARE_SCALE = 10**9


@dataclass(frozen=True)
class DivergenceReport:
    """Two rankings for each language and source, both in descending order.

    ``pairs``: ``lang, source, other, distance, rank`` for every other source in the language.
    ``terms``: ``lang, source, term, excess, rank, count, share, lang_share`` for the source's
    overrepresented terms.
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    digest_bits: int = 63,
    with_pairs: bool = True,
) -> DivergenceReport:
    """Compare term distributions across sources, over the full text of ``lang, source, text`` rows.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary holds the terms that occur in at least ``min_documents`` of its rows. A term's
    *share*, in a source or in the language, is 1 plus its relative frequency within the vocabulary
    in parts per billion, after adding ``smoothing`` to every count. The ``distance`` between two
    sources is the L1 distance between their shares. A term's ``excess`` is its share in a source
    that uses it minus its share in the language. Ties are broken by the byte order of the other
    source or the term. ``digest_bits`` affects performance only, never the result.

    The number of pairs is quadratic in the sources per language. Disable ``with_pairs`` to skip
    them, so that the audit scales to any number of sources, such as all hosts in a crawl.

    A null text, language or source is treated as an empty string. Sources without terms are still
    compared, and all distances are 0 in a language with an empty vocabulary. Duplicate rows are
    each counted. Very long texts are processed in 1 MB slices. Empty input returns no rows, and
    other columns are ignored.
    """
    if smoothing < 1:
        raise ValueError("the smoothing must be at least 1")
    group_cols = [fill_null(col(name).cast("string"), "").alias(name) for name in GROUP]
    texts = docs.select(*group_cols, text_or_empty().cast("binary").alias("text"))

    def smoothed_share(count: Column, total_col: str) -> Column:
        smoothed_total = greatest(col(total_col) + smoothing * col("n_terms"), lit(1))
        return 1 + scaled_ratio(count + smoothing, smoothed_total, SHARE_SCALE)

    with staged_job(docs.sparkSession) as scratch:
        hashed = map_batches(texts, tally_terms, TALLY).select(
            "*", term_digest(digest_bits)
        )
        vocabulary, partial_counts = build_vocabulary(
            scratch.store(hashed), min_documents, scratch
        )
        counts = scratch.store(_count_terms_by_source(partial_counts, vocabulary))
        totals = _build_source_groups(texts, counts, vocabulary)
        groups = scratch.store(
            totals.withColumn("least_share", smoothed_share(lit(0), "total"))
        )
        shares = lookup_join(counts, groups, GROUP).withColumns(
            {
                "share": smoothed_share(col("count"), "total"),
                "lang_share": smoothed_share(col("lang_count"), "lang_total"),
            }
        )
        distance_window = Window.partitionBy(*GROUP).orderBy(desc("distance"), "other")
        pairs = compute_source_distances(shares, groups).where(lit(with_pairs))
        return DivergenceReport(
            materialize(pairs.withColumn("rank", row_number().over(distance_window))),
            materialize(_rank_overrepresented_terms(shares, vocabulary, top_terms)),
        )


def _count_terms_by_source(
    partial_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Count each vocabulary term per source. A term has at most one row per partial aggregate."""
    in_vocab = partial_counts.select(*TERM_KEY, "sources").join(
        vocabulary.drop("term"), TERM_KEY
    )
    exploded = in_vocab.select(*TERM_KEY, "lang_count", inline("sources"))
    return exploded.groupBy(*TERM_KEY, "lang_count", "source").agg(
        F.sum("count").alias("count")
    )


def _build_source_groups(
    texts: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each language and source, with a per-language source index and totals for both."""
    lang_stats = vocabulary.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total")
    )
    all_counts = counts.select(*GROUP, "count").union(texts.select(*GROUP, lit(0)))
    totals = all_counts.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    ordered = sort_into_partitions(totals.withColumn("one", lit(1)), *GROUP)
    return (
        lookup_join(
            running_total(ordered, "one", ["lang"]).drop("one"),
            lang_stats,
            "lang",
            "left",
        )
        .fillna(0)
        .withColumnsRenamed({"earlier": "source_no", "overall": "n_sources"})
    )


def _rank_overrepresented_terms(
    shares: DataFrame, vocabulary: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` terms by excess for each language and source.

    Term strings only break ties, so they are joined just for terms at or above the top-k cutoff.
    """
    excess = (col("share") - col("lang_share")).alias("excess")
    metrics = "count", "share", "lang_share"
    overused = shares.select(*TERM_KEY, "source", excess, *metrics).where(
        col("excess") > 0
    )
    top_excess = top_per_group(
        overused.select(*GROUP, "excess"), GROUP, [desc("excess")], k
    )
    cutoffs = top_excess.groupBy(*GROUP).agg(F.min("excess").alias("bar"))
    candidates = lookup_join(overused, cutoffs, GROUP).where(
        col("excess") >= col("bar")
    )
    term_lookup = vocabulary.select(*TERM_KEY, col("term").cast("string"))
    with_terms = candidates.join(term_lookup, TERM_KEY)
    ranked = top_per_group(with_terms, GROUP, [desc("excess"), "term"], k)
    return ranked.select(
        *GROUP, "term", "excess", col("row_no").alias("rank"), *metrics
    )
