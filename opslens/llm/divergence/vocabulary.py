"""Encode terms as 8-byte digests, detecting and resolving hash collisions.

Partial counts are grouped by digest, tracking each group's minimum and maximum term. If the two are
equal, the digest maps to a single term. Otherwise it is a collision, and each of its terms gets a
negative surrogate key, which cannot clash with any digest. Only colliding terms are ever grouped or
joined by their text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from opslens.workspace import ScratchSpace

TERM_KEY = ["digest", "lang"]


def term_digest(bits: int) -> Column:
    """Return the leading ``bits`` bits of the hash of ``term``."""
    if not 0 < bits < 64:
        raise ValueError("a digest has 1 to 63 bits")
    return shiftrightunsigned(xxhash64("term"), 64 - bits).alias("digest")


def build_vocabulary(
    counts: DataFrame, min_documents: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the ``digest, lang, term, lang_count`` vocabulary and counts with matching digests.

    A digest below ``min_documents`` cannot contain a term that meets the threshold, so its
    collisions are left unresolved.
    """
    totals = [F.sum(name).alias(name) for name in ("documents", "lang_count")]
    is_common = col("documents") >= min_documents
    is_unique = col("term") == col("last_term")
    term_bounds = F.min("term").alias("term"), F.max("term").alias("last_term")
    digests, (n_collisions,) = scratch.store_measuring(
        counts.groupBy(*TERM_KEY).agg(*totals, *term_bounds).where(is_common),
        count_if(~is_unique),
    )
    columns = [*TERM_KEY, "term", "lang_count"]
    vocabulary = digests.where(is_unique).select(*columns)
    if not n_collisions:
        return vocabulary, counts

    # Materialize separately so Spark has accurate size statistics for choosing a broadcast join.
    colliding_keys = scratch.store(digests.where(~is_unique).select(*TERM_KEY))
    surrogates = scratch.store(
        counts.join(colliding_keys, TERM_KEY, "left_semi")
        .groupBy(*TERM_KEY, "term")
        .agg(*totals)
        .where(is_common)
        .withColumn("own", -1 - monotonically_increasing_id())
    )
    joined = counts.join(
        surrogates.select(*TERM_KEY, "term", "own"), [*TERM_KEY, "term"], "left"
    )
    return (
        vocabulary.unionByName(
            surrogates.withColumn("digest", col("own")).select(*columns)
        ),
        joined.withColumn("digest", coalesce("own", "digest")),
    )
