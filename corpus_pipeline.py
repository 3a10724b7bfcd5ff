"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input columns,
including any extra ones, and empty input produces empty output. Every stage processes whole texts,
so a very long text is handled by a single task, which needs up to twenty times its size in memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from opslens.llm.documents import filter_kept_rows
from opslens.llm.exact_dedup import find_exact_duplicates
from opslens.llm.language_filter import filter_languages
from opslens.llm.language_id import learn_profiles
from opslens.llm.near_dedup.groups import find_near_duplicates
from opslens.llm.near_dedup.signatures import SimilarityConfig
from opslens.llm.packing.sequences import pack_pieces
from opslens.llm.packing.tokens import tokenize_into_pieces
from opslens.llm.queries import BYTE_BPE, read_table
from opslens.llm.substring_dedup.repeats import without_repeats
from opslens.llm.vocabularies import resolve_tokenizer_path
from opslens.workspace import ScratchSpace, materialize


def language_id(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Learn language profiles from the labelled documents and drop texts that match none.

    If ``languages`` is given, keep only those of the learned languages. Null texts and texts with
    no letters are dropped. Unlabelled documents can still be kept. If no document has a label, or
    the ``lang`` column is missing, there are no profiles and every text with a letter is kept.
    Ties resolve to the first language in ascending order. Duplicate rows get the same result.
    """
    profiles = learn_profiles(docs) if "lang" in docs.columns else None
    if not (profiles and profiles.languages):
        return docs.where(col("text").rlike(r"\p{L}"))
    return filter_languages(docs, profiles, languages)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null and blank texts count as duplicates of each other, as do identical rows.
    """
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (80% similarity on five-word shingles).

    Null texts and texts with no words are all kept. Identical rows are reduced to one.
    """
    return filter_kept_rows(
        docs,
        find_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5)),
    )


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated substring of at least 200 bytes and update ``n_chars``.

    Documents are dropped if their text is null or empty, before or after removal. All occurrences
    are removed, so no tie-breaking is needed and duplicate rows of at least 200 bytes are all dropped.
    """
    deduped_docs = without_repeats(docs, min_bytes=200).where(col("text") != "")
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 2,048-token sequence.

    A null or empty text yields only the end token, and duplicate rows are packed separately. Ties
    between pieces of equal length are broken by row hash.
    """
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(BYTE_BPE))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace() as scratch:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))
