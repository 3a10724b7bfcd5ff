"""CLI commands that read an input table, apply an operator and write the result.

Tables are stored as Parquet, or as JSON Lines if the path ends in ``.json`` or ``.jsonl``.
Commands fail before doing any work if the output path already exists.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from opslens.cli import Program
from opslens.llm import language_filter
from opslens.llm.chat_format import format_conversations, text_to_parts
from opslens.llm.collocations.mining import mine_collocations
from opslens.llm.divergence.audit import audit_sources
from opslens.llm.documents import filter_kept_rows
from opslens.llm.exact_dedup import find_exact_duplicates
from opslens.llm.knn_join import knn_join, quantise_vector
from opslens.llm.language_id import MIN_FIT, learn_profiles
from opslens.llm.mixing import (
    MixConfig,
    mix_sources,
    build_mixed_texts,
    temperature_weights,
)
from opslens.llm.near_dedup.groups import find_near_duplicates
from opslens.llm.near_dedup.signatures import SimilarityConfig
from opslens.llm.packing.sequences import assemble_sequences, pack_pieces
from opslens.llm.packing.tokens import tokenize_into_pieces
from opslens.llm.pieces.codec import decode_ids, encode_texts
from opslens.llm.substring_dedup.repeats import without_repeats
from opslens.llm.token_counts.counts import count_tokens
from opslens.llm.warc.archive import read_archive, write_archive
from opslens.sinks.tables import write_table, write_tables
from opslens.sources.filesystem import exists
from opslens.sources.tables import read_table


def filter_languages(
    spark: SparkSession,
    *,
    docs: str,
    output: str,
    labelled: str | None = None,
    languages: Sequence[str] = (),
    min_fit: float = MIN_FIT,
) -> None:
    """Train language profiles on labelled texts and filter documents by language."""
    df = _check_output_and_read_input(spark, docs, output)
    train_df = read_table(spark, labelled) if labelled else None
    profiles = learn_profiles(df if train_df is None else train_df)
    if not profiles.languages:
        raise ValueError("there is no labelled text to learn from")
    if unknown := sorted(set(languages) - set(profiles.languages)):
        raise ValueError(f"no text is labelled {', '.join(unknown)}")
    filtered_df = language_filter.filter_languages(
        df, profiles, languages or None, train_df, min_fit
    )
    write_table(filtered_df, output, "error")


def drop_copies(
    spark: SparkSession, *, docs: str, output: str, index: str | None = None
) -> None:
    """Deduplicate documents, ignoring whitespace differences."""
    df = _check_output_and_read_input(spark, docs, output)
    write_table(filter_kept_rows(df, find_exact_duplicates(df, index)), output, "error")


def drop_near_copies(
    spark: SparkSession,
    *,
    docs: str,
    output: str,
    similarity: float = 0.8,
    shingle_words: int = 5,
) -> None:
    """Remove near-duplicates by word shingle similarity, keeping one document per group."""
    df = _check_output_and_read_input(spark, docs, output)
    groups = find_near_duplicates(df, SimilarityConfig(similarity, shingle_words))
    write_table(filter_kept_rows(df, groups), output, "error")


def cut_repeats(
    spark: SparkSession, *, docs: str, output: str, min_bytes: int = 200
) -> None:
    """Remove long duplicate substrings from the documents."""
    write_table(
        without_repeats(_check_output_and_read_input(spark, docs, output), min_bytes),
        output,
        "error",
    )


def token_counts(
    spark: SparkSession, *, docs: str, output: str, tokenizer: str
) -> None:
    """Count the bytes and tokens in each document."""
    write_table(
        count_tokens(_check_output_and_read_input(spark, docs, output), tokenizer),
        output,
        "error",
    )


def pack(
    spark: SparkSession,
    *,
    docs: str,
    output: str,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
) -> None:
    """Tokenize the documents and pack them into training sequences, one per row."""
    pieces = tokenize_into_pieces(
        _check_output_and_read_input(spark, docs, output), tokenizer, capacity, end_id
    )
    write_table(assemble_sequences(pack_pieces(pieces, capacity)), output, "error")


def encode(spark: SparkSession, *, docs: str, output: str, model: str) -> None:
    """Encode documents as SentencePiece token IDs."""
    write_table(
        encode_texts(_check_output_and_read_input(spark, docs, output), model),
        output,
        "error",
    )


def decode(spark: SparkSession, *, encoded: str, output: str, model: str) -> None:
    """Decode SentencePiece token IDs back into documents."""
    write_table(
        decode_ids(_check_output_and_read_input(spark, encoded, output), model),
        output,
        "error",
    )


def format_chats(
    spark: SparkSession,
    *,
    turns: str,
    output: str,
    turns_per_segment: int | None = None,
) -> None:
    """Format conversations, with their loss masks and attachments."""
    df = _check_output_and_read_input(spark, turns, output)
    if "parts" not in df.columns:
        df = df.select("*", text_to_parts("text"))
    write_table(
        format_conversations(df, turns_per_segment=turns_per_segment), output, "error"
    )


def write_warc(
    spark: SparkSession, *, pages: str, output: str, captured_at: datetime
) -> None:
    """Write pages to a WARC archive, with revisit records for duplicate payloads."""
    capture_time = captured_at.replace(tzinfo=captured_at.tzinfo or UTC)
    write_archive(
        _check_output_and_read_input(spark, pages, output), output, capture_time
    )


def read_warc(spark: SparkSession, *, archive: str, output: str) -> None:
    """Validate an archive against its manifest and digests, and write its records to a table."""
    _require_output_absent(spark, output)
    write_table(read_archive(spark, archive), output, "error")


def nearest(
    spark: SparkSession,
    *,
    queries: str,
    vectors: str,
    output: str,
    k: int = 10,
    scale: int | None = None,
) -> None:
    """Find the exact k nearest neighbours of each query by maximum inner product."""
    input_dfs = [
        _check_output_and_read_input(spark, queries, output),
        read_table(spark, vectors),
    ]
    if scale:
        input_dfs = [
            df.select("vec_id", quantise_vector("vector", scale)) for df in input_dfs
        ]
    write_table(knn_join(*input_dfs, k), output, "error")


def mix(
    spark: SparkSession,
    *,
    docs: str,
    output: str,
    weights: str | None = None,
    temperature: float | None = None,
    words: int | None = None,
    max_epochs: int = 1,
    seed: int = 0,
) -> None:
    """Mix sources according to target weights and write the texts in training order."""
    if (weights is None) == (temperature is None):
        raise ValueError("give either --weights or --temperature")
    df = _check_output_and_read_input(spark, docs, output)
    config = MixConfig(1.0, words, max_epochs, seed=seed)
    if weights is None:
        weights_df = temperature_weights(df, temperature)
    else:
        weights_df = read_table(spark, weights, "source string, weight double")
    write_table(
        build_mixed_texts(df, mix_sources(df, weights_df, config)), output, "error"
    )


def collocations(
    spark: SparkSession,
    *,
    docs: str,
    output: str,
    max_words: int = 4,
    min_count: int = 30,
) -> None:
    """Rank the frequent phrases in each language by association strength."""
    ranked_df = mine_collocations(
        _check_output_and_read_input(spark, docs, output), max_words, min_count
    )
    write_table(ranked_df, output, "error")


def divergence(
    spark: SparkSession,
    *,
    docs: str,
    output: str,
    min_documents: int = 30,
    no_pairs: bool = False,
) -> None:
    """Write pairwise source distances to "pairs" and overrepresented terms to "terms"."""
    audit = audit_sources(
        _check_output_and_read_input(spark, docs, output),
        min_documents,
        with_pairs=not no_pairs,
    )
    write_tables({f"{output}/pairs": audit.pairs, f"{output}/terms": audit.terms})


def _check_output_and_read_input(
    spark: SparkSession, input_path: str, output: str
) -> DataFrame:
    """Check that the output path does not exist, then read the input table."""
    _require_output_absent(spark, output)
    return read_table(spark, input_path)


def _require_output_absent(spark: SparkSession, output: str) -> None:
    if exists(spark, output):
        raise FileExistsError(f"{output} exists already")


PROGRAM = Program(
    name="opslens.llm",
    description="Prepare training data for language models.",
    commands=(
        filter_languages,
        drop_copies,
        drop_near_copies,
        cut_repeats,
        token_counts,
        pack,
        encode,
        decode,
        format_chats,
        write_warc,
        read_warc,
        nearest,
        mix,
        collocations,
        divergence,
    ),
    option_help={
        "archive": "the folder of an archive made by write-warc",
        "capacity": "the tokens that a sequence holds",
        "captured_at": "the date of the records, in ISO format and UTC unless it names a zone",
        "docs": "the table of doc_id, text and any other columns",
        "encoded": "the table of doc_id and ids",
        "end_id": "the token that ends each document",
        "index": "a new folder in which to keep the hash index",
        "k": "how many vectors to find for each query",
        "labelled": "the table of text and lang to learn from; by default the documents",
        "languages": "the languages to keep; by default all that were learned",
        "max_epochs": "how often a document may be taken",
        "max_words": "the words in the longest phrase",
        "min_bytes": "the length from which a repeated passage is cut",
        "min_count": "how often a phrase must occur",
        "min_documents": "in how many documents of its language a term must occur",
        "min_fit": "the share of a typical text's cosine that a document must reach",
        "model": "the SentencePiece model file",
        "no_pairs": "leave the distances out, which allows any number of sources",
        "output": "where to write the result; it must not exist yet",
        "pages": "the table of page_id, url and html",
        "queries": "the table of vec_id and vector to search for",
        "scale": "for vectors of fractions: multiply them by this and round them down",
        "seed": "what the shuffling starts from",
        "shingle_words": "the words in a shingle",
        "similarity": "the Jaccard similarity from which two documents are linked",
        "temperature": "weigh sources by size: 1 keeps their shares, and more evens them out",
        "tokenizer": "the JSON file of a tokenizer",
        "turns": "the table of conv_id, turn, role, and either text or typed parts",
        "turns_per_segment": "split conversations into segments of so many turns",
        "vectors": "the table of vec_id and vector to search in",
        "weights": "the table of source and weight",
        "words": "the size of the mix; by default that of the documents",
    },
)
