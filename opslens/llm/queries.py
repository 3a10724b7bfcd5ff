"""Predefined corpus queries over a data directory. Each takes ``(spark, data_dir)``.

A query runs an operator with fixed parameters and reduces its output, such as texts, ids or files,
to columns that are easy to compare. Where the result can be expressed in SQL, a constant next to
the query holds a brute-force reference implementation in DuckDB's dialect.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from opslens.llm.collocations.mining import mine_collocations
from opslens.llm.divergence.audit import audit_sources
from opslens.llm.exact_dedup import find_exact_duplicates
from opslens.llm.knn_join import knn_join, quantise_vector
from opslens.llm.language_id import identify_languages, learn_profiles
from opslens.llm.mixing import MixConfig, cyclic_weights, mix_sources
from opslens.llm.near_dedup.groups import find_near_duplicates
from opslens.llm.near_dedup.signatures import SimilarityConfig
from opslens.llm.packing.sequences import pack_pieces
from opslens.llm.packing.tokens import tokenize_into_pieces
from opslens.llm.pieces.codec import round_trip
from opslens.llm.substring_dedup.repeats import remove_repeats
from opslens.llm.token_counts.counts import count_tokens
from opslens.llm.vocabularies import resolve_tokenizer_path
from opslens.llm.warc.archive import index_archive, write_archive
from opslens.workspace import new_scratch_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
CRAWL_TIME = datetime(2024, 3, 31, 12, tzinfo=UTC)
CONTEXT_LIMIT = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product matches of every 100th embedding, using 10 fractional bits."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise_vector("embedding", scale=1024))
    return knn_join(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
        FROM vectors q JOIN vectors d ON q.vec_id % 100 = 0 AND q.vec_id <> d.vec_id
    )
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 10
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, learn_profiles(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return its index."""
    path = new_scratch_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), path, CRAWL_TIME)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return index_archive(spark, path).select(*columns)


ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload,
            CASE WHEN strlen(payload) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY html), page_id)
            END AS refers_to
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM payloads
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_BPE)
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by duplicate 200-byte substrings."""
    zero = lit(0).cast("bigint")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span["stop"] - span["start"]
    )
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents over the 1,024-token context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_BPE)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


EXACT_COPIES_SQL = r"""
    WITH keyed AS (
        SELECT doc_id, length(coalesce(text, '')) AS chars,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS key
        FROM documents
    )
    SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
        count(*) OVER (PARTITION BY key) AS group_size, row_number() OVER ranked = 1 AS kept,
        sha256(key) AS text_sha256
    FROM keyed WINDOW ranked AS (PARTITION BY key ORDER BY chars DESC, doc_id NULLS LAST)
"""


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and the result of decoding them again."""
    return round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_BPE)
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
        col("is_exact").alias("round_trip"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(threshold=0.85)).drop(
        "text_hash"
    )


NEAR_COPIES_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), words AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM split
    ), shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
        FROM words QUALIFY place <= greatest(n - 5, 0)
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links AS (
        SELECT a.doc_id AS source, b.doc_id AS target
        FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, target FROM reached JOIN links ON source = other
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
    LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to a mix of 150% of all words, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    weights = cyclic_weights(docs, (3, 1, 2))
    return mix_sources(docs, weights, MixConfig(share=1.5, max_epochs=2)).documents


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two to four words per language."""
    collocations = mine_collocations(read_table(spark, data_dir, "documents"), top=2000)
    return collocations.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "lang_words": "n"}
    )


_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TOP_COLLOCATIONS_SQL = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
            unnest(regexp_split_to_array({_ASCII_LOWER_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+'
        ) AS words
        FROM documents
    ), phrases AS (
        SELECT lang, words, count(*) AS f
        FROM (
            SELECT lang, unnest([words[i : i + k] FOR i IN range(1, len(words) - k + 1)]) AS words
            FROM (SELECT *, unnest(range(4)) AS k FROM pieces)
        )
        GROUP BY ALL HAVING f >= 30
    ), scored AS (
        SELECT c.lang, c.words, c.f AS a, head.f AS l, tail.f AS r,
            (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS k FROM phrases) c
        JOIN phrases head ON head.lang = c.lang AND head.words = c.words[:k]
        JOIN phrases tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
    ), inner_parts AS (
        SELECT lang, f, len(words) AS size,
            unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part
        FROM phrases
    )
    SELECT lang, row_number() OVER (
            PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')
        ) AS rank,
        array_to_string(words, ' ') AS phrase, a, l, r, n, score
    FROM scored
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    WHERE NOT EXISTS (
        FROM inner_parts longer WHERE longer.lang = scored.lang AND part = words
            AND size > len(words) AND 100 * f >= 80 * a
    )
    QUALIFY rank <= 2000
"""


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distances to same-language sources and its top 50 overused terms."""
    audit = audit_sources(read_table(spark, data_dir, "documents"))
    pairs = audit.pairs.select(
        "lang", "source", lit("pair"), "other", "distance", "rank"
    )
    terms = audit.terms.select("lang", "source", lit("term"), "term", "excess", "rank")
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


SOURCE_DIVERGENCE_SQL = rf"""
    WITH docs AS (
        SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
            regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents
    ), uses AS (
        SELECT doc_id, lang, source, unnest(terms) AS term FROM docs
    ), kept AS (
        SELECT lang, term, count(*) + 5 AS smoothed,
            1 + 1000000000 * smoothed::HUGEINT // sum(smoothed) OVER (PARTITION BY lang) AS q
        FROM uses GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30
    ), sources AS (
        SELECT DISTINCT lang, source FROM docs
    ), shares AS (
        SELECT lang, source, term, q, count(doc_id) AS used,
            1 + 1000000000 * (used + 5)::HUGEINT
                // sum(used + 5) OVER (PARTITION BY lang, source) AS p
        FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
        GROUP BY lang, source, term, q
    ), parts AS (
        SELECT s.lang, s.source, 'pair' AS part, t.source AS item,
            coalesce(sum(abs(own.p - other.p)), 0)::BIGINT AS value
        FROM sources s JOIN sources t ON s.lang = t.lang AND s.source <> t.source
        LEFT JOIN shares own ON own.lang = s.lang AND own.source = s.source
        LEFT JOIN shares other
            ON other.lang = t.lang AND other.source = t.source AND other.term = own.term
        GROUP BY ALL
        UNION ALL
        SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE used > 0 AND p > q
    )
    SELECT *,
        (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
    FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
