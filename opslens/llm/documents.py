"""Conventions for document tables, which have an integer ``doc_id`` and a ``text`` column.

Ids may be null or duplicated, so operators identify rows by id *and* text, and return a
``text_hash`` alongside the id. Operators select the columns they need before adding new ones,
so other input columns cannot cause name collisions.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

from opslens.functions.basics import fill_null
from opslens.workspace import ScratchSpace, session_settings

ROW_KEY = ["id_key", "text_hash"]
ASCII_WHITESPACE = " \t\n\v\f\r"

# Slightly below a power of two, since Arrow's buffers grow by doubling.
BATCH_BYTES = 7 * 2**20


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return fill_null("text", "").alias("text")


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows that share an id."""
    return xxhash64("text").alias("text_hash")


def id_key() -> Column:
    """Return ``doc_id`` as a null-safe join key, mapping null to the minimum 64-bit integer."""
    return fill_null(col("doc_id").cast("bigint"), -(2**63)).alias("id_key")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Return ``id_key, text_hash`` and the input ``row`` as a struct, to avoid name collisions."""
    return docs.select(id_key(), text_hash(), struct("*").alias("row"))


def row_hash() -> Column:
    """Return a tie-breaker hash of ``row``, cast to a string because maps cannot be hashed."""
    return xxhash64(col("row").cast("string"))


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as kept in ``doc_id, text_hash, kept`` decisions.

    All columns are preserved, and rows are deduplicated by id and text.
    """
    kept_keys = decisions.where("kept").select(id_key(), "text_hash")
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(row_hash())
    return (
        with_row_keys(docs)
        .join(kept_keys, ROW_KEY, "left_semi")
        .withColumn("copy", row_number().over(dedup_window))
        .where(col("copy") == 1)
        .select("row.*")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly stops Spark from coalescing partitions that are small but compute-heavy.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to a few megabytes.

    Spark holds several off-heap copies of each batch, and the default batch has 10,000 texts.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


@contextmanager
def staged_job(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield scratch space for a multi-step job, with shuffle file cleanup after each step."""
    cleanup = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(spark, cleanup), limit_arrow_batch_size(
        spark
    ), ScratchSpace() as scratch:
        yield scratch
