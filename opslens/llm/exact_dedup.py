"""Exact deduplication using an extendible hash index on shared storage, in the DataFrame API.

Based on Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing" (1979). A text's *key* is
its bytes with ASCII whitespace removed. The leading bits of the key's hash select a *directory*
slot, which points to a *bucket*. While any bucket overflows, the directory doubles and those
buckets split. Each *owner* task takes a range of buckets and writes their entries to its file.
Keys with colliding hashes form a *chain*, which lookups resolve by comparing bytes.

A row with a unique hash cannot have a duplicate, so only the remaining *candidate* keys are
grouped and stored as bytes, and their duplicates are counted map-side before the shuffle.
Their texts are fetched by id, which shuffles the input once if there are too many ids to broadcast.

Slots and buckets use binary heap numbering: a 1, followed by the bits of their prefix.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from opslens.functions.basics import once
from opslens.llm.documents import (
    ASCII_WHITESPACE,
    id_key,
    staged_job,
    text_hash,
    text_or_empty,
)
from opslens.operators.joins import lookup_join
from opslens.workspace import ScratchSpace, materialize, new_scratch_path

# Directories of up to a million slots are broadcast. Deeper ones use a regular join.
BROADCAST_DEPTH = 20
PREFIX_BITS = 40


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    bucket_capacity: int = 1024,
    hash_bits: int = 64,
    max_depth: int = 20,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, text_hash`` for every row.

    Texts are duplicates if their keys are equal. Each group keeps the row with the most code
    points, breaking ties by smallest id, nulls last. ``text_sha256`` is the digest of the key.
    Null, empty and blank texts are all equal. Exactly one row per group is ``kept``, even if rows
    are fully identical. Empty input returns no rows, and other columns are ignored.

    The index is persisted at ``index_path`` (default: in the shared folder) for later batches; see
    :meth:`HashIndex.find`. ``bucket_capacity`` counts distinct hashes. Buckets at ``max_depth``
    grow instead of splitting, so increase it by one for each doubling beyond a billion distinct
    texts. These two settings and ``hash_bits`` never affect the result.
    """
    if not 1 <= max_depth <= PREFIX_BITS:
        raise ValueError(
            f"the directory's greatest depth must be from 1 to {PREFIX_BITS}"
        )
    spark = docs.sparkSession
    index = HashIndex(
        spark, index_path or new_scratch_path(spark, "hash-index"), hash_bits
    )
    with staged_job(spark) as scratch:
        digests = scratch.store(_with_dedup_keys(docs, hash_bits).drop("key"))
        counts = scratch.store(digests.groupBy("key_hash").count())
        colliding = lookup_join(
            digests, counts.where(col("count") > 1), "key_hash", "left_semi"
        )
        candidate_ids = scratch.store(colliding.select(id_key()))

        def join_candidates(df: DataFrame, how: str) -> DataFrame:
            return (
                df.select("*", id_key())
                .join(candidate_ids, "id_key", how)
                .drop("id_key")
            )

        candidates = _with_dedup_keys(
            join_candidates(docs.select("doc_id", "text"), "left_semi"), hash_bits
        )
        rows = scratch.store(candidates).unionByName(
            join_candidates(digests, "left_anti"), allowMissingColumns=True
        )
        index.write(_grow_directory(counts, bucket_capacity, max_depth, scratch), rows)

        is_canonical = col("doc_id").eqNullSafe(col("keep_id")) & (
            col("n_chars") == col("keep_chars")
        )
        window = Window.partitionBy("doc_id", "n_chars", "key_hash", "link").orderBy(
            "text_hash"
        )
        is_kept = (is_canonical & (row_number().over(window) == 1)).alias("kept")
        columns = "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_hash"
        return materialize(index.match(rows, index.entries()).select(*columns))


@dataclass(frozen=True)
class HashIndex:
    """A hash index in Parquet tables ``directory``, ``buckets`` and ``owners`` on a shared path."""

    spark: SparkSession
    path: str
    hash_bits: int = 64

    def directory(self) -> DataFrame:
        """Read the directory table: ``slot, bucket, local_depth, global_depth``."""
        return self.spark.read.parquet(f"{self.path}/directory")

    def entries(self) -> DataFrame:
        """Read one row per key: ``bucket``, ``key_hash``, chain position ``link`` and its group."""
        return self.spark.read.parquet(f"{self.path}/buckets")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, keep_id`` for each document that duplicates an indexed one.

        Only files containing the probed buckets are read. There is one file per owner task, which
        bounds the list of file names collected to the driver.
        """
        probes = _with_dedup_keys(docs, self.hash_bits)
        buckets = self._with_buckets(probes).select("bucket").distinct()
        owners = self.spark.read.parquet(f"{self.path}/owners").join(
            buckets, "bucket", "left_semi"
        )
        paths = (
            f"{self.path}/buckets/{row.file}"
            for row in owners[["file"]].distinct().collect()
        )
        entries = self.spark.read.schema(self.entries().schema).parquet(*paths)
        return self.match(probes, entries).select("doc_id", "keep_id")

    def write(self, directory: DataFrame, rows: DataFrame) -> None:
        """Write the directory, the range-partitioned bucket chains and the bucket-to-file map."""
        directory.write.parquet(f"{self.path}/directory")
        precedence = struct(
            (-col("n_chars")).alias("fewer_chars"), col("doc_id").isNull(), "doc_id"
        )
        groups = rows.groupBy("key_hash", "text_sha256", "key").agg(
            F.min(precedence).alias("winner"), count("*").alias("group_size")
        )
        key_range = expr(f"shiftleft(bucket, {PREFIX_BITS} - local_depth)")
        chain_window = Window.partitionBy("key_range", "key_hash").orderBy("key")
        bucketed = self._with_buckets(groups).withColumn("key_range", key_range)
        bucketed.repartitionByRange("key_range").select(
            "bucket",
            "key_hash",
            row_number().over(chain_window).alias("link"),
            col("key").alias("entry_key"),
            col("text_sha256").alias("entry_sha256"),
            col("winner.doc_id").alias("keep_id"),
            (-col("winner.fewer_chars")).alias("keep_chars"),
            "group_size",
        ).write.parquet(f"{self.path}/buckets")
        owners = self.entries().select(
            "bucket", col("_metadata.file_name").alias("file")
        )
        owners.distinct().write.parquet(f"{self.path}/owners")

    def match(self, rows: DataFrame, entries: DataFrame) -> DataFrame:
        """Join keyed rows to their entries, comparing SHA-256 if either side has no key bytes."""
        chains = lookup_join(self._with_buckets(rows), entries, ["bucket", "key_hash"])
        keys_match = col("key") == col("entry_key")
        return chains.where(
            coalesce(keys_match, col("text_sha256") == col("entry_sha256"))
        )

    def _with_buckets(self, rows: DataFrame) -> DataFrame:
        directory = self.directory()
        depth = directory.first().global_depth
        with_slots = rows.withColumn("slot", _hash_prefix_id("key_hash", lit(depth)))
        if depth <= BROADCAST_DEPTH:
            return with_slots.join(broadcast(directory), "slot")
        return lookup_join(with_slots, directory, "slot")


def _with_dedup_keys(docs: DataFrame, hash_bits: int) -> DataFrame:
    key = text_or_empty()
    for character in ASCII_WHITESPACE:
        key = replace(key, lit(character))
    keyed = docs.select(
        "doc_id",
        text_hash(),
        length(text_or_empty()).alias("n_chars"),
        once(key.cast("binary")).alias("key"),
    )
    key_hash = xxhash64("key").bitwiseAND(lit(-1 << 64 - hash_bits))
    return keyed.withColumns({"key_hash": key_hash, "text_sha256": sha2("key", 256)})


def _grow_directory(
    hashes: DataFrame, capacity: int, max_depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Double a single-bucket directory until no bucket overflows or ``max_depth`` is reached."""
    # Count the longest prefixes once, then roll up to get the load of every possible bucket.
    counts = hashes.groupBy(
        _hash_prefix_id("key_hash", lit(max_depth)).alias("finest")
    ).count()
    overflowing, (max_split_depth,) = scratch.store_measuring(
        counts.withColumn("depth", explode(sequence(lit(0), lit(max_depth - 1))))
        .groupBy(
            "depth", expr(f"shiftright(finest, {max_depth} - depth)").alias("bucket")
        )
        .agg(F.sum("count").alias("load"))
        .where(col("load") > capacity),
        F.max("depth"),
    )
    global_depth = 0 if max_split_depth is None else max_split_depth + 1
    if global_depth <= BROADCAST_DEPTH:
        overflowing = broadcast(overflowing)
    root = hashes.sparkSession.range(1, 2, numPartitions=1)
    directory = root.selectExpr("id AS slot", "id AS bucket", "0 AS local_depth")
    should_split = col("load").isNotNull()
    for _ in range(global_depth):
        doubled = directory.withColumn(
            "slot", expr("explode(array(2 * slot, 2 * slot + 1))")
        )
        directory = doubled.join(overflowing, "bucket", "left").select(
            "slot",
            when(should_split, col("slot")).otherwise(col("bucket")).alias("bucket"),
            (col("local_depth") + should_split.cast("int")).alias("local_depth"),
        )
    return directory.withColumn("global_depth", lit(global_depth))


def _hash_prefix_id(hash_col: str, depth: Column) -> Column:
    """Return the binary heap index of the leading ``depth`` bits of a hash."""
    full_prefix_id = shiftrightunsigned(hash_col, 64 - PREFIX_BITS) + 2**PREFIX_BITS
    return call_function("shiftright", full_prefix_id, PREFIX_BITS - depth)
