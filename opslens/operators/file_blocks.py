"""Block-level file verification and reassembly.

A *block* is a row of ``rel_path, start, size_bytes, md5``. Blocks are partitioned independently of
their file, so large files are hashed in parallel and corruption can be traced to a single block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from opslens.operators.joins import lookup_join
from opslens.sources import file_tasks
from opslens.sources.filesystem import qualify_path
from opslens.sources.listing import FileWork, listed_path

BLOCK_SCHEMA = "rel_path string, start bigint, size_bytes bigint, md5 string"
BLOCK_KEY = ["rel_path", "start"]


def compute_block_digests(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split the listed files into blocks and hash them. An empty file has one zero-byte block."""
    file_size = col("size_bytes")
    offsets = sequence(lit(0), greatest(file_size - 1, lit(0)), lit(block_bytes))
    ranges = files.withColumn("start", explode(offsets))
    return _hash_ranges(
        ranges.withColumn(
            "size_bytes", least(file_size - ranges.start, lit(block_bytes))
        )
    )


def filter_intact_blocks(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Return the blocks that match the bytes at their offset in the listed files of one root."""
    candidate_blocks = lookup_join(blocks, files.select("root", "rel_path"), "rel_path")
    return blocks.join(_hash_ranges(candidate_blocks), blocks.columns, "left_semi")


def classify_file_integrity(
    blocks: DataFrame, intact_blocks: DataFrame, files: DataFrame
) -> DataFrame:
    """Classify each file by comparing it with its expected blocks.

    Returns ``rel_path, verdict, sealed_bytes, size_bytes, blocks, bad_blocks, first_bad_start``.
    A file with expected blocks is ``missing`` if it is not listed, ``damaged`` if any block is not
    intact, ``grown`` if it has trailing bytes, and otherwise ``intact``. A listed file with no
    expected blocks is ``unsealed``.
    """
    is_bad = col("is_sound").isNull()
    block_stats = (
        blocks.join(
            intact_blocks.select(*BLOCK_KEY, lit(True).alias("is_sound")),
            BLOCK_KEY,
            "left",
        )
        .groupBy("rel_path")
        .agg(
            F.sum("size_bytes").alias("sealed_bytes"),
            count("*").alias("blocks"),
            count_if(is_bad).alias("bad_blocks"),
            F.min(when(is_bad, col("start"))).alias("first_bad_start"),
        )
    )
    verdict = (
        when(col("blocks").isNull(), "unsealed")
        .when(col("size_bytes").isNull(), "missing")
        .when(col("bad_blocks") > 0, "damaged")
        .when(col("size_bytes") > col("sealed_bytes"), "grown")
        .otherwise("intact")
    )
    metric_cols = (
        "sealed_bytes",
        "size_bytes",
        "blocks",
        "bad_blocks",
        "first_bad_start",
    )
    joined = block_stats.join(
        files.select("rel_path", "size_bytes"), "rel_path", "full"
    )
    return joined.select("rel_path", verdict.alias("verdict"), *metric_cols)


def assemble_files(blocks: DataFrame, target: str) -> DataFrame:
    """Reassemble files from their blocks and return ``rel_path, md5, size_bytes``.

    Files are written only when the result is evaluated. Each block is read from its own ``root``.
    Writes are atomic per file: it appears under ``target`` only once complete and verified.
    """
    target_path = listed_path(lit(qualify_path(blocks.sparkSession, target))).alias(
        "target"
    )
    return (
        blocks.repartition(FileWork.of(blocks).tasks(), "rel_path")
        .sortWithinPartitions(*BLOCK_KEY)
        .select(
            "rel_path",
            target_path,
            listed_path().alias("source"),
            "start",
            "size_bytes",
            "md5",
        )
        .mapInArrow(file_tasks.assemble_files, from_arrow_schema(file_tasks.DIGESTS))
    )


def _hash_ranges(ranges: DataFrame) -> DataFrame:
    return (
        ranges.select("rel_path", listed_path().alias("path"), "start", "size_bytes")
        .repartition(FileWork.of(ranges).tasks())
        .mapInArrow(file_tasks.digest_ranges, BLOCK_SCHEMA)
    )
