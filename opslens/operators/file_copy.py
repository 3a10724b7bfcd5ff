"""Copy, move and verify files. File I/O runs on the executors; only paths are shuffled."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from opslens.sources import file_tasks
from opslens.sources.filesystem import (
    is_directory,
    make_folder,
    qualify_path,
    require_disjoint_paths,
)
from opslens.sources.listing import FileWork, listed_path

MOVES_PER_TASK = 200

_DIGEST_SCHEMA = from_arrow_schema(file_tasks.DIGESTS)


def copy_files(files: DataFrame, source: str, target: str) -> int:
    """Copy listed ``source`` files to the same relative paths in ``target``; return the count."""
    return copy_with_checksums(files, source, target).count()


def copy_with_checksums(files: DataFrame, source: str, target: str) -> DataFrame:
    """Copy the listed files and return ``rel_path, md5, size_bytes`` for each copy.

    Files are copied only when the result is evaluated. Writes are atomic per file: it appears at
    its final path only once complete and verified.
    """
    spark = files.sparkSession
    require_disjoint_paths(spark, source, target)
    if is_directory(spark, source):
        make_folder(spark, target)
    path_cols = _path_under_root(files, source).alias("source"), _path_under_root(
        files, target
    ).alias("target")
    return _distribute_files(files, *path_cols).mapInArrow(
        file_tasks.copy_files, _DIGEST_SCHEMA
    )


def compute_file_digests(files: DataFrame, root: str) -> DataFrame:
    """Return ``rel_path, md5`` for the listed files, reading them from storage in chunks."""
    partitioned = _distribute_files(files, _path_under_root(files, root).alias("path"))
    return partitioned.mapInArrow(file_tasks.digest_files, _DIGEST_SCHEMA).drop(
        "size_bytes"
    )


def move_files(moves: DataFrame, num_moves: int) -> None:
    """Rename ``num_moves`` files from ``source`` to ``target``. The operation is idempotent."""
    partitioned = moves.select("source", "target").repartition(
        math.ceil(num_moves / MOVES_PER_TASK)
    )
    partitioned.mapInArrow(file_tasks.move_files, partitioned.schema).write.save(
        None, "noop", "overwrite"
    )


def verify_copy(source_digests: DataFrame, target_digests: DataFrame) -> DataFrame:
    """Return a checksum ``verdict`` per source file: ``match``, ``mismatch`` or ``missing``."""
    joined = source_digests.withColumnRenamed("md5", "source_md5").join(
        target_digests.withColumnRenamed("md5", "target_md5"), "rel_path", "left"
    )
    verdict = (
        when(col("target_md5").isNull(), "missing")
        .when(col("source_md5") == col("target_md5"), "match")
        .otherwise("mismatch")
    )
    return joined.withColumn("verdict", verdict)


def _path_under_root(files: DataFrame, root: str) -> Column:
    return listed_path(lit(qualify_path(files.sparkSession, root)))


def _distribute_files(files: DataFrame, *path_cols: Column) -> DataFrame:
    return FileWork.of(files).deal(files).select("rel_path", *path_cols)
