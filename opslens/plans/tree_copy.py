"""Copy a directory tree or incrementally sync it to an archive, with checksum verification."""

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from opslens.operators.file_copy import (
    copy_files,
    compute_file_digests,
    copy_with_checksums,
    verify_copy,
)
from opslens.sources.filesystem import exists, is_directory, require_disjoint_paths
from opslens.sources.listing import list_files
from opslens.workspace import ScratchSpace, materialize, materialize_measuring

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CopyVerification:
    """The verification result for each source file, and whether all of them are ``match``."""

    verdicts: DataFrame
    intact: bool


def copy_tree(spark: SparkSession, source: str, target: str) -> CopyVerification:
    """Copy all files under ``source`` to ``target``, creating it if needed, and verify the copy.

    A single file is copied to ``target``, or into it if it is a directory.
    """
    with ScratchSpace() as scratch:
        files = list_files(spark, [source], scratch=scratch)
        copy_files(files, source, _resolve_destination(spark, source, target))
    return check_tree(spark, source, target)


def check_tree(spark: SparkSession, source: str, target: str) -> CopyVerification:
    """Compare the files in two directory trees by relative path and MD5."""
    roots = source, _resolve_destination(spark, source, target)
    with ScratchSpace() as scratch:
        digests = (
            compute_file_digests(list_files(spark, [root], scratch=scratch), root)
            for root in roots
        )
        verdicts, (file_count, failed_count) = materialize_measuring(
            verify_copy(*digests), count("*"), count_if(col("verdict") != "match")
        )
    logger.info(
        "%d of %d files of %s are missing or differ in %s",
        failed_count,
        file_count,
        source,
        target,
    )
    return CopyVerification(verdicts, intact=failed_count == 0)


def sync_tree(
    spark: SparkSession, source: str, archive: str, dry_run: bool = False
) -> DataFrame:
    """Copy new or changed files to an archive, leaving all other files untouched.

    Returns ``rel_path, sync_action, old_md5, new_md5, size_bytes`` for every source file. The
    action is ``copied``, ``replaced`` or ``kept``, and the digests are those of the archived file
    before and after the sync. Files are compared by content, never by size or timestamp. A copy
    with a checksum mismatch raises an error and replaces nothing, so an interrupted sync can be
    completed by rerunning it. A single file is synced to ``archive``, or into it if it is a
    directory. A ``dry_run`` returns only the plan, in which new files have no ``new_md5``.
    """
    if not exists(spark, source):
        raise FileNotFoundError(f"there is nothing to sync at {source}")
    archive = _resolve_destination(spark, source, archive)
    require_disjoint_paths(spark, source, archive)
    with ScratchSpace() as scratch:
        plan = scratch.store(_build_sync_plan(spark, source, archive, scratch))
        if dry_run:
            return scratch.keep(plan)
        is_unchanged = col("sync_action") == "kept"
        copied_files = scratch.store(
            copy_with_checksums(plan.where(~is_unchanged), source, archive)
        )
        logger.info(
            "%d files of %s were copied to %s", copied_files.count(), source, archive
        )
        checksums = copied_files.withColumnRenamed("md5", "new_md5")
        synced_files = plan.drop("new_md5", "size_bytes").join(checksums, "rel_path")
        return materialize(plan.where(is_unchanged).unionByName(synced_files))


def _build_sync_plan(
    spark: SparkSession, source: str, archive: str, scratch: ScratchSpace
) -> DataFrame:
    """Build the sync plan, reading only files present in both the source and the archive."""
    source_files = list_files(spark, [source], scratch=scratch)
    archive_files = source_files.limit(0)
    if exists(spark, archive):
        archive_files = list_files(spark, [archive], scratch=scratch)
    common_files = scratch.store(
        source_files.join(archive_files, "rel_path", "left_semi")
    )
    comparison = verify_copy(
        *(compute_file_digests(common_files, root) for root in (source, archive))
    )
    verdict = col("verdict")
    action = when(verdict == "match", "kept").when(verdict == "mismatch", "replaced")
    return source_files.join(comparison, "rel_path", "left").select(
        "rel_path",
        action.otherwise("copied").alias("sync_action"),
        col("target_md5").alias("old_md5"),
        col("source_md5").alias("new_md5"),
        "size_bytes",
    )


def _resolve_destination(spark: SparkSession, source: str, target: str) -> str:
    if is_directory(spark, target) and not is_directory(spark, source):
        return posixpath.join(target, posixpath.basename(source))
    return target
