"""Seal, scrub and repair an archive to preserve its integrity after the source is deleted.

A sync compares an archive with its source. Once the source has expired, corruption can only be
detected against recorded checksums. The *manifest* stores them, with one digest per block.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from opslens.operators.file_blocks import (
    BLOCK_SCHEMA,
    BLOCK_KEY,
    assemble_files,
    compute_block_digests,
    classify_file_integrity,
    filter_intact_blocks,
)
from opslens.operators.joins import lookup_join
from opslens.sinks.versions import VersionedDirectory
from opslens.sources.filesystem import (
    is_directory,
    qualify_path,
    require_disjoint_paths,
)
from opslens.sources.listing import list_files
from opslens.workspace import ScratchSpace, materialize

logger = logging.getLogger(__name__)

SEALED_BLOCK_BYTES = 64 * 2**20

# Verdicts for files that no longer contain all the bytes recorded in the manifest.
FAILED_VERDICTS = ("missing", "damaged")


@dataclass(frozen=True)
class SealedArchive:
    """A directory tree of immutable files and its single-writer manifest directory.

    The manifest uses relative paths, so it applies to any replica of the tree.
    """

    spark: SparkSession
    archive: str
    manifest: str

    def __post_init__(self) -> None:
        require_disjoint_paths(self.spark, self.archive, self.manifest)

    def seal(self, block_bytes: int = SEALED_BLOCK_BYTES) -> int:
        """Add new files to the manifest and return the number added.

        Sealed files are never rehashed here, so corruption cannot overwrite the original checksums.
        In-progress copies are skipped until a later call. An interrupted call adds nothing.
        """
        if block_bytes < 1:
            raise ValueError("a block has at least one byte")
        sealed_blocks = self._versions.read("blocks", BLOCK_SCHEMA)
        with ScratchSpace() as scratch:
            sealed_files = sealed_blocks.where(col("start") == 0)
            new_files, (file_count,) = scratch.store_measuring(
                self._list(self.archive, scratch).join(
                    sealed_files, "rel_path", "left_anti"
                ),
                count("*"),
            )
            if file_count or not self._versions.latest():
                with self._versions.publishing() as version_dir:
                    blocks = sealed_blocks.unionByName(
                        compute_block_digests(new_files, block_bytes)
                    )
                    blocks.write.parquet(f"{version_dir}/blocks")
        logger.info("%d files of %s were sealed", file_count, self.archive)
        return file_count

    def blocks(self) -> DataFrame:
        """Return ``rel_path, start, size_bytes, md5`` per sealed block. The manifest must exist."""
        return self.spark.read.schema(BLOCK_SCHEMA).parquet(
            f"{self._versions.current()}/blocks"
        )

    def scrub(self) -> DataFrame:
        """Verify all sealed blocks and return :func:`classify_file_integrity` rows. Read-only."""
        with ScratchSpace() as scratch:
            verdicts, _ = self._scrub(scratch)
            return scratch.keep(verdicts)

    def repair(self, replicas: Sequence[str]) -> DataFrame:
        """Scrub the archive and rebuild missing or corrupt files from intact blocks in any copy.

        No single copy of a file needs to be intact. Replicas are never modified, and each is read
        only for blocks not found in the archive or an earlier replica. Returns the pre-repair
        verdicts with an ``outcome``: ``repaired``, with the file's ``new_md5``; ``lost`` if a block
        has no intact copy, in which case the file is left unchanged; or ``kept``.
        """
        for replica in replicas:
            require_disjoint_paths(self.spark, self.archive, replica)
        needs_repair = col("verdict").isin(*FAILED_VERDICTS)
        with ScratchSpace() as scratch:
            verdicts, intact_blocks = self._scrub(scratch)
            failed_files = verdicts.where(needs_repair).select("rel_path")
            block_sources = [self._at(self.archive, intact_blocks)]
            missing_blocks = scratch.store(
                self.blocks().join(intact_blocks, BLOCK_KEY, "left_anti")
            )
            for replica in replicas:
                intact_blocks = scratch.store(
                    filter_intact_blocks(missing_blocks, self._list(replica, scratch))
                )
                block_sources.append(self._at(replica, intact_blocks))
                missing_blocks = scratch.store(
                    missing_blocks.join(intact_blocks, BLOCK_KEY, "left_anti")
                )

            repairable_files = failed_files.join(
                missing_blocks.select("rel_path").distinct(), "rel_path", "left_anti"
            )
            repair_blocks = lookup_join(
                reduce(DataFrame.unionByName, block_sources),
                repairable_files,
                "rel_path",
            )
            rebuilt_files = scratch.store(
                assemble_files(scratch.store(repair_blocks), self.archive)
            )
            checksums = rebuilt_files.select("rel_path", col("md5").alias("new_md5"))
            outcome = when(isnotnull("new_md5"), "repaired").when(needs_repair, "lost")
            report = verdicts.join(checksums, "rel_path", "left")
            return materialize(report.withColumn("outcome", outcome.otherwise("kept")))

    def _scrub(self, scratch: ScratchSpace) -> tuple[DataFrame, DataFrame]:
        """Return the archive's per-file integrity verdicts and its intact blocks."""
        blocks = self.blocks()
        files = self._list(self.archive, scratch)
        intact_blocks = scratch.store(filter_intact_blocks(blocks, files))
        return (
            scratch.store(classify_file_integrity(blocks, intact_blocks, files)),
            intact_blocks,
        )

    def _list(self, root: str, scratch: ScratchSpace) -> DataFrame:
        if not is_directory(self.spark, root):
            raise FileNotFoundError(f"there is no folder at {root}")
        files = list_files(self.spark, [root], scratch=scratch)
        return files.where(~col("rel_path").endswith("._COPYING_"))

    def _at(self, root: str, blocks: DataFrame) -> DataFrame:
        return blocks.withColumn("root", lit(qualify_path(self.spark, root)))

    @property
    def _versions(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.manifest)
