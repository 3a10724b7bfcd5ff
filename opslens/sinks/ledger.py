"""Checkpointing of processed input files, so that no file is loaded twice."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from opslens.operators.ordering import iter_batches
from opslens.operators.screening import REJECTED_SCHEMA
from opslens.sinks.tables import write_screened, write_table
from opslens.sources.filesystem import list_child_names, is_committed, make_folder
from opslens.sources.tables import read_table
from opslens.workspace import ScratchSpace

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 50_000

_ENTRY = "source_file string, load_run int, loaded bigint, rejected bigint"


@dataclass(frozen=True)
class CheckpointedOutput:
    """A directory with the tables ``rows``, ``rejected`` and ``ledger``, partitioned by ``batch``.

    Each batch of files writes its rows and rejected lines first, and is committed only once its
    ledger entries are fully written. An interrupted batch is retried under the same number, which
    overwrites any partial output. ``schema`` describes the rows and must include ``source_file``.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str

    def rows(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._finished("rows", self.schema)

    def rejected(self) -> DataFrame:
        """Return the rejected lines of all committed batches."""
        return self._finished("rejected", REJECTED_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return one row per processed file, with its run number and loaded and rejected counts."""
        return self._finished("ledger", _ENTRY)

    def run(
        self,
        files: DataFrame,
        validate: Callable[[DataFrame], DataFrame],
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        """Process the listed files that are not yet in the ledger, under the next run number.

        ``validate`` maps a batch of the listing to lines marked as accepted or rejected. A large
        backlog is processed in batches, so a failure loses at most one batch of work.
        """
        run_no = len(list_child_names(self.spark, f"{self.folder}/runs")) + 1
        with ScratchSpace() as scratch:
            new_files = files.join(self.ledger(), "source_file", "left_anti")
            pending, (count,) = scratch.store_measuring(new_files, F.count("*"))
            for batch in iter_batches(
                pending, count, files_per_batch, ["source_file"], scratch
            ):
                self._write_batch(run_no, batch, validate(batch))
        logger.info("run %d finished %d new files in %s", run_no, count, self.folder)
        make_folder(self.spark, f"{self.folder}/runs/{run_no}")

    def _write_batch(self, run_no: int, files: DataFrame, screened: DataFrame) -> None:
        partition = f"batch={self._last_batch() + 1}"
        rows_path = f"{self.folder}/rows/{partition}"
        rejected_path = f"{self.folder}/rejected/{partition}"
        write_screened(
            screened,
            rows_path,
            StructType.fromDDL(self.schema).names,
            rejected_path,
            "overwrite",
        )

        def tag_rows(df: DataFrame, tag: str) -> DataFrame:
            return df.select("source_file", lit(tag).alias("part"))

        # Count the written output so that the ledger always matches the tables.
        counts = (
            count_if(col("part") == tag).alias(tag) for tag in ("loaded", "rejected")
        )
        entries = (
            tag_rows(files, "listed")
            .union(tag_rows(read_table(self.spark, rows_path, self.schema), "loaded"))
            .union(
                tag_rows(
                    read_table(self.spark, rejected_path, REJECTED_SCHEMA), "rejected"
                )
            )
            .groupBy("source_file")
            .agg(lit(run_no).alias("load_run"), *counts)
        )
        write_table(entries, f"{self.folder}/ledger/{partition}", "overwrite")

    def _last_batch(self) -> int:
        names = list_child_names(self.spark, f"{self.folder}/ledger")
        latest = max(
            (int(name.removeprefix("batch=")) for name in names if "=" in name),
            default=0,
        )
        if latest and not is_committed(
            self.spark, f"{self.folder}/ledger/batch={latest}"
        ):
            return latest - 1
        return latest

    def _finished(self, table: str, schema: str) -> DataFrame:
        make_folder(self.spark, f"{self.folder}/{table}")
        df = read_table(self.spark, f"{self.folder}/{table}", f"{schema}, batch int")
        return df.where(col("batch") <= self._last_batch()).drop("batch")
