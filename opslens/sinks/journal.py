"""A write-ahead log for bulk file renames, so a later run can complete an interrupted change."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from opslens.operators.file_copy import move_files
from opslens.sources.filesystem import (
    list_child_names,
    exists,
    is_committed,
    make_folder,
    own_folder,
)

logger = logging.getLogger(__name__)

_MOVE = "step int, source string, target string"


@dataclass(frozen=True)
class MoveJournal:
    """A directory of journal *entries*, each a table of renames written before any is applied.

    If an entry is uncommitted, none of its renames has started. A committed entry can always be
    replayed, because renames that were already applied are detected. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    folder: str

    def carry_out(self, *steps: DataFrame) -> None:
        """Record the ``source, target`` renames of all steps, then apply the steps in order."""
        numbered_steps = (
            moves.select(lit(step).alias("step"), "source", "target")
            for step, moves in enumerate(steps)
        )
        with own_folder(self.spark, f"{self.folder}/moves") as entry:
            reduce(DataFrame.union, numbered_steps).write.parquet(entry)
            self._apply(entry)

    def unfinished(self) -> list[str]:
        """Return the paths of entries that are committed but not yet marked done."""
        entries = (
            f"{self.folder}/{name}"
            for name in list_child_names(self.spark, self.folder)
        )
        committed = (entry for entry in entries if is_committed(self.spark, entry))
        return [
            entry for entry in committed if not exists(self.spark, f"{entry}/_done")
        ]

    def unfinished_moves(self) -> DataFrame:
        """Return ``step, source, target`` for all renames in unfinished entries, applied or not."""
        return self.spark.read.schema(_MOVE).parquet(*self.unfinished())

    def recover(self) -> None:
        """Replay the entries left unfinished by an earlier run."""
        for entry in self.unfinished():
            logger.info("finishing the stopped change %s", entry)
            self._apply(entry)

    def _apply(self, entry: str) -> None:
        moves = self.spark.read.schema(_MOVE).parquet(entry)
        for step, count in sorted(moves.groupBy("step").count().collect()):
            move_files(moves.where(col("step") == step), count)
        make_folder(self.spark, f"{entry}/_done")
