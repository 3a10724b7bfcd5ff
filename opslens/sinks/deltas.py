"""A log-structured table whose write cost scales with batch size rather than table history."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opslens.sinks.tables import write_table
from opslens.sources.filesystem import (
    list_child_names,
    claim_path_if_absent,
    is_committed,
    remove_own,
)


@dataclass(frozen=True)
class DeltaLog:
    """A merge-on-read log of numbered batches, which ``fold`` reduces to the current state.

    ``fold`` must preserve the schema and give the same result however the batches were previously
    grouped. Each batch is written as its own *segment*. Whenever ``fan_in`` segments of equal span
    accumulate, they are compacted into one that supersedes them. This keeps both the rewrites per
    row and the segments opened per read logarithmic. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append the next batch, skipping it if ``batch_id`` is already committed."""
        live = self._live()
        next_id = live[-1].stop if live else 0
        if batch_id is not None and batch_id < next_id:
            # Stateful streaming requires every batch to be evaluated, even a skipped one.
            df.write.format("noop").mode("overwrite").save()
        else:
            live.append(
                self._write(df, range(next_id, max(next_id, batch_id or 0) + 1))
            )
        while [len(segment) for segment in live[-self.fan_in :]] == [
            len(live[-1])
        ] * self.fan_in:
            to_compact = live[-self.fan_in :]
            span = range(to_compact[0].start, to_compact[-1].stop)
            live[-self.fan_in :] = [self._write(self._folded(to_compact), span)]

    def absorb(self, df: DataFrame, batch_id: int) -> None:
        """Delete the superseded segments written by this process, then :meth:`append` the batch.

        This limits storage use in long-running jobs. Readers of the deleted segments have had
        since the previous batch to finish.
        """
        remove_own(self.spark, *self.superseded())
        self.append(df, batch_id)

    def batches(self) -> int:
        """Return the number of committed batches."""
        return sum(map(len, self._live()))

    def read(self) -> DataFrame:
        """Merge the live segments and return the current rows."""
        return self._folded(self._live())

    def superseded(self) -> list[str]:
        """Return the paths of segments that new readers no longer need."""
        live = self._live()
        end = live[-1].stop if live else 0
        return [
            self._path(seg)
            for seg in self._segments()
            if seg not in live and seg.stop <= end
        ]

    def _folded(self, segments: list[range]) -> DataFrame:
        return self.fold(
            self.spark.read.schema(self.schema).parquet(*map(self._path, segments))
        )

    def _write(self, df: DataFrame, segment: range) -> range:
        projected = df.select(*StructType.fromDDL(self.schema).names)
        claim_path_if_absent(self.spark, self._path(segment))
        write_table(projected, self._path(segment), "overwrite")
        return segment

    def _live(self) -> list[range]:
        """Return contiguous segments from batch 0, taking the longest committed one each time."""
        live: list[range] = []
        for segment in self._segments():
            is_next = segment.start == (live[-1].stop if live else 0)
            if is_next and is_committed(self.spark, self._path(segment)):
                live.append(segment)
        return live

    def _segments(self) -> list[range]:
        matches = (
            re.fullmatch(r"(\d+)-(\d+)", n)
            for n in list_child_names(self.spark, self.folder)
        )
        spans = (range(int(match[1]), int(match[2]) + 1) for match in matches if match)
        return sorted(spans, key=lambda span: (span.start, -span.stop))

    def _path(self, segment: range) -> str:
        return f"{self.folder}/{segment[0]}-{segment[-1]}"
