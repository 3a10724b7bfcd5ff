"""A persistent wide-column table that supports batched puts and deletes."""

import json
import logging
import posixpath
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, octet_length

from opslens.operators.cells import (
    CELL_KEY,
    CELL_COLUMNS,
    CHANGE_SCHEMA,
    explode_edits,
    cells_get,
    latest_changes,
    merge_latest_changes,
)
from opslens.sinks.deltas import DeltaLog
from opslens.sinks.key_ranges import (
    find_range_index,
    split_oversized_ranges,
    write_ranges,
)
from opslens.sinks.versions import VersionedDirectory
from opslens.sources import filesystem
from opslens.workspace import ScratchSpace

logger = logging.getLogger(__name__)

RANGE_BYTES = 2**30

# Maps each range's start key, in order, to its directory relative to the table root (None if empty).
Ranges = dict[str, str | None]


@dataclass(frozen=True)
class CellTable:
    """A merge-on-read table: a *base* range-partitioned by row key, plus a log of pending batches.

    Edits are scattered across the key space, so a batch only appends its latest change per cell.
    Reads merge the log with the base, and :meth:`compact` persists the result. The base keeps each
    cell's latest ``edit_seq`` and stores deletes as null *tombstones*, so stale edits stay ignored.

    A small manifest references the ranges and the log. It is published last, so an interrupted job
    leaves the table unchanged. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    fan_in: int = DeltaLog.fan_in

    @classmethod
    def create(
        cls, cells: DataFrame, folder: str, range_bytes: int = RANGE_BYTES
    ) -> "CellTable":
        """Create a table from ``cells``, replacing any existing table in ``folder``.

        Each range holds about ``range_bytes`` of text and is split when it reaches twice that size.
        """
        table = cls(cells.sparkSession, folder)
        if any(
            filesystem.reads_from(cells, f"{folder}/{subdir}")
            for subdir in table._parts()
        ):
            raise ValueError(
                "a table cannot be rebuilt from itself; choose another folder"
            )
        entries = table._entries([]).unionByName(
            cells.select(*CELL_COLUMNS), allowMissingColumns=True
        )
        table._publish(table._store(entries, entries, [""], range_bytes), range_bytes)
        return table

    def merge(self, edits: DataFrame, compact_after: int | None = None) -> None:
        """Apply a batch of edits. Stale and duplicate edits have no effect, so retries are safe.

        The base is rewritten only when the pending batch count reaches ``compact_after``.
        """
        delta_log = self.pending()
        delta_log.append(latest_changes(explode_edits(edits)))
        if compact_after and delta_log.batches() >= compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge the pending batches into the affected ranges without changing query results.

        DataFrames from earlier reads may reference deleted files and must be recreated.
        """
        manifest = self._manifest()
        delta_log = self.pending()
        if not delta_log.batches():
            filesystem.remove_own(self.spark, *self.superseded())
            return
        ranges, start_keys = manifest["ranges"], list(manifest["ranges"])
        with ScratchSpace() as scratch:
            changes, (range_indices,) = scratch.store_measuring(
                delta_log.read(), collect_set(find_range_index("row_key", start_keys))
            )
            if affected_starts := [
                start_keys[index] for index in sorted(range_indices)
            ]:
                existing = self._entries(
                    ranges[start_key] for start_key in affected_starts
                )
                merged = merge_latest_changes(existing, changes)
                inputs = existing.unionByName(changes)
                ranges |= self._store(
                    merged, inputs, affected_starts, manifest["range_bytes"]
                )
        self._publish(ranges, manifest["range_bytes"])
        logger.info(
            "%d of %d ranges of %s compacted",
            len(affected_starts),
            len(start_keys),
            self.folder,
        )

    def read(self) -> DataFrame:
        """Return the current cells, with the ``edit_seq`` of the latest put (null if none)."""
        return _drop_tombstones(self.winners())

    def get(self, row_keys: DataFrame | Sequence[str]) -> DataFrame:
        """Like :meth:`read`, for a list or DataFrame of row keys. Scans only matching ranges."""
        start_keys, folders = zip(*self.ranges().items(), strict=True)
        if isinstance(row_keys, DataFrame):
            (range_indices,) = row_keys.agg(
                collect_set(find_range_index("row_key", start_keys))
            ).first()
        else:
            range_indices = {bisect_right(start_keys, key) - 1 for key in row_keys}
        base_and_changes = (
            self._entries(folders[index] for index in range_indices),
            self.pending().read(),
        )
        return _drop_tombstones(
            merge_latest_changes(
                *(cells_get(entries, row_keys) for entries in base_and_changes)
            )
        )

    def scan(self, start: str, stop: str) -> DataFrame:
        """Like :meth:`get`, for row keys from ``start`` (inclusive) to ``stop`` (exclusive)."""
        start_keys, folders = zip(*self.ranges().items(), strict=True)
        range_slice = slice(
            bisect_right(start_keys, start) - 1, bisect_left(start_keys, stop)
        )
        in_range = (col("row_key") >= start) & (col("row_key") < stop)
        base = self._entries(folders[range_slice])
        return _drop_tombstones(
            merge_latest_changes(
                base.where(in_range), self.pending().read().where(in_range)
            )
        )

    def winners(self) -> DataFrame:
        """Return the latest entry for every cell ever stored or edited, including tombstones."""
        return merge_latest_changes(self.base(), self.pending().read())

    def base(self) -> DataFrame:
        """Return the base entries, including tombstones."""
        return self._entries(self.ranges().values())

    def pending(self) -> DeltaLog:
        """Return the delta log of batches appended since the last compaction."""
        path = f"{self.folder}/{self._manifest()['log']}"
        return DeltaLog(self.spark, path, CHANGE_SCHEMA, latest_changes, self.fan_in)

    def ranges(self) -> Ranges:
        """Return the key ranges of the base. The first range starts at the empty key."""
        return self._manifest()["ranges"]

    def superseded(self) -> list[str]:
        """List the leftover directories of compacted batches and replaced ranges.

        A process deletes only the directories it wrote. Those from earlier runs need manual cleanup.
        """
        manifest = self._manifest()
        referenced_dirs = {manifest["log"], *filter(None, manifest["ranges"].values())}
        parent_dirs = set(map(posixpath.dirname, referenced_dirs))
        existing_dirs = []
        for subdir in self._parts():
            if subdir in parent_dirs:
                names = filesystem.list_child_names(
                    self.spark, f"{self.folder}/{subdir}"
                )
                existing_dirs += [f"{subdir}/{name}" for name in names if "=" in name]
            else:
                existing_dirs.append(subdir)
        return [
            f"{self.folder}/{subdir}"
            for subdir in existing_dirs
            if subdir not in referenced_dirs
        ]

    def _parts(self) -> list[str]:
        names = filesystem.list_child_names(self.spark, self.folder)
        return [
            name
            for name in names
            if re.fullmatch(r"(base|changes)\.[0-9a-f]{32}", name)
        ]

    def _entries(self, folders: Iterable[str | None]) -> DataFrame:
        paths = (f"{self.folder}/{folder}" for folder in folders if folder)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(
            *map(filesystem.without_glob, paths)
        )

    def _store(
        self,
        entries: DataFrame,
        inputs: DataFrame,
        start_keys: Sequence[str],
        range_bytes: int,
    ) -> Ranges:
        """Write entries to the given ranges, estimating sizes from ``inputs`` to avoid a join."""
        size = octet_length(concat_ws("", *CELL_COLUMNS))
        start_keys = split_oversized_ranges(
            inputs, CELL_KEY, size, start_keys, range_bytes
        )
        paths = write_ranges(entries, CELL_KEY, start_keys, f"{self.folder}/base")
        return {
            key: path and path.removeprefix(f"{self.folder}/")
            for key, path in paths.items()
        }

    def _publish(self, ranges: Ranges, range_bytes: int) -> None:
        log_dir = posixpath.basename(
            filesystem.allocate_unique_path(f"{self.folder}/changes")
        )
        manifest = {
            "log": log_dir,
            "range_bytes": range_bytes,
            "ranges": dict(sorted(ranges.items())),
        }
        content = json.dumps(manifest).encode()
        with self._manifests.publishing() as version:
            filesystem.write_bytes(self.spark, f"{version}/table.json", content)
        filesystem.remove_own(self.spark, *self.superseded())

    def _manifest(self) -> dict:
        path = f"{self._manifests.current()}/table.json"
        return json.loads(filesystem.read_bytes(self.spark, path))

    @property
    def _manifests(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.folder}/manifests")


def _drop_tombstones(entries: DataFrame) -> DataFrame:
    return entries.where(col("cell_value").isNotNull()).select(
        *CELL_COLUMNS, "edit_seq"
    )
