"""Atomic replacement of multiple outputs, so readers never see missing data or mixed versions."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from opslens.sources.filesystem import (
    list_child_names,
    exists,
    allocate_unique_path,
    remove_own,
    write_bytes,
)


@dataclass(frozen=True)
class VersionedDirectory:
    """A directory of numbered versions, where readers use the latest published version.

    Each version is written alongside the others and published with a single marker file, so an
    interrupted run has no effect. The latest ``keep`` versions are retained for active readers. A
    process deletes older versions only if it wrote them. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    keep: int = 2

    def latest(self) -> str | None:
        """Return the path of the current version, or None if none has been published."""
        return next(self._published(), None)

    def current(self) -> str:
        """Return the path of the current version, raising if none has been published."""
        if (latest := self.latest()) is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return latest

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a Parquet table from the current version; empty if none has been published."""
        paths = (f"{version}/{table}" for version in islice(self._published(), 1))
        return self.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield the path of the next version and publish it if the ``with`` block succeeds."""
        version = (
            max((int(name.partition(".")[0]) for name in self._names()), default=0) + 1
        )
        path = allocate_unique_path(f"{self.folder}/{version:010}")
        yield path
        write_bytes(self.spark, f"{path}/_PUBLISHED", b"")
        remove_own(self.spark, *self.superseded())

    def superseded(self) -> list[str]:
        """Return the paths of versions that are past retention or were never published."""
        retained = set(islice(self._published(), self.keep))
        return [path for path in self._paths() if path not in retained]

    def _published(self) -> Iterator[str]:
        return (
            path for path in self._paths() if exists(self.spark, f"{path}/_PUBLISHED")
        )

    def _paths(self) -> list[str]:
        return [f"{self.folder}/{name}" for name in reversed(self._names())]

    def _names(self) -> list[str]:
        names = list_child_names(self.spark, self.folder)
        return [name for name in names if re.fullmatch(r"\d{10}\.[0-9a-f]{32}", name)]
