"""Retention holds, which keep date ranges in a live log table past the retention period."""

import json
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, array_max, when

from opslens.functions.times import has_valid_log_time, log_date
from opslens.sinks.versions import VersionedDirectory
from opslens.sources.filesystem import read_bytes, write_bytes


@dataclass(frozen=True, order=True)
class RetentionHold:
    """Keeps the dates from ``start`` to ``end`` in the live table. Expires after ``until``."""

    name: str
    start: date
    end: date
    until: date

    def __post_init__(self) -> None:
        if not self.name or self.end < self.start:
            raise ValueError(
                "a hold needs a name, and a last day that is not before its first"
            )


@dataclass(frozen=True)
class RetentionHoldStore:
    """Stores a table's holds. Holds may overlap; a date stays live while any of them is active."""

    spark: SparkSession
    folder: str

    def all(self) -> list[RetentionHold]:
        """Return all unreleased holds, including expired ones, sorted by name."""
        latest = self._versions.latest()
        records = (
            json.loads(read_bytes(self.spark, f"{latest}/holds.json")) if latest else []
        )
        return [
            RetentionHold(name, *map(date.fromisoformat, dates))
            for name, *dates in records
        ]

    def place(self, hold: RetentionHold) -> None:
        """Upsert a hold by name."""
        if hold not in (holds := self.all()):
            self._publish(
                [hold, *(other for other in holds if other.name != hold.name)]
            )

    def lift(self, name: str) -> None:
        """Release a hold early, so that the next maintenance run can archive its partitions."""
        holds = self.all()
        if name not in {hold.name for hold in holds}:
            raise LookupError(f"there is no hold named {name!r}")
        self._publish(hold for hold in holds if hold.name != name)

    def held_until(self, today: date) -> Column:
        """Return the latest expiry of the active holds covering a row's date, or null if none."""
        active_holds = (hold for hold in self.all() if hold.until >= today)
        expiries = (
            when(in_date_range(hold.start, hold.end), hold.until)
            for hold in active_holds
        )
        return array_max(array(*expiries).cast("array<date>"))

    def _publish(self, holds: Iterable[RetentionHold]) -> None:
        content = json.dumps(
            [astuple(hold) for hold in sorted(holds)], default=date.isoformat
        )
        with self._versions.publishing() as version_dir:
            write_bytes(self.spark, f"{version_dir}/holds.json", content.encode())

    @property
    def _versions(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.folder)


def in_date_range(start: date, end: date) -> Column:
    """Return whether a log row's date falls within an inclusive range."""
    return has_valid_log_time() & log_date().between(start, end)
