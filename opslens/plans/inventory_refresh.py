"""Refresh a stored bucket inventory and detect changes between listings."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from opslens.sinks.tables import write_tables
from opslens.sinks.versions import VersionedDirectory
from opslens.sources.listing import bucket_names, list_objects
from opslens.sources.walks import Paging
from opslens.workspace import ScratchSpace, materialize_measuring

logger = logging.getLogger(__name__)

OBJECT_KEY_COLUMNS = ["bucket_name", "object_key"]

_INVENTORY_SCHEMA = """
    bucket_name string, object_key string, size_bytes bigint, storage_class string,
    last_modified timestamp
"""


@dataclass(frozen=True)
class StoredInventory:
    """The latest object listing for a set of buckets, and the changes from the last refresh."""

    spark: SparkSession
    folder: str

    def refresh(self, roots: Sequence[str], paging: Paging | None = None) -> DataFrame:
        """Refresh one bucket per root and return the diff from :func:`compare_listings`.

        Other buckets in the inventory are unchanged. Nothing is published until every page has
        been listed, so a failed listing removes no objects and a retry starts from the same
        state.
        """
        paging = paging or Paging()
        buckets = bucket_names(self.spark, roots, paging)
        if len(set(buckets)) < len(buckets):
            raise ValueError(
                "two roots have one name, so their objects could not be told apart"
            )
        existing = self.objects()
        is_refreshed = col("bucket_name").isin(buckets)
        is_changed = col("change_kind") != "none"
        with ScratchSpace() as scratch, self._versions.publishing() as version:
            listing = list_objects(self.spark, roots, paging, scratch)
            diff, (change_count,) = materialize_measuring(
                compare_listings(existing.where(is_refreshed), listing),
                count_if(is_changed),
            )
            write_tables(
                {
                    f"{version}/objects": listing.unionByName(
                        existing.where(~is_refreshed)
                    ),
                    f"{version}/changes": diff.where(is_changed),
                }
            )
        logger.info("%d objects have changed in %s", change_count, ", ".join(buckets))
        return diff

    def objects(self) -> DataFrame:
        """Return the inventory in the reports' input schema; empty before the first refresh."""
        return self._versions.read("objects", _INVENTORY_SCHEMA)

    def changes(self) -> DataFrame:
        """Return the objects that the last refresh detected as added, removed or changed."""
        return self.spark.read.parquet(f"{self._versions.current()}/changes")

    @property
    def _versions(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.folder)


def compare_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two listings, returning each object's old and new size and modification time.

    ``change_kind`` is ``added``, ``removed``, ``changed`` (size or time differs) or ``none``.
    """

    def prefix_columns(listing: DataFrame, prefix: str) -> DataFrame:
        metadata = listing.select(*OBJECT_KEY_COLUMNS, "size_bytes", "last_modified")
        return metadata.toDF(
            *OBJECT_KEY_COLUMNS, f"{prefix}_bytes", f"{prefix}_modified"
        )

    change_kind = (
        when(col("old_bytes").isNull(), "added")
        .when(col("new_bytes").isNull(), "removed")
        .when(col("old_bytes") != col("new_bytes"), "changed")
        .when(col("old_modified") != col("new_modified"), "changed")
        .otherwise("none")
    )
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), OBJECT_KEY_COLUMNS, "full")
        .withColumn("change_kind", change_kind)
    )
