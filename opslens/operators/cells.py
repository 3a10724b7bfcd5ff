"""Wide-column tables in long format: one row per cell, so no wide row is stored as one value."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from opslens.functions.basics import floor_div, fill_null
from opslens.operators.joins import lookup_join
from opslens.operators.ordering import number_rows, running_total, sort_into_partitions

CELL_KEY = ["row_key", "col_family", "qualifier"]
CELL_COLUMNS = [*CELL_KEY, "cell_value"]

# A change to a single cell. A null value is a tombstone, kept so older puts cannot undo the delete.
CHANGE_SCHEMA = """
    row_key string, col_family string, qualifier string, edit_seq bigint, entry_no int,
    cell_value string
"""


@dataclass(frozen=True)
class PurgeRule:
    """A rule selecting rows to purge by key. The patterns are unanchored Java regexes.

    Keys matching ``delete_pattern`` are deleted. Other keys that do not match ``expected_pattern``
    are suspect; an empty pattern disables that check. ``\\z`` matches only at the end of a key,
    while ``$`` also matches before a trailing line break.
    """

    delete_pattern: str
    expected_pattern: str = ""
    delete_suspects: bool = False

    def __post_init__(self) -> None:
        if not self.delete_pattern:
            raise ValueError("an empty delete pattern would remove every row")

    def key_class(self) -> Column:
        """Classify ``row_key`` as ``delete``, ``suspect`` or ``keep``."""
        key = col("row_key")
        classification = when(key.rlike(self.delete_pattern), "delete")
        if self.expected_pattern:
            classification = classification.when(
                ~key.rlike(self.expected_pattern), "suspect"
            )
        return classification.otherwise("keep")

    def deletes(self, key_class: Column) -> Column:
        """Return whether rows of the given class are deleted."""
        return key_class != "keep" if self.delete_suspects else key_class == "delete"


def cells_scan(cells: DataFrame) -> DataFrame:
    """Return rows in key order, each with a sorted array of its cells.

    Each array must fit in memory; :func:`cells_scan_pages` has no such limit on row width.
    """
    return _collect_cells(cells, ["row_key"])


def cells_scan_pages(cells: DataFrame, cells_per_page: int = 5_000) -> DataFrame:
    """Scan like :func:`cells_scan`, but paginate each row by ``page_no`` to support any width."""
    numbered = number_rows(sort_into_partitions(cells, *CELL_KEY), ["row_key"])
    paged = numbered.withColumn(
        "page_no", floor_div(col("row_no") - 1, cells_per_page) + 1
    )
    return _collect_cells(paged, ["row_key", "page_no"])


def cells_get(cells: DataFrame, row_keys: DataFrame | Sequence[str]) -> DataFrame:
    """Return all cells for ``row_keys``: a short list or a DataFrame with a ``row_key`` column."""
    if isinstance(row_keys, DataFrame):
        return lookup_join(
            cells, row_keys.select("row_key").distinct(), "row_key", "left_semi"
        )
    return cells.where(col("row_key").isin(list(row_keys)))


def cells_put(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert ``edit_seq, row_key, col_family, attrs`` rows, preserving each row's other cells."""
    changes = latest_changes(explode_edits(puts.withColumn("edit_kind", lit("put"))))
    return apply_changes(cells, changes).select(*CELL_COLUMNS)


def cells_delete(cells: DataFrame, delete_keys: DataFrame) -> DataFrame:
    """Remove the cells that match ``delete_keys`` on row key, family and qualifier."""
    return cells.join(delete_keys.select(*CELL_KEY).distinct(), CELL_KEY, "left_anti")


def explode_edits(edits: DataFrame) -> DataFrame:
    """Explode puts and deletes into one change per entry.

    Put values are cast to strings, and nulls become empty strings.
    """
    supported_edits = edits.where(col("edit_kind").isin("put", "delete"))
    entries = supported_edits.select(
        "*", posexplode("attrs").alias("entry_no", "entry")
    )
    value = when(
        col("edit_kind") == "put", fill_null(col("entry.cell_value").cast("string"), "")
    )
    return entries.where(col("entry.qualifier").isNotNull()).select(
        "row_key",
        "col_family",
        "entry.qualifier",
        "edit_seq",
        "entry_no",
        value.alias("cell_value"),
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each cell, regardless of arrival order or duplicates."""
    latest = F.max(struct("edit_seq", "entry_no", "cell_value")).alias("winner")
    return changes.groupBy(*CELL_KEY).agg(latest).select(*CELL_KEY, "winner.*")


def apply_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes already deduplicated per cell. Upserted cells include their ``edit_seq``."""
    unchanged = cells.join(changes, CELL_KEY, "left_anti")
    upserts = changes.where(col("cell_value").isNotNull()).select(
        *CELL_COLUMNS, "edit_seq"
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def merge_latest_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge deduplicated incoming changes into stored entries, keeping the latest per cell.

    Both joins use ``incoming`` as the lookup side, so when it is small, ``stored`` is not shuffled.
    """
    edited = stored.where(col("edit_seq").isNotNull())
    candidates = edited.join(incoming, CELL_KEY, "left_semi").unionByName(incoming)
    return stored.join(incoming, CELL_KEY, "left_anti").unionByName(
        latest_changes(candidates)
    )


def classify_row_keys(cells: DataFrame, rule: PurgeRule) -> DataFrame:
    """Return each distinct row key with its ``key_class`` and ``deleted`` flag under the rule."""
    classified = (
        cells.select("row_key").distinct().withColumn("key_class", rule.key_class())
    )
    return classified.withColumn("deleted", rule.deletes(col("key_class")))


def count_rows_by_purge_class(classified: DataFrame) -> DataFrame:
    """Count rows (not cells) per purge class."""
    return classified.groupBy("key_class", "deleted").agg(count("*").alias("row_count"))


def purge_rows(cells: DataFrame, rule: PurgeRule) -> DataFrame:
    """Remove the rows that the rule deletes, filtering each cell without a shuffle."""
    return cells.where(~rule.deletes(rule.key_class()))


def compute_region_splits(cells: DataFrame, num_regions: int) -> DataFrame:
    """Split the key space into ranges of similar byte size, to pre-split a table before a load.

    A row is never split. It is assigned to the region containing its first byte, so a very wide row
    can leave gaps in the region numbers.
    """
    cell_size = octet_length(concat(*CELL_COLUMNS))
    row_sizes = cells.groupBy("row_key").agg(F.sum(cell_size).alias("bytes"))
    region_no = expr(
        f"cast(earlier AS decimal(19)) * {num_regions:d} div greatest(overall, 1) + 1"
    )
    return (
        running_total(sort_into_partitions(row_sizes, "row_key"), "bytes")
        .groupBy(region_no.alias("region_no"))
        .agg(
            F.min("row_key").alias("first_key"),
            F.max("row_key").alias("last_key"),
            count("*").alias("row_count"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def _collect_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Range partitioning satisfies both the grouping and the final sort with a single shuffle.
    sorted_cells = sort_array(
        collect_list(struct("col_family", "qualifier", "cell_value"))
    )
    return (
        cells.repartitionByRange(*keys)
        .groupBy(*keys)
        .agg(count("*").alias("cell_count"), sorted_cells.alias("cells"))
        .sortWithinPartitions(*keys)
    )
