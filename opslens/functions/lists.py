"""Expressions on array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    create_map,
    get,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from opslens.functions.basics import ColumnOrName, fill_null


def holds(array_col: ColumnOrName, value: object) -> Column:
    """Check if the array contains the value. Null arrays and elements yield false, never null."""
    return fill_null(array_contains(array_col, value), False)


def last_value_per_key(entries: ColumnOrName) -> Column:
    """Convert an array of ``(key, value)`` string entries to a map with keys in ascending order.

    Entries with a null key or value are skipped, duplicate keys keep the last value, and a null
    array yields an empty map. Sorting makes duplicate keys adjacent, so large arrays stay cheap.
    """
    indexed = transform(
        entries,
        lambda entry, index: struct(
            entry["key"].alias("key"),
            index.alias("place"),
            entry["value"].alias("value"),
        ),
    )
    non_null = F.filter(
        indexed, lambda entry: entry["key"].isNotNull() & entry["value"].isNotNull()
    )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                get(sorted_entries, index + 1)["key"]
            ),
        )

    pairs = transform(
        bind_once(sort_array(non_null), keep_last_per_key),
        lambda entry: struct(entry["key"], entry["value"]),
    )
    return coalesce(map_from_entries(pairs), create_map().cast("map<string, string>"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), func)[0]
