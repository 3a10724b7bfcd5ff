"""Pivot the cells of a wide-column table into typed rows using a cell-to-column mapping.

Each cell is evaluated independently from its row key, family, qualifier and value. Rows are then
built with one aggregate per column, which allows partial aggregation before the shuffle. A row's
cells are never collected into a list, so very wide rows do not become hot keys.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    right,
    substring,
    try_make_timestamp,
    when,
)

from opslens.operators.cells import CELL_COLUMNS


@dataclass(frozen=True)
class CellColumn:
    """A column populated from one cell, if its value fully matches ``pattern`` and can be cast.

    The pattern is a Java regex. Without one, only Spark's cast applies, which trims whitespace.
    """

    name: str
    family: str
    qualifier: str
    data_type: str = "string"
    pattern: str | None = None

    def value(self) -> Column:
        """Return the cell's typed value, or null if it is invalid or not mapped to this column."""
        raw_value = col("cell_value")
        matches = (col("col_family") == self.family) & (
            col("qualifier") == self.qualifier
        )
        if self.pattern is not None:
            matches &= raw_value.rlike(rf"\A(?:{self.pattern})\z")
        return when(matches, raw_value.try_cast(self.data_type))


@dataclass(frozen=True)
class RowLayout:
    """The typed table's schema: ``key_columns`` derive from ``row_key``, ``columns`` from cells.

    Rows with a null key column are not exported.
    """

    columns: Sequence[CellColumn]
    key_columns: Mapping[str, Column] = field(default_factory=dict)

    def __post_init__(self) -> None:
        names = [
            "row_key",
            "overflow_cells",
            *self.key_columns,
            *(c.name for c in self.columns),
        ]
        source_columns = {(column.family, column.qualifier) for column in self.columns}
        if len(set(map(str.lower, names))) < len(names) or len(source_columns) < len(
            self.columns
        ):
            raise ValueError("every column needs a name and a cell of its own")

    def is_exported(self) -> Column:
        """Return whether a cell belongs to an exported row."""
        return reduce(
            operator.and_, map(isnotnull, self.key_columns.values()), lit(True)
        )

    def fills_column(self) -> Column:
        """Return whether a cell of an exported row populates any typed column."""
        not_null_checks = (column.value().isNotNull() for column in self.columns)
        return reduce(operator.or_, not_null_checks, lit(False))


def typed_rows(cells: DataFrame, layout: RowLayout) -> DataFrame:
    """Pivot to one row per exported key. ``overflow_cells`` counts unmapped or invalid cells."""
    pivot_exprs = (
        F.max(column.value()).alias(column.name) for column in layout.columns
    )
    overflow_count = count_if(~layout.fills_column()).alias("overflow_cells")
    pivoted = (
        cells.where(layout.is_exported())
        .groupBy("row_key")
        .agg(*pivot_exprs, overflow_count)
    )
    key_exprs = (expr.alias(name) for name, expr in layout.key_columns.items())
    return pivoted.select(
        "row_key", *key_exprs, *(f"`{name}`" for name in pivoted.columns[1:])
    )


def overflow_cells(cells: DataFrame, layout: RowLayout) -> DataFrame:
    """Return the unmapped or invalid cells of exported rows, unchanged."""
    return cells.where(layout.is_exported() & ~layout.fills_column()).select(
        *CELL_COLUMNS
    )


def quarantined_cells(cells: DataFrame, layout: RowLayout) -> DataFrame:
    """Return all cells of the rows that are not exported, unchanged."""
    return cells.where(~layout.is_exported()).select(*CELL_COLUMNS)


def unpivot_to_cells(rows: DataFrame, columns: Sequence[CellColumn]) -> DataFrame:
    """Unpivot typed rows into cells, recording each value's data type in ``stored_as``."""

    def build_cell(column: CellColumn) -> Column:
        text = col(f"`{column.name}`").cast("string")
        return array(
            lit(column.family), lit(column.qualifier), text, lit(column.data_type)
        )

    cells = array(*map(build_cell, columns)).cast("array<array<string>>")
    names = "col_family", "qualifier", "cell_value", "stored_as"
    return (
        rows.select("row_key", explode(cells).alias("cell"))
        .select(
            "row_key",
            *(col("cell")[index].alias(name) for index, name in enumerate(names)),
        )
        .dropna(subset="cell_value")
    )


def parse_row_key_hour(label: str = "yyyymmddhh=") -> Column:
    """Parse the UTC hour after ``label`` at the end of ``row_key``; null if invalid or pre-1970."""
    digits = right("row_key", lit(10))
    has_hour_suffix = col("row_key").rlike(rf"\Q{label}\E[0-9]{{10}}\z") & (
        digits >= "1970"
    )
    spans = (1, 4), (5, 2), (7, 2), (9, 2)
    parts = (substring(digits, *span).try_cast("int") for span in spans)
    return when(has_hour_suffix, try_make_timestamp(*parts, lit(0), lit(0), lit("UTC")))
