"""Multiset operations for tables without a primary key, where duplicates are tracked by count.

Rows are counted map-side before the shuffle, so even a row that makes up a third of a table does
not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

# Maximum size of the array that is exploded to replicate a row.
COPIES_PER_STEP = 2**16


def compare_row_counts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Count each distinct ``row``, a struct of the expected columns, in both DataFrames."""
    row = struct(*expected.columns).alias("row")
    combined = stored.select(row, lit(True).alias("is_stored")).union(
        expected.select(row, lit(False))
    )
    return combined.groupBy("row").agg(
        count_if("is_stored").alias("stored"),
        count_if(~col("is_stored")).alias("expected"),
    )


def allocate_in_order(
    supply_col: str,
    demand_col: str,
    group_by: Sequence[str],
    order_by: Sequence[Column],
) -> Column:
    """Return the amount taken from each row when its group's demand is filled in sort order."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_supply = F.sum(supply_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return least(
        col(supply_col),
        greatest(col(demand_col) - running_supply + col(supply_col), lit(0)),
    )


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row the number of times given by the ``count`` column, then drop that column."""
    steps = sequence(col(count), lit(1), lit(-COPIES_PER_STEP))
    copies = sequence(lit(1), least(col(count), lit(COPIES_PER_STEP)))
    return (
        df.where(col(count) > 0)
        .withColumn(count, explode(steps))
        .withColumn(count, explode(copies))
        .drop(count)
    )
