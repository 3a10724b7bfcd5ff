"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(value) if isinstance(value, str) else value


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with a literal default."""
    return coalesce(value, lit(default))


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, as_column(amount)).otherwise(0))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)


def scaled_ratio(count: Column, total: Column, scale: int) -> Column:
    """Compute ``floor(scale * count / total)`` exactly, even if the product exceeds 64 bits."""
    bigint_ratio = call_function("div", count.cast("bigint") * scale, total)
    decimal_ratio = call_function("div", count.cast("decimal(19)") * scale, total)
    return when(count < 2**63 // scale, bigint_ratio).otherwise(decimal_ratio)


def once(value: Column) -> Column:
    """Evaluate an expensive expression once per row, however often it is referenced downstream.

    Predicate pushdown through a projection inlines the projected expression into the filter. A
    generator blocks that pushdown, and exploding a one-element array leaves the rows unchanged.
    """
    return explode(array(value))
