"""Size and age bands for the storage inventory."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import bround, when

from opslens.functions.basics import ColumnOrName, as_column, floor_div
from opslens.functions.times import as_utc, timestamp_literal, subtract_months

KB, MB, GB = 2**10, 2**20, 2**30

# Maps each size band label to its inclusive lower bound in bytes.
SIZE_BANDS = {
    "<1KB": 0,
    "1KB-10KB": KB,
    "10KB-100KB": 10 * KB,
    "100KB-1MB": 100 * KB,
    "1MB-10MB": MB,
    "10MB-100MB": 10 * MB,
    "100MB-1GB": 100 * MB,
    "1GB-10GB": GB,
    "10GB-100GB": 10 * GB,
    "100GB+": 100 * GB,
}

# Maps each age band label to its exclusive lower bound in calendar months.
AGE_BANDS = {
    "<1 month": 0,
    "1-2 month": 1,
    "2-3 month": 2,
    "3-6 month": 3,
    "6-9 month": 6,
    "9-12 month": 9,
    "1-2 year": 12,
    "2-3 year": 24,
    "3-4 year": 36,
    "4-5 year": 48,
    ">5 year": 60,
}


def size_band(size: ColumnOrName) -> Column:
    """Return the band label for a size in bytes."""
    size = as_column(size)
    return _last_matching_band(
        {label: size >= min_size for label, min_size in SIZE_BANDS.items()}
    )


def age_band(modified: ColumnOrName, as_of: datetime) -> Column:
    """Return the age band label. Boundary times get the younger band, future times the first."""
    modified, now = as_column(modified), as_utc(as_of)
    return _last_matching_band(
        {
            label: modified < timestamp_literal(subtract_months(now, months))
            for label, months in AGE_BANDS.items()
        }
    )


def bytes_to_gigabytes(size: ColumnOrName) -> Column:
    """Convert bytes to GiB as a decimal with four places, using half-even rounding.

    Only the fractional part is computed as a double, so totals of any size are rounded exactly.
    """
    size = as_column(size)
    fraction = bround(size % GB / GB, 4).cast("decimal(5, 4)")
    return floor_div(size, GB).cast("decimal(11, 0)") + fraction


def _last_matching_band(conditions: dict[str, Column]) -> Column:
    first, *middle, last = conditions
    band = when(conditions[last], last)
    for label in reversed(middle):
        band = band.when(conditions[label], label)
    return band.otherwise(first)
