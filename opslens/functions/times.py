"""UTC calendar arithmetic. Results do not depend on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    date_from_unix_date,
    day,
    lit,
    pmod,
    timestamp_seconds,
    try_make_timestamp_ntz,
    unix_micros,
    unix_seconds,
    when,
)

from opslens.functions.basics import ColumnOrName, as_column, floor_div, fill_null
from opslens.schemas import LOG_DATE_COLUMNS

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Log rows without a valid timestamp get the sentinel values year 1, month 1, day 1, hour 0.
UNDATED_YEAR = 1


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a UTC timestamp literal."""
    return lit(as_utc(dt))


def subtract_months(dt: datetime, months: int) -> datetime:
    """Subtract calendar months. Days past the end of the target month roll over to the next."""
    year, month = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    return dt.replace(year=year, month=month + 1, day=1) + timedelta(days=dt.day - 1)


def parse_utc_timestamp(text: ColumnOrName, fraction_pattern: str) -> Column:
    """Parse ``2024-03-24T07:08:09<fraction>Z``; return null for other formats or invalid dates.

    ``fraction_pattern`` is the regular expression that the fractional seconds must match.
    """
    text = as_column(text)
    pattern = rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d{fraction_pattern}Z\z"
    return when(text.rlike(pattern), text.try_cast("timestamp"))


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return floor_div(unix_seconds(timestamp), bucket_seconds)


def time_bucket_start(bucket_index: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket indexed by :func:`time_bucket_index`."""
    return timestamp_seconds(as_column(bucket_index) * bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole milliseconds, truncated toward zero."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1000))


def log_time_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Derive the four time columns of a log table, using sentinel values for null timestamps."""
    date = utc_date(timestamp)
    return {
        "log_year": fill_null(F.year(date), UNDATED_YEAR),
        "log_month": fill_null(F.month(date), 1),
        "log_day": fill_null(day(date), 1),
        "log_hour": fill_null(
            pmod(time_bucket_index(timestamp, HOUR), 24).cast("int"), 0
        ),
    }


def has_valid_log_time() -> Column:
    """True for log rows that have a valid timestamp."""
    return col("log_year") != UNDATED_YEAR


def log_date() -> Column:
    """Return a log row's date, or null if its date columns do not form a valid date."""
    zero = lit(0)
    return try_make_timestamp_ntz(*LOG_DATE_COLUMNS, zero, zero, zero).cast("date")


def log_date_label() -> Column:
    """Format a log row's date for reports, without zero padding: ``2024-3-5``."""
    return concat_ws("-", *LOG_DATE_COLUMNS)
