"""Sessionization and detection of consecutive time buckets (gaps and islands).

Raw events are never sorted per key, as keys may be heavily skewed. They are pre-aggregated into
*spans*, one per key and time bucket. A bucket no longer than the session gap cannot contain two
sessions, so only the spans need sorting, and each key has at most one per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from opslens.functions.times import MICROS_PER_SECOND, MINUTE

SESSION_GAP_S = 30 * MINUTE


def span_bounds(timestamp_col: str) -> list[Column]:
    """Return the ``first_at`` and ``last_at`` aggregates that reduce grouped events to a span."""
    return [
        F.min(timestamp_col).alias("first_at"),
        F.max(timestamp_col).alias("last_at"),
    ]


def with_session_start(spans: DataFrame, keys: Sequence[str], gap_s: int) -> DataFrame:
    """Add the ``session_start`` of each span. Spans may overlap.

    A span starts a new session if it begins more than ``gap_s`` after all earlier spans have ended.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("first_at") - unix_micros(previous_end)
    new_start = when(idle_micros <= gap_s * MICROS_PER_SECOND, None).otherwise(
        col("first_at")
    )
    with_starts = spans.withColumn("session_start", new_start)
    return with_starts.withColumn("session_start", F.max("session_start").over(window))


def with_run_id(df: DataFrame, keys: Sequence[str], index_col: str) -> DataFrame:
    """Add a ``run_id`` shared by consecutive ``index_col`` values, which must be unique per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(index_col))
    return df.withColumn("run_id", col(index_col) - row_number)
