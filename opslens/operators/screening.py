"""Rejected-record handling shared by the three line parsers.

Each parser keeps every input row and adds the parsed fields, a rejection ``reason`` and the raw
text as ``rejected_line``. The last two are null for accepted lines.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

REJECTED_SCHEMA = "source_file string, line string, reason string"


def with_rejection_reason(
    lines: DataFrame, is_accepted: Column, error_reason: Column
) -> DataFrame:
    """Add ``reason`` and ``rejected_line``. ``error_reason`` applies to non-blank lines."""
    line = col("line")
    reason = when(line == "", "blank").otherwise(error_reason)
    return lines.withColumns(
        {
            "reason": when(~is_accepted, reason),
            "rejected_line": when(~is_accepted, line),
        }
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines with their parsed fields."""
    return parsed.where(col("reason").isNull()).drop("reason", "rejected_line")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return ``source_file, line, reason`` for the rejected lines."""
    rejected_df = parsed.where(col("reason").isNotNull())
    return rejected_df.select(
        "source_file", col("rejected_line").alias("line"), "reason"
    )


def union_rejected_lines(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rejected lines of several parsed feeds, tagged with the feed name in ``feed``."""
    rejected_dfs = (
        rejected(lines).select(lit(feed).alias("feed"), "*")
        for feed, lines in feeds.items()
    )
    return reduce(DataFrame.unionByName, rejected_dfs)
