"""Byte and request totals from the CDN usage table, for non-probe requests with status 200."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, nvl2, when

from opslens.functions.basics import ColumnOrName
from opslens.functions.times import log_date_label
from opslens.operators.traffic import drop_probe_traffic
from opslens.schemas import LOG_DATE_COLUMNS

MEASURES = ("total_bytes", "requests")


@dataclass(frozen=True)
class ReportSection:
    """A section of the usage report and its grouping keys."""

    title: str
    keys: tuple[str, ...]


# Usage report sections and their titles, in display order.
SECTIONS = (
    ReportSection("Requests per day", ("log_date",)),
    ReportSection("Requests per day per user agent", ("log_date", "user_agent")),
    ReportSection("Bytes by bitrate", ("bitrate",)),
    ReportSection("Bytes by user agent", ("user_agent",)),
)


def aggregate_usage(log: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_bytes`` and ``requests`` per group."""
    served = drop_probe_traffic(log, ok_only=True)
    return served.groupBy(*keys).agg(
        F.sum("bytes_sent").alias("total_bytes"), count("*").alias("requests")
    )


def cdn_per_day(log: DataFrame) -> DataFrame:
    """Return usage per day, sorted by date."""
    daily = aggregate_usage(log, *LOG_DATE_COLUMNS).orderBy(*LOG_DATE_COLUMNS)
    return daily.select(log_date_label().alias("log_date"), *MEASURES)


def cdn_per_day_agent(log: DataFrame) -> DataFrame:
    """Return usage per day and user agent, sorted by date and then by bytes ascending."""
    daily = aggregate_usage(log, *LOG_DATE_COLUMNS, "user_agent").orderBy(
        *LOG_DATE_COLUMNS, "total_bytes", "user_agent"
    )
    return daily.select(log_date_label().alias("log_date"), "user_agent", *MEASURES)


def cdn_by_bitrate(log: DataFrame) -> DataFrame:
    """Return usage per bitrate, sorted by bytes descending."""
    return aggregate_usage(log, "bitrate").orderBy(desc("total_bytes"), "bitrate")


def cdn_by_agent(log: DataFrame) -> DataFrame:
    """Return usage per user agent, sorted by bytes descending."""
    return aggregate_usage(log, "user_agent").orderBy(desc("total_bytes"), "user_agent")


def aggregate_report_sections(log: DataFrame) -> DataFrame:
    """Compute all four usage report sections in a single scan of the log.

    Columns that a section does not group by are null.
    """
    keys = (*LOG_DATE_COLUMNS, "user_agent", "bitrate")
    by_day = grouping("log_year") == 0
    by_agent = grouping("user_agent") == 0
    section_no = (
        when(by_day & ~by_agent, 1).when(by_day, 2).when(~by_agent, 3).otherwise(4)
    )
    date_label = when(col("log_year").isNotNull(), log_date_label())
    return (
        aggregate_usage(log, *keys)
        .groupingSets(
            [
                LOG_DATE_COLUMNS,
                (*LOG_DATE_COLUMNS, "user_agent"),
                ("bitrate",),
                ("user_agent",),
            ],
            *keys
        )
        .agg(
            section_no.alias("section_no"),
            *(F.sum(name).alias(name) for name in MEASURES)
        )
        .select("section_no", date_label.alias("log_date"), *keys, *MEASURES)
    )


def report_sort_order() -> list[ColumnOrName]:
    """Return the sort keys for rows within a report section.

    Daily sections sort by date and then by bytes ascending; the others sort by bytes descending.
    """
    total_bytes = col("total_bytes")
    return [
        *LOG_DATE_COLUMNS,
        nvl2("log_year", total_bytes, -total_bytes),
        "user_agent",
        "bitrate",
    ]
