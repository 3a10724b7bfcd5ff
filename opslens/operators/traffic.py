"""Filters shared by the load-balancer and CDN analyses, and their combined traffic report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, lower, rtrim

from opslens.functions.basics import once, sum_where
from opslens.functions.times import utc_date
from opslens.functions.web import is_probe, short_agent


def drop_probe_traffic(logs: DataFrame, ok_only: bool = False) -> DataFrame:
    """Drop requests from monitors and known scanners.

    With ``ok_only`` (CDN logs only), also drop responses whose status is not 200.
    """
    if ok_only:
        logs = logs.where(col("status") == "200")
    return logs.where(~is_probe("user_agent"))


def filter_valid_timestamps(requests: DataFrame) -> DataFrame:
    """Return the parsed requests that have a valid timestamp."""
    with_timestamp = requests.withColumn("requested_at", once(col("requested_at")))
    return with_timestamp.where(col("requested_at").isNotNull())


def normalize_text_columns(logs: DataFrame) -> DataFrame:
    """Lowercase and right-trim string columns so grouping matches a case-insensitive database."""
    text_columns = [name for name, dtype in logs.dtypes if dtype == "string"]
    return logs.withColumns({name: lower(rtrim(name)) for name in text_columns})


def edge_daily_agent_traffic(
    lb_requests: DataFrame, cdn_requests: DataFrame
) -> DataFrame:
    """Aggregate each feed's non-probe requests and bytes by day and user-agent product."""

    def prepare_feed(requests: DataFrame, feed: str) -> DataFrame:
        return filter_valid_timestamps(drop_probe_traffic(requests)).select(
            utc_date("requested_at").alias("log_date"),
            short_agent("user_agent").alias("short_agent"),
            lit(feed).alias("feed"),
            "bytes_sent",
        )

    agg_exprs = []
    for feed in ("lb", "cdn"):
        in_feed = col("feed") == feed
        agg_exprs.append(count_if(in_feed).alias(f"{feed}_requests"))
        agg_exprs.append(sum_where(in_feed, "bytes_sent").alias(f"{feed}_bytes"))
    combined = prepare_feed(lb_requests, "lb").unionByName(
        prepare_feed(cdn_requests, "cdn")
    )
    return combined.groupBy("log_date", "short_agent").agg(*agg_exprs)
