"""Playback sessions, billing bandwidth, cache efficiency and origin usage from parsed CDN logs."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    lag,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from opslens.functions.basics import fill_null, sum_where
from opslens.functions.text import before
from opslens.functions.times import (
    DAY,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from opslens.operators.cdn_reports import aggregate_usage
from opslens.operators.inventory import drop_folder_markers
from opslens.operators.sessions import SESSION_GAP_S, span_bounds, with_session_start
from opslens.operators.traffic import drop_probe_traffic, filter_valid_timestamps

BILLING_INTERVAL_S = 5 * MINUTE

# Requests with these bitrate tokens fetch playlists and subtitles, not video.
NON_VIDEO_RENDITIONS = ("index", "subtitles")

_PLAYBACK_KEY = ("client_ip", "user_agent", "title")


def cdn_playback_sessions(requests: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessionize served video segments and count the bitrate switches in each session.

    Segments are ordered by time and then by bitrate. Switches are counted within each time bucket
    first and then between adjacent buckets, to avoid skew from high-volume viewers.
    """
    served = filter_valid_timestamps(drop_probe_traffic(requests, ok_only=True))
    video_requests = served.where(~col("bitrate").isin(*NON_VIDEO_RENDITIONS))
    segment_totals = (
        video_requests.groupBy(*_PLAYBACK_KEY, "requested_at", "bitrate")
        .agg(count("*").alias("segments"), F.sum("bytes_sent").alias("total_bytes"))
        .withColumn("slot", time_bucket_index("requested_at", gap_s))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("segments", "total_bytes")]

    bucket_window = Window.partitionBy(*_PLAYBACK_KEY, "slot").orderBy(
        "requested_at", "bitrate"
    )
    sort_key = struct("requested_at", "bitrate")
    spans = (
        segment_totals.withColumn(
            "switched", lag("bitrate").over(bucket_window) != col("bitrate")
        )
        .groupBy(*_PLAYBACK_KEY, "slot")
        .agg(
            *span_bounds("requested_at"),
            *sum_exprs,
            count_if("switched").alias("switches"),
            F.min(sort_key)["bitrate"].alias("first_bitrate"),
            F.max(sort_key)["bitrate"].alias("last_bitrate"),
        )
    )

    span_window = Window.partitionBy(*_PLAYBACK_KEY).orderBy("first_at", "last_at")
    continues_session = col("session_start") < col("first_at")
    bitrate_changed = lag("last_bitrate").over(span_window) != col("first_bitrate")
    return (
        with_session_start(spans, _PLAYBACK_KEY, gap_s)
        .withColumn("switched", continues_session & bitrate_changed)
        .groupBy(*_PLAYBACK_KEY, "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            *sum_exprs,
            (F.sum("switches") + count_if("switched")).alias("switches"),
            max_by("last_bitrate", "last_at").alias("last_bitrate"),
        )
    )


def cdn_bandwidth_p95(requests: DataFrame) -> DataFrame:
    """Compute daily total bytes, plus peak and p95 bandwidth over five-minute buckets.

    Buckets without traffic count as rate 0, and the percentile is not interpolated.
    """
    buckets_per_day = DAY // BILLING_INTERVAL_S
    buckets_above_p95 = buckets_per_day - math.ceil(0.95 * buckets_per_day)
    buckets = (
        filter_valid_timestamps(requests)
        .groupBy(time_bucket_index("requested_at", BILLING_INTERVAL_S).alias("slot"))
        .agg(F.sum("bytes_sent").alias("bytes"))
    )
    rates = sort_array(collect_list(col("bytes") * 8.0 / BILLING_INTERVAL_S), asc=False)
    return buckets.groupBy(
        utc_date(time_bucket_start("slot", BILLING_INTERVAL_S)).alias("log_date")
    ).agg(
        F.sum("bytes").alias("total_bytes"),
        rates[0].alias("peak_bps"),
        fill_null(get(rates, buckets_above_p95), 0.0).alias("p95_bps"),
    )


def cdn_origin_usage(
    requests: DataFrame, objects: DataFrame, origin_bucket: str
) -> DataFrame:
    """Reconcile titles stored in the origin bucket with titles served by the CDN.

    A title is ``cold`` if it has no served requests, ``no_origin`` if it was served but is missing
    from the bucket, and ``active`` otherwise.
    """
    stored = (
        drop_folder_markers(objects.where(col("bucket_name") == origin_bucket))
        .groupBy(before("object_key", "/", 2).alias("title"))
        .agg(count("*").alias("file_count"), F.sum("size_bytes").alias("stored_bytes"))
    )
    served = aggregate_usage(requests, "title").withColumnRenamed(
        "total_bytes", "served_bytes"
    )
    usage_status = (
        when(col("requests") == 0, "cold")
        .when(col("file_count") == 0, "no_origin")
        .otherwise("active")
    )
    titles = stored.join(served, "title", "full").fillna(0)
    return titles.select(
        *stored.columns, "requests", "served_bytes", usage_status.alias("verdict")
    )


def cache_efficiency(requests: DataFrame) -> DataFrame:
    """Aggregate cache hits, misses and their bytes by day and title for served non-probe requests.

    Cache results other than ``HIT`` or ``MISS`` are counted as ``unmarked`` and excluded from
    ``hit_ratio``. The ratio is null for groups with no hits or misses.
    """
    is_hit, is_miss = (col("cache_result") == result for result in ("HIT", "MISS"))
    return (
        filter_valid_timestamps(drop_probe_traffic(requests, ok_only=True))
        .groupBy(utc_date("requested_at").alias("log_date"), "title")
        .agg(
            count_if(is_hit).alias("hits"),
            count_if(is_miss).alias("misses"),
            count_if(~is_hit & ~is_miss).alias("unmarked"),
            sum_where(is_hit, "bytes_sent").alias("hit_bytes"),
            sum_where(is_miss, "bytes_sent").alias("miss_bytes"),
        )
        .withColumn("hit_ratio", try_divide("hits", col("hits") + col("misses")))
    )
