"""Queries on raw CDN log lines."""

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import adhoc, cdn_insights, cdn_parsing, cdn_reports, traffic
from opslens.plans.cdn_analyzer import analyze_cdn_logs
from opslens.queries.inputs import (
    CDN_LOADED,
    CDN_REQUESTS,
    IS_REAL_TRAFFIC,
    LB_REQUESTS,
    sessionize_sql,
    read_cdn_requests,
    read_lb_log,
    read_lb_requests,
    time_bucket_sql,
)
from opslens.sources.datasets import read_dataset, read_raw_text
from opslens.workspace import new_scratch_path

ORIGIN_BUCKET = "video-origin"

STATUS_OVERVIEW_QUERY = """
    SELECT 'lb' AS feed, lb_status AS status, count(*) AS requests,
        count(DISTINCT user_agent) AS agents
    FROM lb_log GROUP BY lb_status
    UNION ALL
    SELECT 'cdn', status, count(*), count(DISTINCT user_agent) FROM cdn_log GROUP BY status
"""

_IS_SERVED = f"status = '200' AND {IS_REAL_TRAFFIC}"


def _usage_sql(group_columns: str) -> str:
    return f"""
        SELECT {group_columns}, sum(bytes_sent)::BIGINT AS total_bytes, count(*) AS requests
        FROM (SELECT *, concat_ws('-', log_year, log_month, log_day) AS log_date FROM {CDN_LOADED})
        WHERE {_IS_SERVED} GROUP BY ALL
    """


def cdn_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed CDN log lines into usage table rows."""
    return cdn_parsing.cdn_parse(read_raw_text(spark, data_dir, "cdn_lines"))


CDN_PARSE_SQL = f"SELECT * FROM {CDN_LOADED}"


def cdn_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bytes and requests served per day."""
    return cdn_reports.cdn_per_day(cdn_parse(spark, data_dir))


CDN_PER_DAY_SQL = _usage_sql("log_date")


def cdn_per_day_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bytes and requests served per day and user agent."""
    return cdn_reports.cdn_per_day_agent(cdn_parse(spark, data_dir))


CDN_PER_DAY_AGENT_SQL = _usage_sql("log_date, user_agent")


def cdn_by_bitrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bytes and requests served per bitrate."""
    return cdn_reports.cdn_by_bitrate(cdn_parse(spark, data_dir))


CDN_BY_BITRATE_SQL = _usage_sql("bitrate")


def cdn_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bytes and requests served per user agent."""
    return cdn_reports.cdn_by_agent(cdn_parse(spark, data_dir))


CDN_BY_AGENT_SQL = _usage_sql("user_agent")


def cdn_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CDN logs into a usage table, write the four-section report, and return the report rows."""
    output_dir = new_scratch_path(spark, "cdn-usage")
    lines = read_raw_text(spark, data_dir, "cdn_lines")
    return analyze_cdn_logs(spark, f"{output_dir}/table", lines, f"{output_dir}/report")


CDN_USAGE_REPORT_SQL = f"""
    SELECT section_no, row_number() OVER (
            PARTITION BY section_no ORDER BY string_split(log_date, '-')::INT[],
            if(section_no = 2, total_bytes, -total_bytes), user_agent, bitrate
        ) AS row_no,
        ['Requests per day', 'Requests per day per user agent', 'Bytes by bitrate',
            'Bytes by user agent'][section_no] AS section_title,
        log_date, user_agent, bitrate, total_bytes, requests
    FROM (
        SELECT 1 AS section_no, * FROM ({CDN_PER_DAY_SQL})
        UNION ALL BY NAME SELECT 2 AS section_no, * FROM ({CDN_PER_DAY_AGENT_SQL})
        UNION ALL BY NAME SELECT 3 AS section_no, * FROM ({CDN_BY_BITRATE_SQL})
        UNION ALL BY NAME SELECT 4 AS section_no, * FROM ({CDN_BY_AGENT_SQL})
    )
"""


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct user agents per feed and status using SQL on both log tables."""
    return adhoc.adhoc_sql(
        spark,
        STATUS_OVERVIEW_QUERY,
        lb_log=read_lb_log(spark, data_dir),
        cdn_log=cdn_parse(spark, data_dir),
    )


ADHOC_SQL_SQL = f"WITH cdn_log AS {CDN_LOADED} {STATUS_OVERVIEW_QUERY}"


def edge_daily_agent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare load balancer and CDN traffic per day and user agent product."""
    return traffic.edge_daily_agent_traffic(
        read_lb_requests(spark, data_dir), read_cdn_requests(spark, data_dir)
    )


def _daily_agent_traffic_sql(requests_sql: str) -> str:
    return f"""(
        SELECT requested_at::DATE AS log_date, regexp_extract(user_agent, '^[^ (]*') AS short_agent,
            count(*) AS requests, sum(bytes_sent)::BIGINT AS bytes
        FROM {requests_sql} WHERE requested_at IS NOT NULL AND {IS_REAL_TRAFFIC} GROUP BY ALL
    )"""


EDGE_DAILY_AGENT_TRAFFIC_SQL = f"""
    SELECT log_date, short_agent,
        coalesce(lb.requests, 0) AS lb_requests, coalesce(lb.bytes, 0) AS lb_bytes,
        coalesce(cdn.requests, 0) AS cdn_requests, coalesce(cdn.bytes, 0) AS cdn_bytes
    FROM {_daily_agent_traffic_sql(LB_REQUESTS)} AS lb
    FULL JOIN {_daily_agent_traffic_sql(CDN_REQUESTS)} AS cdn USING (log_date, short_agent)
"""


def cdn_playback_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize video requests and count bitrate switches per playback session."""
    return cdn_insights.cdn_playback_sessions(read_cdn_requests(spark, data_dir))


_SEGMENTS = f"(FROM {CDN_REQUESTS} WHERE {_IS_SERVED} AND bitrate NOT IN ('index', 'subtitles'))"

CDN_PLAYBACK_SESSIONS_SQL = f"""
    SELECT * EXCLUDE (bitrates),
        len([i FOR i IN range(1, len(bitrates)) IF bitrates[i] <> bitrates[i + 1]]) AS switches,
        bitrates[-1] AS last_bitrate
    FROM (
        SELECT client_ip, user_agent, title, min(requested_at) AS session_start,
            max(requested_at) AS session_end, count(*) AS segments,
            sum(bytes_sent)::BIGINT AS total_bytes,
            list(bitrate ORDER BY requested_at, bitrate) AS bitrates
        FROM {sessionize_sql(_SEGMENTS, "client_ip, user_agent, title")}
        GROUP BY client_ip, user_agent, title, session_no
    )
"""


def cdn_bandwidth_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak and 95th-percentile bandwidth."""
    return cdn_insights.cdn_bandwidth_p95(read_cdn_requests(spark, data_dir))


CDN_BANDWIDTH_P95_SQL = f"""
    WITH used AS (
        SELECT {time_bucket_sql("requested_at", 300)} AS slot, sum(bytes_sent) AS bytes
        FROM {CDN_REQUESTS} WHERE requested_at IS NOT NULL GROUP BY ALL
    ), all_slots AS (
        SELECT log_date, log_date + to_minutes(5 * unnest(range(288))) AS slot
        FROM (SELECT DISTINCT slot::DATE AS log_date FROM used)
    )
    SELECT log_date, sum(bytes)::BIGINT AS total_bytes, max(bytes) * 8 / 300 AS peak_bps,
        list_sort(list(coalesce(bytes, 0)))[274] * 8 / 300 AS p95_bps
    FROM all_slots LEFT JOIN used USING (slot) GROUP BY ALL
"""


def cdn_origin_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile titles stored in the origin bucket with titles served by the CDN."""
    objects = read_dataset(spark, data_dir, "object_listing")
    return cdn_insights.cdn_origin_usage(
        read_cdn_requests(spark, data_dir), objects, ORIGIN_BUCKET
    )


CDN_ORIGIN_USAGE_SQL = f"""
    SELECT title, coalesce(kept.n, 0) AS file_count, coalesce(kept.bytes, 0) AS stored_bytes,
        coalesce(sent.n, 0) AS requests, coalesce(sent.bytes, 0) AS served_bytes,
        CASE WHEN sent.n IS NULL THEN 'cold' WHEN kept.n IS NULL THEN 'no_origin' ELSE 'active'
        END AS verdict
    FROM (
        SELECT regexp_extract(object_key, '^[^/]*(/[^/]*)?') AS title, count(*) AS n,
            sum(size_bytes)::BIGINT AS bytes
        FROM object_listing WHERE bucket_name = '{ORIGIN_BUCKET}' AND object_key NOT LIKE '%/'
        GROUP BY ALL
    ) AS kept
    FULL JOIN (
        SELECT title, count(*) AS n, sum(bytes_sent)::BIGINT AS bytes
        FROM {CDN_REQUESTS} WHERE {_IS_SERVED} GROUP BY ALL
    ) AS sent USING (title)
"""


def cdn_cache_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cache hit ratio and origin bytes fetched on misses, per day and title."""
    return cdn_insights.cache_efficiency(read_cdn_requests(spark, data_dir))


CDN_CACHE_EFFICIENCY_SQL = f"""
    SELECT requested_at::DATE AS log_date, title,
        count(*) FILTER (cache_result = 'HIT') AS hits,
        count(*) FILTER (cache_result = 'MISS') AS misses, count(*) - hits - misses AS unmarked,
        sum(if(cache_result = 'HIT', bytes_sent, 0))::BIGINT AS hit_bytes,
        sum(if(cache_result = 'MISS', bytes_sent, 0))::BIGINT AS miss_bytes,
        hits / nullif(hits + misses, 0) AS hit_ratio
    FROM {CDN_REQUESTS} WHERE {IS_REAL_TRAFFIC} AND status = '200' AND requested_at IS NOT NULL
    GROUP BY log_date, title
"""
