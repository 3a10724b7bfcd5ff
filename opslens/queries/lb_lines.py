"""Queries on raw load-balancer log lines."""

from pyspark.sql import DataFrame, SparkSession

from opslens.functions.text import truncate_to_bytes
from opslens.operators import lb_clients, lb_health, lb_parsing, lb_reports
from opslens.operators.deliveries import delivery_lag_histogram, find_redelivered_files
from opslens.plans.lb_analyzer import merge_daily_counts, read_daily_counts
from opslens.plans.quarantine import quarantine_lines
from opslens.queries.inputs import (
    CDN_PATTERN,
    IS_VALID_BASE64,
    IS_REAL_TRAFFIC,
    LB_LOADED,
    LB_PATTERN,
    LB_REQUESTS,
    LIVE_HOSTS,
    sessionize_sql,
    read_items,
    read_lb_log,
    read_lb_requests,
    time_bucket_sql,
    with_lb_keys_sql,
)
from opslens.sources.datasets import read_dataset, read_raw_text
from opslens.workspace import new_scratch_path

_FAILED_COUNT = "count(*) FILTER (lb_status LIKE '5%') AS failed"


def lb_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed log lines into the request table schema."""
    return lb_parsing.lb_parse(read_raw_text(spark, data_dir, "lb_lines"))


LB_PARSE_SQL = f"SELECT * FROM {LB_LOADED}"


def lb_top_path_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten path and status combinations in the raw logs, excluding probe traffic."""
    truncated_uri = truncate_to_bytes("uri", lb_parsing.MAX_TEXT_BYTES)
    return lb_reports.lb_top_path_status(
        read_lb_requests(spark, data_dir).withColumn("uri", truncated_uri)
    )


LB_TOP_PATH_STATUS_SQL = f"""
    SELECT row_number() OVER (
        ORDER BY requests DESC, short_uri, lb_status, backend_status
    )::INT AS row_no, *
    FROM (
        SELECT short_uri, lb_status, backend_status, count(*) AS requests
        FROM {with_lb_keys_sql(LB_LOADED)} WHERE {IS_REAL_TRAFFIC} GROUP BY ALL
    )
    QUALIFY row_no <= 10
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that the three loaders drop, with its rejection reason."""
    feeds = (
        read_dataset(spark, data_dir, f"{feed}_lines")
        for feed in ("lb", "cdn", "capture")
    )
    return quarantine_lines(*feeds, new_scratch_path(spark, "quarantine"))


REJECTED_LINES_SQL = f"""
    SELECT *, CASE
        WHEN line = '' THEN 'blank' WHEN feed <> 'capture' THEN 'malformed'
        WHEN ends_with(line, ' ') THEN 'no_payload' ELSE 'bad_base64' END AS reason
    FROM (
        SELECT 'lb' AS feed, source_file, line
        FROM lb_lines WHERE NOT regexp_matches(line, '{LB_PATTERN}')
        UNION ALL
        SELECT 'cdn', source_file, line
        FROM cdn_lines WHERE NOT regexp_matches(line, '{CDN_PATTERN}')
        UNION ALL
        SELECT 'capture', source_file, line FROM capture_lines WHERE NOT {IS_VALID_BASE64}
    )
"""


def lb_daily_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the request table's daily rollup, then merge in the counts from new log lines."""
    rollup_path = new_scratch_path(spark, "daily-counts")
    merge_daily_counts(read_lb_log(spark, data_dir), rollup_path, "history")
    merge_daily_counts(lb_parse(spark, data_dir), rollup_path, "new-lines")
    return read_daily_counts(spark, rollup_path, "new-lines")


LB_DAILY_ROLLUP_MERGE_SQL = f"""
    SELECT log_date, domain_name, lb_status, count(*) AS requests, CASE
        WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'none'
    END AS change_kind
    FROM (
        SELECT make_date(log_year, log_month, log_day) AS log_date, domain_name, lb_status,
            false AS is_new
        FROM lb_log WHERE log_year <> 1
        UNION ALL
        SELECT requested_at::DATE, domain_name, lb_status, true
        FROM {LB_REQUESTS} WHERE requested_at IS NOT NULL
    )
    GROUP BY ALL
"""


def lb_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate log files that were redelivered under a different name."""
    return find_redelivered_files(read_dataset(spark, data_dir, "lb_lines"))


LB_REDELIVERED_FILES_SQL = """
    SELECT source_file,
        first(source_file) OVER (PARTITION BY content ORDER BY arrived, source_file)
            AS original_file,
        len(content) AS line_count
    FROM (
        SELECT source_file, list(line ORDER BY line) AS content, min(delivered_at) AS arrived
        FROM lb_lines GROUP BY ALL
    )
    QUALIFY source_file <> original_file
"""


def lb_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of log delivery lag in hours for each load balancer."""
    return delivery_lag_histogram(read_lb_requests(spark, data_dir))


LB_DELIVERY_LAG_SQL = f"""
    SELECT DISTINCT balancer,
        floor((epoch_us(delivered_at) - epoch_us(requested_at)) / 3600e6)::BIGINT AS hours_late,
        count(*) OVER (PARTITION BY balancer, hours_late) AS line_count,
        cume_dist() OVER (PARTITION BY balancer ORDER BY hours_late) AS arrived_share
    FROM {LB_REQUESTS} WHERE requested_at IS NOT NULL
"""


def lb_tls_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize TLS version usage per load balancer, counting clients that use no newer version."""
    return lb_clients.tls_usage(read_lb_requests(spark, data_dir))


LB_TLS_USAGE_SQL = f"""
    SELECT balancer, tls_version, count(*) AS requests, count(DISTINCT source_ip) AS clients,
        count(DISTINCT source_ip) FILTER (tls_version = latest) AS stuck_clients
    FROM (
        SELECT *, split_part(line, ' ', -1) AS tls_version,
            max(tls_version) OVER (PARTITION BY balancer, source_ip) AS latest
        FROM {LB_REQUESTS} WHERE {IS_REAL_TRAFFIC} AND tls_version NOT IN ('', '-')
    )
    GROUP BY balancer, tls_version
"""


def lb_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client session's time range and its request, load-balancer and failure counts."""
    return lb_clients.lb_client_sessions(read_lb_requests(spark, data_dir))


LB_CLIENT_SESSIONS_SQL = f"""
    SELECT source_ip, min(requested_at) AS session_start, max(requested_at) AS session_end,
        count(*) AS requests, count(DISTINCT balancer) AS balancers, {_FAILED_COUNT}
    FROM {sessionize_sql(f"(FROM {LB_REQUESTS} WHERE {IS_REAL_TRAFFIC})", "source_ip")}
    GROUP BY source_ip, session_no
"""


def lb_client_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's peak request count over a sliding 60-second window."""
    return lb_clients.lb_client_peak_rate(read_lb_requests(spark, data_dir))


LB_CLIENT_PEAK_RATE_SQL = f"""
    SELECT source_ip, count(*) AS requests, max(rate) AS peak_requests,
        first(requested_at ORDER BY rate DESC, requested_at) AS peak_at
    FROM (
        SELECT source_ip, requested_at, count(*) OVER (
            PARTITION BY source_ip ORDER BY epoch_us(requested_at) RANGE 59999999 PRECEDING
        ) AS rate
        FROM {LB_REQUESTS} WHERE requested_at IS NOT NULL
    )
    GROUP BY ALL
"""


def lb_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a load balancer's error rate was at least 50%."""
    return lb_health.lb_error_bursts(read_lb_requests(spark, data_dir))


LB_ERROR_BURSTS_SQL = f"""
    WITH bad AS (
        SELECT balancer, {time_bucket_sql("requested_at", 600)} AS slot, count(*) AS requests, {_FAILED_COUNT}
        FROM {LB_REQUESTS} WHERE requested_at IS NOT NULL
        GROUP BY ALL HAVING 2 * failed >= requests
    ), runs AS (
        SELECT *, epoch(slot) - 600 * row_number() OVER (PARTITION BY balancer ORDER BY slot) AS run
        FROM bad
    )
    SELECT balancer, min(slot) AS burst_start, max(slot) + INTERVAL 10 MINUTE AS burst_end,
        sum(requests)::BIGINT AS requests, sum(failed)::BIGINT AS failed
    FROM runs GROUP BY balancer, run
"""


def lb_backend_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load, failures and latency per backend, with its host and monitoring status."""
    return lb_health.lb_backend_health(
        read_lb_requests(spark, data_dir),
        read_items(spark, data_dir, "instance"),
        read_items(spark, data_dir, "monitor_client"),
    )


LB_BACKEND_HEALTH_SQL = f"""
    SELECT backends.*, instance_id, coalesce(monitored, false) AS monitored
    FROM (
        SELECT regexp_extract(backend, '^(.*):', 1) AS backend_ip, count(*) AS requests, {_FAILED_COUNT},
            avg(backend_seconds) AS mean_seconds
        FROM {LB_REQUESTS} WHERE contains(backend, ':') GROUP BY ALL
    ) AS backends
    LEFT JOIN {LIVE_HOSTS} ON private_ip = backend_ip
    QUALIFY row_number() OVER (PARTITION BY backend_ip ORDER BY doc_seq DESC) = 1
"""


def approx_lb_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail backend latency per load balancer and day."""
    return lb_health.approx_lb_latency_percentiles(read_lb_requests(spark, data_dir))
