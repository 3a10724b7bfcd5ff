"""Queries on captured requests and HTTP timing traces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_keys, map_values

from opslens.operators import captures, http_timings
from opslens.plans.flat_reports import write_timing_report
from opslens.queries.inputs import CAPTURES, IS_REAL_TRAFFIC, read_captures, read_lb_log
from opslens.sources.datasets import read_dataset
from opslens.workspace import new_scratch_path


def capture_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded text of each captured request."""
    return read_captures(spark, data_dir).select("source_file", "request")


CAPTURE_DECODE_SQL = f"SELECT source_file, request FROM {CAPTURES}"


def capture_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URI and headers from each captured GET request."""
    return captures.capture_requests(read_captures(spark, data_dir)).select(
        "source_file",
        "uri",
        map_keys("headers").alias("header_names"),
        map_values("headers").alias("header_values"),
    )


CAPTURE_REQUESTS_SQL = f"""
    SELECT source_file, uri, header_names,
        [[h.value FOR h IN headers IF h.name = n][-1] FOR n IN header_names] AS header_values
    FROM (
        SELECT *, list_sort(list_distinct([h.name FOR h IN headers])) AS header_names
        FROM {CAPTURES} WHERE get_target IS NOT NULL
    )
"""


def capture_replay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the URI path distribution of captured requests with that of real GET traffic."""
    return captures.replay_coverage(
        read_captures(spark, data_dir), read_lb_log(spark, data_dir)
    )


CAPTURE_REPLAY_COVERAGE_SQL = f"""
    SELECT *, logged / greatest(sum(logged) OVER (), 1) AS logged_share,
        captured / greatest(sum(captured) OVER (), 1) AS captured_share
    FROM (
        SELECT split_part(uri, '?', 1) AS uri_path, count(*) FILTER (is_logged) AS logged,
            count(*) FILTER (NOT is_logged) AS captured
        FROM (
            SELECT uri, true AS is_logged FROM lb_log WHERE http_method = 'GET' AND {IS_REAL_TRAFFIC}
            UNION ALL
            SELECT get_target, false FROM {CAPTURES} WHERE get_target IS NOT NULL
        )
        GROUP BY ALL
    )
"""


def capture_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client IPs that share cookies so each group can be replayed independently."""
    return captures.replay_groups(read_captures(spark, data_dir))


CAPTURE_REPLAY_GROUPS_SQL = f"""
    WITH RECURSIVE seen AS MATERIALIZED (
        SELECT client_ip, cookie, count(*) AS n
        FROM {CAPTURES} WHERE client_ip IS NOT NULL GROUP BY ALL
    ), reach AS (
        SELECT DISTINCT client_ip, client_ip AS origin FROM seen
        UNION
        SELECT other.client_ip, origin
        FROM reach JOIN seen AS own USING (client_ip) JOIN seen AS other USING (cookie)
        WHERE origin < other.client_ip
    )
    SELECT client_ip, group_ip, count(*) OVER (PARTITION BY group_ip) AS group_size, requests
    FROM (SELECT client_ip, min(origin) AS group_ip FROM reach GROUP BY ALL)
    JOIN (SELECT client_ip, sum(n)::BIGINT AS requests FROM seen GROUP BY ALL) USING (client_ip)
"""


def http_phase_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the phase durations of each traced HTTP request."""
    return http_timings.http_phase_timings(read_dataset(spark, data_dir, "http_traces"))


def _duration_ms_sql(
    end: str, start: str = "coalesce(dns_start, connect_start)"
) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 1000"


HTTP_PHASE_TIMINGS_SQL = f"""
    SELECT request_id, coalesce({_duration_ms_sql("dns_done", "dns_start")}, 0) AS dns_ms, dns_shared,
        dns_ms AS namelookup_ms,
        coalesce({_duration_ms_sql("connect_done", "connect_start")}, 0) AS connect_step_ms,
        {_duration_ms_sql("connect_done")} AS connect_ms,
        coalesce({_duration_ms_sql("tls_done", "tls_start")}, 0) AS tls_ms,
        {_duration_ms_sql("headers_sent")} AS headers_sent_ms,
        {_duration_ms_sql("request_sent")} AS request_sent_ms, request_sent_ms AS pretransfer_ms,
        {_duration_ms_sql("first_byte")} AS first_byte_ms, first_byte_ms AS starttransfer_ms,
        {_duration_ms_sql("finished")} AS total_ms, num_connects
    FROM http_traces
"""


def http_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the phase durations as a CSV report and return them."""
    return write_timing_report(
        read_dataset(spark, data_dir, "http_traces"), new_scratch_path(spark, "timings")
    )


HTTP_TIMING_REPORT_SQL = HTTP_PHASE_TIMINGS_SQL


def approx_http_phase_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail latency of each HTTP phase per URL."""
    return http_timings.approx_http_phase_percentiles(
        read_dataset(spark, data_dir, "http_traces")
    )
