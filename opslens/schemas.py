"""Declared schemas of the datasets that the jobs read and of the tables that they keep.

Nothing is inferred from data, so an empty input has the same columns as a full one and no job
is spent on reading file footers.
"""

LB_LOG_SCHEMA = """
    log_year int, log_month int, log_day int, log_hour int, source_ip string, http_method string,
    domain_name string, scheme string, uri string, user_agent string, lb_status string,
    backend_status string
"""

CDN_LOG_SCHEMA = """
    log_year int, log_month int, log_day int, log_hour int, bytes_sent bigint, hls_version string,
    bitrate string, status string, user_agent string
"""

CELLS_SCHEMA = "row_key string, col_family string, qualifier string, cell_value string"

# Both log tables are partitioned by these columns.
LOG_DATE_COLUMNS = ("log_year", "log_month", "log_day")

DATASET_SCHEMAS = {
    "lb_lines": "balancer string, source_file string, delivered_at timestamp, line string",
    "lb_log": LB_LOG_SCHEMA,
    "cdn_lines": "source_file string, delivered_at timestamp, line string",
    "capture_lines": "source_file string, delivered_at timestamp, line string",
    "http_traces": """
        request_id bigint, target_url string, dns_start timestamp, dns_done timestamp,
        connect_start timestamp, connect_done timestamp, tls_start timestamp, tls_done timestamp,
        headers_sent timestamp, request_sent timestamp, first_byte timestamp, finished timestamp,
        dns_shared boolean, num_connects int
    """,
    "object_listing": """
        bucket_name string, object_key string, size_bytes bigint, storage_class string,
        last_modified timestamp, etag string
    """,
    "metric_catalog": """
        metric_namespace string, metric_name string,
        dimensions array<struct<dim_name: string, dim_value: string>>
    """,
    "metric_points": """
        metric_namespace string, metric_name string, dim_name string, dim_value string,
        ts timestamp, sample_value double
    """,
    "kv_records": """
        kv_namespace string, set_name string, record_key string, generation bigint,
        ttl_seconds bigint
    """,
    "wide_cells": CELLS_SCHEMA,
    "cell_edits": """
        edit_seq bigint, edit_kind string, row_key string, col_family string,
        attrs array<struct<qualifier: string, cell_value: string>>
    """,
    "api_docs": "doc_seq bigint, doc_kind string, body string",
}
