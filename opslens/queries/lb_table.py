"""Queries on the stored load-balancer request table."""

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import (
    lb_failures,
    lb_forecast,
    lb_reports,
    lb_routes,
    lb_scanners,
    traffic,
)
from opslens.operators.lb_clients import approx_distinct_clients
from opslens.plans.lb_analyzer import lb_report
from opslens.queries.inputs import IS_REAL_TRAFFIC, read_lb_log, with_lb_keys_sql
from opslens.workspace import new_scratch_path

_LOG = with_lb_keys_sql("lb_log")
_STATUSES = "lb_status, backend_status"
_IS_OK = "try_cast(backend_status AS BIGINT) = 200"


def _counts_sql(group_keys: str, condition: str = IS_REAL_TRAFFIC) -> str:
    return f"SELECT {group_keys}, count(*) AS requests FROM {_LOG} WHERE {condition} GROUP BY ALL"


def _top_ten_sql(group_keys: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY requests DESC, {group_keys})::INT AS row_no, *
        FROM ({_counts_sql(group_keys)}) QUALIFY row_no <= 10
    """


def lb_standard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 13-section traffic report as CSV and return its rows."""
    report_df = lb_report(
        read_lb_log(spark, data_dir), new_scratch_path(spark, "lb-report")
    )
    return report_df.drop("section_title")


# Selects the standard report rows. Requires a relation named "log" with the derived grouping keys.
REPORT_ROWS_SQL = f"""
    SELECT section_no, row_number() OVER (
            PARTITION BY section_no
            ORDER BY if(section_no = 1, first_day, NULL), requests DESC, key1, key2, key3
        ) AS row_no, key1, key2, key3, requests
    FROM (
        SELECT section_no::INT AS section_no, keys[1] AS key1, coalesce(keys[2], '') AS key2,
            coalesce(keys[3], '') AS key3, count(*) AS requests,
            min(make_date(log_year, log_month, log_day)) AS first_day
        FROM (
            SELECT *, unnest(range(1, 14)) AS section_no, unnest([
                [log_date], [http_method, scheme], [{_STATUSES}], [source_ip], [user_agent],
                [short_agent], [root_uri], [short_uri], [uri_path], [source_ip, {_STATUSES}],
                [short_uri, {_STATUSES}], [domain_name, {_STATUSES}], [domain_name, uri]
            ]) AS keys
            FROM log WHERE {IS_REAL_TRAFFIC}
        )
        WHERE section_no < 13 OR {_IS_OK}
        GROUP BY ALL
    )
    QUALIFY section_no NOT BETWEEN 4 AND 12 OR row_no <= 10
"""

LB_STANDARD_REPORT_SQL = f"WITH log AS {_LOG} {REPORT_ROWS_SQL}"


def drop_probe_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out requests from the uptime monitor and known scanners."""
    return traffic.drop_probe_traffic(read_lb_log(spark, data_dir))


DROP_PROBE_TRAFFIC_SQL = f"SELECT * FROM lb_log WHERE {IS_REAL_TRAFFIC}"


def lb_requests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-probe requests per day."""
    return lb_reports.lb_requests_per_day(read_lb_log(spark, data_dir))


LB_REQUESTS_PER_DAY_SQL = _counts_sql("log_date")


def lb_method_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-probe requests per HTTP method and scheme."""
    return lb_reports.lb_method_scheme(read_lb_log(spark, data_dir))


LB_METHOD_SCHEME_SQL = _counts_sql("http_method, scheme")


def lb_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-probe requests per load-balancer status and backend status."""
    return lb_reports.lb_status_codes(read_lb_log(spark, data_dir))


LB_STATUS_CODES_SQL = _counts_sql(_STATUSES)


def lb_ok_domain_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-probe requests with backend status 200 per domain and URI."""
    return lb_reports.lb_ok_domain_uri(read_lb_log(spark, data_dir))


LB_OK_DOMAIN_URI_SQL = _counts_sql(
    "domain_name, uri", f"{IS_REAL_TRAFFIC} AND {_IS_OK}"
)


def lb_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten client IPs by request count."""
    return lb_reports.lb_top_ips(read_lb_log(spark, data_dir))


LB_TOP_IPS_SQL = _top_ten_sql("source_ip")


def lb_top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten user agents by request count."""
    return lb_reports.lb_top_agents(read_lb_log(spark, data_dir))


LB_TOP_AGENTS_SQL = _top_ten_sql("user_agent")


def lb_top_short_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten user-agent product tokens by request count."""
    return lb_reports.lb_top_short_agents(read_lb_log(spark, data_dir))


LB_TOP_SHORT_AGENTS_SQL = _top_ten_sql("short_agent")


def lb_top_root_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten one-segment path prefixes by request count."""
    return lb_reports.lb_top_root_paths(read_lb_log(spark, data_dir))


LB_TOP_ROOT_PATHS_SQL = _top_ten_sql("root_uri")


def lb_top_short_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten two-segment path prefixes by request count."""
    return lb_reports.lb_top_short_paths(read_lb_log(spark, data_dir))


LB_TOP_SHORT_PATHS_SQL = _top_ten_sql("short_uri")


def lb_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten full paths by request count."""
    return lb_reports.lb_top_paths(read_lb_log(spark, data_dir))


LB_TOP_PATHS_SQL = _top_ten_sql("uri_path")


def lb_top_ip_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten client IP and status combinations by request count."""
    return lb_reports.lb_top_ip_status(read_lb_log(spark, data_dir))


LB_TOP_IP_STATUS_SQL = _top_ten_sql(f"source_ip, {_STATUSES}")


def lb_top_domain_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten domain and status combinations by request count."""
    return lb_reports.lb_top_domain_status(read_lb_log(spark, data_dir))


LB_TOP_DOMAIN_STATUS_SQL = _top_ten_sql(f"domain_name, {_STATUSES}")


def lb_day_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all requests per day and client IP, sorted by ascending count."""
    return lb_reports.lb_day_ip(read_lb_log(spark, data_dir))


LB_DAY_IP_SQL = _counts_sql("log_year, log_month, log_day, source_ip", "true")


def lb_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all requests per path, sorted by ascending count."""
    return lb_reports.lb_by_path(read_lb_log(spark, data_dir))


LB_BY_PATH_SQL = _counts_sql("uri_path", "true")


def lb_by_agent_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all requests per user-agent family, sorted by ascending count."""
    return lb_reports.lb_by_agent_family(read_lb_log(spark, data_dir))


LB_BY_AGENT_FAMILY_SQL = _counts_sql("agent_family", "true")


def lb_hourly_agent_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-probe requests per hour, user-agent family and path."""
    return lb_reports.lb_hourly_agent_path(read_lb_log(spark, data_dir))


LB_HOURLY_AGENT_PATH_SQL = _counts_sql(
    "log_year, log_month, log_day, log_hour, agent_family, uri_path"
)


def lb_top_paths_per_domain_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten paths by request count for each domain and day."""
    return lb_reports.lb_top_paths_per_domain_day(read_lb_log(spark, data_dir))


LB_TOP_PATHS_PER_DOMAIN_DAY_SQL = f"""
    SELECT make_date(log_year, log_month, log_day) AS log_date, domain_name, row_number() OVER (
        PARTITION BY log_date, domain_name ORDER BY requests DESC, uri_path
    )::INT AS row_no, uri_path, requests
    FROM ({_counts_sql("log_year, log_month, log_day, domain_name, uri_path")})
    WHERE log_year <> 1 QUALIFY row_no <= 10
"""


def approx_lb_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each domain's distinct client count, per day and over the trailing week."""
    return approx_distinct_clients(read_lb_log(spark, data_dir))


def approx_lb_heavy_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URIs that account for at least 0.2% of non-probe requests."""
    return lb_routes.approx_heavy_uris(read_lb_log(spark, data_dir))


APPROX_LB_HEAVY_URIS_SQL = f"""
    SELECT uri, requests AS requests_estimate, sum(requests) OVER ()::BIGINT AS total_requests
    FROM ({_counts_sql("uri")}) QUALIFY requests * 500 >= total_requests
"""


def lb_path_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-probe requests per inferred route template, with IDs and names as wildcards."""
    return lb_routes.infer_path_templates(read_lb_log(spark, data_dir))


def lb_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly load from earlier weeks and return it with the actuals."""
    return lb_forecast.forecast_traffic(read_lb_log(spark, data_dir))


def lb_scanner_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client by how closely its traffic resembles that of known scanners."""
    return lb_scanners.compute_scanner_scores(read_lb_log(spark, data_dir))


def lb_failure_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the broadest segments (hour, domain, path, client, agent) with elevated error rates."""
    return lb_failures.find_failure_drivers(read_lb_log(spark, data_dir))


_SEGMENT_COLUMNS = ["clock_hour", "domain_name", "uri_path", "source_ip", "short_agent"]

LB_FAILURE_DRIVERS_SQL = f"""
    WITH segments AS (
        SELECT {", ".join(_SEGMENT_COLUMNS)}, grouping({", ".join(_SEGMENT_COLUMNS)}) AS choice,
            count(*) AS requests, count(*) FILTER (lb_status LIKE '5%') AS failed,
            max(requests) OVER () AS all_requests, max(failed) OVER () AS all_failed
        FROM (
            SELECT *,
                printf('%04d-%02d-%02d %02d', log_year, log_month, log_day, log_hour) AS clock_hour
            FROM {_LOG} WHERE {IS_REAL_TRAFFIC} AND log_year <> 1
        )
        GROUP BY CUBE ({", ".join(_SEGMENT_COLUMNS)})
    ), suspects AS (
        FROM segments WHERE failed >= 3 AND 1000 * failed >= all_failed
            AND failed::HUGEINT * all_requests >= 5 * requests::HUGEINT * all_failed
    )
    SELECT concat_ws(',', {", ".join(f"if({name} IS NULL, NULL, '{name}')" for name in _SEGMENT_COLUMNS)})
            AS segment_by,
        {", ".join(f"coalesce({name}, '') AS {name}" for name in _SEGMENT_COLUMNS)},
        requests, failed, failed / requests / (all_failed / all_requests) AS lift
    FROM suspects own WHERE NOT EXISTS (
        FROM suspects wider WHERE wider.choice <> own.choice
            AND {" AND ".join(f"(wider.{name} IS NULL OR wider.{name} = own.{name})" for name in _SEGMENT_COLUMNS)}
    )
"""
