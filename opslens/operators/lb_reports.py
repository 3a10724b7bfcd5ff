"""Request count aggregations over the load balancer table, including the standard report.

Grouping uses exact string matches. Ranking ties are broken by ascending key, so results are
deterministic.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from opslens.functions.basics import ColumnOrName
from opslens.functions.times import has_valid_log_time, log_date, log_date_label
from opslens.functions.web import (
    agent_family,
    path_prefix,
    is_status_200,
    short_agent,
    uri_path,
)
from opslens.operators.ordering import top_per_group
from opslens.operators.traffic import drop_probe_traffic
from opslens.schemas import LOG_DATE_COLUMNS

TOP_K = 10
REPORT_KEYS = ("key1", "key2", "key3")

_STATUSES = ("lb_status", "backend_status")

_DAY_NUMBER = "log_year * 10000 + log_month * 100 + log_day"

_DERIVED_KEYS = {
    "log_date": log_date_label,
    "short_agent": lambda: short_agent("user_agent"),
    "agent_family": lambda: agent_family("user_agent"),
    "root_uri": lambda: path_prefix("uri", 1),
    "short_uri": lambda: path_prefix("uri", 2),
    "uri_path": lambda: uri_path("uri"),
}

# The report aggregates the table once at these grains and rolls up every section from the counts.
_BY_DAY = (*LOG_DATE_COLUMNS, "http_method", "scheme", *_STATUSES)
_BY_CLIENT = ("source_ip", *_STATUSES)
_BY_AGENT = ("user_agent",)
_BY_URI = ("domain_name", "uri", *_STATUSES)


@dataclass(frozen=True)
class ReportSection:
    """A section of the standard report, with its grouping keys and the grain it rolls up from."""

    title: str
    keys: tuple[str, ...]
    grain: tuple[str, ...]
    top_only: bool = False
    ok_only: bool = False


_top_k_section = partial(ReportSection, top_only=True)

# Sections of the standard report in output order, with their display titles.
SECTIONS = (
    ReportSection("Requests per day", ("log_date",), _BY_DAY),
    ReportSection("Requests per method and scheme", ("http_method", "scheme"), _BY_DAY),
    ReportSection("Requests per HTTP response code", _STATUSES, _BY_DAY),
    _top_k_section("Top 10 source IP", ("source_ip",), _BY_CLIENT),
    _top_k_section("Top 10 full user agent", ("user_agent",), _BY_AGENT),
    _top_k_section("Top 10 short user agent", ("short_agent",), _BY_AGENT),
    _top_k_section("Top 10 root uri path", ("root_uri",), _BY_URI),
    _top_k_section("Top 10 short uri path", ("short_uri",), _BY_URI),
    _top_k_section("Top 10 raw uri path", ("uri_path",), _BY_URI),
    _top_k_section(
        "Top 10 source IP and response code", ("source_ip", *_STATUSES), _BY_CLIENT
    ),
    _top_k_section(
        "Top 10 short uri path and response code", ("short_uri", *_STATUSES), _BY_URI
    ),
    _top_k_section(
        "Top 10 domains used to call the uri and response code",
        ("domain_name", *_STATUSES),
        _BY_URI,
    ),
    ReportSection(
        "Domains and uri that returned a 200 return code",
        ("domain_name", "uri"),
        _BY_URI,
        ok_only=True,
    ),
)


def count_requests(log: DataFrame, *keys: str) -> DataFrame:
    """Count ``requests`` per group. Keys are log columns or derived keys such as ``uri_path``."""
    return log.groupBy(*(_key(name).alias(name) for name in keys)).agg(
        count("*").alias("requests")
    )


def count_real_requests(log: DataFrame, *keys: str) -> DataFrame:
    """Count non-probe requests per group, sorted by descending count."""
    return count_requests(drop_probe_traffic(log), *keys).orderBy(
        desc("requests"), *keys
    )


def top_requests(log: DataFrame, *keys: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` groups by non-probe request count, ranked in ``row_no``."""
    return rank_top_counts(count_requests(drop_probe_traffic(log), *keys), k)


def rank_top_counts(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank the ``k`` largest request counts, using a per-partition top-k to avoid a full sort."""
    sort_order = [
        desc("requests"),
        *(name for name in counts.columns if name != "requests"),
    ]
    return top_per_group(
        counts.orderBy(*sort_order).limit(k), [], sort_order, k
    ).select("row_no", *counts.columns)


def lb_requests_per_day(log: DataFrame) -> DataFrame:
    """Count non-probe requests per day, sorted by date."""
    daily_counts = count_requests(drop_probe_traffic(log), *LOG_DATE_COLUMNS).orderBy(
        *LOG_DATE_COLUMNS
    )
    return daily_counts.select(log_date_label().alias("log_date"), "requests")


def lb_method_scheme(log: DataFrame) -> DataFrame:
    """Count non-probe requests per HTTP method and scheme, sorted by descending count."""
    return count_real_requests(log, "http_method", "scheme")


def lb_status_codes(log: DataFrame) -> DataFrame:
    """Count non-probe requests per balancer and backend status pair, sorted by descending count."""
    return count_real_requests(log, *_STATUSES)


def lb_ok_domain_uri(log: DataFrame) -> DataFrame:
    """Count non-probe requests with backend status 200 per domain and URI, highest count first."""
    return count_real_requests(
        log.where(is_status_200("backend_status")), "domain_name", "uri"
    )


def lb_top_ips(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` client IPs by request count."""
    return top_requests(log, "source_ip", k=k)


def lb_top_agents(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` full user agent strings by request count."""
    return top_requests(log, "user_agent", k=k)


def lb_top_short_agents(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` user agent products by request count."""
    return top_requests(log, "short_agent", k=k)


def lb_top_root_paths(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` one-segment path prefixes by request count."""
    return top_requests(log, "root_uri", k=k)


def lb_top_short_paths(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` two-segment path prefixes by request count."""
    return top_requests(log, "short_uri", k=k)


def lb_top_paths(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` full paths by request count."""
    return top_requests(log, "uri_path", k=k)


def lb_top_ip_status(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` combinations of client IP and status codes by request count."""
    return top_requests(log, "source_ip", *_STATUSES, k=k)


def lb_top_path_status(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` combinations of two-segment path and status codes by request count."""
    return top_requests(log, "short_uri", *_STATUSES, k=k)


def lb_top_domain_status(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` combinations of domain and status codes by request count."""
    return top_requests(log, "domain_name", *_STATUSES, k=k)


def lb_day_ip(log: DataFrame) -> DataFrame:
    """Count requests per day and client, including probes, sorted by ascending count."""
    return count_requests(log, *LOG_DATE_COLUMNS, "source_ip").orderBy(
        "requests", *LOG_DATE_COLUMNS, "source_ip"
    )


def lb_by_path(log: DataFrame) -> DataFrame:
    """Count requests per path, including probes, sorted by ascending count."""
    return count_requests(log, "uri_path").orderBy("requests", "uri_path")


def lb_by_agent_family(log: DataFrame) -> DataFrame:
    """Count requests per user agent family, including probes, sorted by ascending count."""
    return count_requests(log, "agent_family").orderBy("requests", "agent_family")


def lb_hourly_agent_path(log: DataFrame) -> DataFrame:
    """Count non-probe requests per hour, agent family and path, sorted by hour and then count."""
    hour_keys = (*LOG_DATE_COLUMNS, "log_hour")
    dimension_keys = ("agent_family", "uri_path")
    return count_requests(drop_probe_traffic(log), *hour_keys, *dimension_keys).orderBy(
        *hour_keys, "requests", *dimension_keys
    )


def lb_top_paths_per_domain_day(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` paths by non-probe request count for each domain and day."""
    requests = drop_probe_traffic(log.where(has_valid_log_time()))
    counts = count_requests(requests, *LOG_DATE_COLUMNS, "domain_name", "uri_path")
    top_paths = top_per_group(
        counts, [*LOG_DATE_COLUMNS, "domain_name"], [desc("requests"), "uri_path"], k
    )
    return top_paths.select(
        log_date().alias("log_date"), "domain_name", "row_no", "uri_path", "requests"
    )


def lb_daily_counts(log: DataFrame) -> DataFrame:
    """Count all requests with a valid log time per ``log_date``, domain and balancer status."""
    counts = count_requests(
        log.where(has_valid_log_time()), *LOG_DATE_COLUMNS, "domain_name", "lb_status"
    )
    return counts.select(
        log_date().alias("log_date"), "domain_name", "lb_status", "requests"
    )


def aggregate_report_sections(log: DataFrame) -> DataFrame:
    """Compute all sections of the standard report in a single scan of the log.

    Returns ``section_no, day_order, key1, key2, key3, requests``. Unused keys are empty strings.
    """
    grain_counts = _count_by_grain(drop_probe_traffic(log))
    top_k_candidates = _count_by_section(grain_counts, top_only=True)
    top_k_rows = top_per_group(
        top_k_candidates, ["section_no"], report_sort_order(), TOP_K
    ).drop("row_no")
    return _count_by_section(grain_counts, top_only=False).unionByName(top_k_rows)


def report_sort_order() -> list[ColumnOrName]:
    """Return the sort order within a section: daily rows by date, others by descending count."""
    return ["day_order", desc("requests"), *REPORT_KEYS]


def _key(name: str) -> Column:
    return _DERIVED_KEYS[name]() if name in _DERIVED_KEYS else col(name)


def _count_by_grain(log: DataFrame) -> DataFrame:
    """Count requests at every grain. Each is identified by its first column, unique to that grain."""
    grains = list(dict.fromkeys(section.grain for section in SECTIONS))
    columns = dict.fromkeys(name for grain in grains for name in grain)
    grain_id = coalesce(*(when(grouping(grain[0]) == 0, grain[0]) for grain in grains))
    return log.groupingSets(grains, *columns).agg(
        grain_id.alias("grain"), count("*").alias("requests")
    )


def _count_by_section(grain_counts: DataFrame, top_only: bool) -> DataFrame:
    """Roll up grain counts into the top-k sections if ``top_only``, else the full-list sections."""
    keys_by_grain = defaultdict(list)
    for section_no, section in enumerate(SECTIONS, start=1):
        if section.top_only == top_only:
            keys_by_grain[section.grain[0]].append(
                _section_group_key(section_no, section)
            )
    key_arrays = (
        when(col("grain") == grain, array(*keys))
        for grain, keys in keys_by_grain.items()
    )
    return (
        grain_counts.select(inline(coalesce(*key_arrays)), "requests")
        .where("counted")
        .groupBy("section_no", "day_order", *REPORT_KEYS)
        .agg(F.sum("requests").alias("requests"))
    )


def _section_group_key(section_no: int, section: ReportSection) -> Column:
    """Build the grouping key struct that maps a grain-level count to a row of the section."""
    keys = [*map(_key, section.keys), lit(""), lit("")]
    day_order = _DAY_NUMBER if "log_date" in section.keys else "0"
    is_included = is_status_200("backend_status") if section.ok_only else lit(True)
    return struct(
        lit(section_no).alias("section_no"),
        expr(day_order).alias("day_order"),
        *(key.alias(name) for key, name in zip(keys, REPORT_KEYS, strict=False)),
        is_included.alias("counted"),
    )
