"""Decode and analyze HTTP requests that a CDN appended to syslog lines as base64 payloads."""

from collections.abc import Sequence
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    make_valid_utf8,
    map_filter,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_element_at,
    unbase64,
    when,
)

from opslens.functions.basics import once
from opslens.functions.lists import last_value_per_key
from opslens.functions.text import after_last
from opslens.functions.web import uri_path
from opslens.operators.graphs import connected_components
from opslens.operators.joins import lookup_join
from opslens.operators.screening import filter_accepted, with_rejection_reason
from opslens.operators.traffic import drop_probe_traffic
from opslens.workspace import materialize, materialize_measuring

_BASE64_PATTERN = rf"^[{ascii_letters}{digits}+/]+={{0,2}}\z"

# A header is split at the last ": " that has text on both sides.
_HEADER_PATTERN = r"(?dm)^(.+): (.+)"

# Captures the first non-empty target after "GET " on each line. The last matching line is used.
_GET_TARGET_PATTERN = r"(?d)GET ([^ \n]+).*"


def capture_screen(lines: DataFrame) -> DataFrame:
    """Validate lines and add the decoded ``request``, replacing invalid UTF-8 with U+FFFD."""
    payload = col("payload")
    request = col("request")
    is_base64 = (length(payload) % 4 == 0) & payload.rlike(_BASE64_PATTERN)
    text = when(is_base64, make_valid_utf8(unbase64(payload).cast("string")))
    decoded = lines.withColumn("payload", after_last("line", " ")).withColumn(
        "request", once(text)
    )
    reason = when(payload == "", "no_payload").otherwise("bad_base64")
    return with_rejection_reason(decoded, request.isNotNull(), reason).drop("payload")


def capture_decode(lines: DataFrame, contains: str | None = None) -> DataFrame:
    """Return decoded lines, optionally filtered by a case-sensitive substring of the request."""
    decoded = filter_accepted(capture_screen(lines))
    return decoded.where(col("request").contains(contains)) if contains else decoded


def header_value(name: str) -> Column:
    """Return a header's last value in ``request``, or null. The name is case-sensitive."""
    return _last_match(rf"(?d)\n\Q{name}\E: (?!.*: .)(.+)")


def parse_headers(allowlist: Sequence[str] | None = None) -> Column:
    """Map each header in ``request`` to its last value, sorted by name.

    A non-empty ``allowlist`` restricts the result to those headers.
    """
    if allowlist:
        names = sorted(set(allowlist))
        headers = map_from_arrays(lit(names), array(*map(header_value, names)))
        return map_filter(headers, lambda _, value: value.isNotNull())
    names, values = (
        regexp_extract_all(_rows(), lit(_HEADER_PATTERN), group) for group in (1, 2)
    )
    return last_value_per_key(arrays_zip(names.alias("key"), values.alias("value")))


def with_request_fields(
    decoded: DataFrame,
    target_host: str | None = None,
    header_allow: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``get_target``, ``uri`` and ``headers``, plus a replay ``url`` if a target host is given.

    ``uri`` is the GET target without any leading ``/?`` and with other ``/?`` shortened to ``?``.
    Both ``get_target`` and ``uri`` are null for non-GET requests.
    """
    get_target = col("get_target")
    bare_target = col("bare_target")
    requests = (
        decoded.withColumn("get_target", once(_last_match(_GET_TARGET_PATTERN)))
        .withColumn(
            "bare_target", regexp_replace(get_target, r"(?s)^(?:/\?(?=.))++", "")
        )
        .withColumn("uri", replace(bare_target, lit("/?"), lit("?")))
        .withColumn("headers", parse_headers(header_allow))
    )
    if target_host:
        prefix = when(bare_target == get_target, "").otherwise("/?")
        requests = requests.withColumn(
            "url", concat(lit(f"http://{target_host}"), prefix, "uri")
        )
    return requests.drop("bare_target")


def is_get() -> Column:
    """Return true for replayable GET requests in the output of :func:`with_request_fields`."""
    return col("get_target").isNotNull()


def capture_requests(
    decoded: DataFrame,
    target_host: str | None = None,
    header_allow: Sequence[str] | None = None,
) -> DataFrame:
    """Return the GET requests with the columns added by :func:`with_request_fields`."""
    return with_request_fields(decoded, target_host, header_allow).where(is_get())


def replay_coverage(decoded: DataFrame, log: DataFrame) -> DataFrame:
    """Compare each path's share of logged non-probe GETs with its share of captured GETs."""
    non_probe_gets = drop_probe_traffic(log.where(col("http_method") == "GET"))
    logged = non_probe_gets.select("uri", lit("logged").alias("side"))
    captured = capture_requests(decoded).select("get_target", lit("captured"))
    sides = ("logged", "captured")
    counts = (
        logged.union(captured)
        .groupBy(uri_path("uri").alias("uri_path"))
        .agg(*(count_if(col("side") == side).alias(side) for side in sides))
    )
    path_counts, (total_logged, total_captured) = materialize_measuring(
        counts, *map(F.sum, sides)
    )
    return path_counts.withColumns(
        {
            "logged_share": col("logged") / (total_logged or 1),
            "captured_share": col("captured") / (total_captured or 1),
        }
    )


def replay_groups(decoded: DataFrame) -> DataFrame:
    """Group client IPs into connected components based on shared cookies.

    No session spans two groups, so each can be replayed independently. Each IP is linked only to
    the minimum IP with the same cookie, keeping the edge count linear rather than quadratic for
    widely shared cookies.
    """
    client_ip = header_value("X-Forwarded-For")
    cookie = header_value("Cookie")
    pair_counts = decoded.groupBy(
        client_ip.alias("client_ip"), cookie.alias("cookie")
    ).count()
    with_ip = materialize(pair_counts).where(col("client_ip").isNotNull())
    with_cookie = with_ip.where(col("cookie").isNotNull())
    shared_cookies = (
        with_cookie.groupBy("cookie")
        .agg(F.min("client_ip").alias("target"), count("*").alias("addresses"))
        .where(col("addresses") > 1)
    )
    edges = lookup_join(with_cookie, shared_cookies, "cookie").select(
        col("client_ip").alias("source"), "target"
    )
    members = materialize(
        with_ip.groupBy("client_ip")
        .agg(F.sum("count").alias("requests"))
        .join(
            connected_components(edges).toDF("client_ip", "component"),
            "client_ip",
            "left",
        )
        .select(
            "client_ip",
            coalesce("component", "client_ip").alias("group_ip"),
            "requests",
        )
    )
    group_sizes = members.groupBy("group_ip").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, "group_ip").select(
        "client_ip", "group_ip", "group_size", "requests"
    )


def _last_match(pattern: str) -> Column:
    return try_element_at(regexp_extract_all(_rows(), lit(pattern)), lit(-1))


def _rows() -> Column:
    """Return ``request`` wrapped in newlines, with CRLF normalized to LF."""
    return replace(concat(lit("\n"), "request", lit("\n")), lit("\r\n"), lit("\n"))
