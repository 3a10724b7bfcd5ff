"""Shared query inputs, each paired with its equivalent DuckDB subquery."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from opslens.operators.captures import capture_decode
from opslens.operators.cdn_parsing import cdn_requests
from opslens.operators.lb_parsing import lb_requests
from opslens.operators.snapshots import KINDS, current_items
from opslens.sources.datasets import read_dataset, read_raw_text

# The time at which the snapshots in a data directory were taken.
SNAPSHOT_TIME = datetime(2024, 3, 31, 12, tzinfo=UTC)
SNAPSHOT_SECONDS = int(SNAPSHOT_TIME.timestamp())

IS_REAL_TRAFFIC = (
    "NOT (lower(user_agent) LIKE 'pingdom%' OR lower(rtrim(user_agent, ' ')) = 'zmeu')"
)

TIME_PARTS = """
    coalesce(year(requested_at), 1)::INT AS log_year,
    coalesce(month(requested_at), 1)::INT AS log_month,
    coalesce(day(requested_at), 1)::INT AS log_day,
    coalesce(hour(requested_at), 0)::INT AS log_hour
"""


def read_lb_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored load-balancer request table."""
    return read_dataset(spark, data_dir, "lb_log")


def with_lb_keys_sql(table: str) -> str:
    """Build SQL that adds all derived grouping keys to a request table."""
    return f"""(
        SELECT *,
            concat_ws('-', log_year, log_month, log_day) AS log_date,
            regexp_extract(user_agent, '^[^ (]*') AS short_agent,
            split_part(user_agent, ' (', 1) AS agent_family,
            split_part(uri, '?', 1) AS uri_path,
            regexp_extract(replace(uri, '//', '/'), '^[^/?]*(/[^/?]*)?') AS root_uri,
            regexp_extract(replace(uri, '//', '/'), '^[^/?]*(/[^/?]*){{0,2}}') AS short_uri
        FROM {table}
    )"""


def read_lb_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse raw load-balancer logs, dropping malformed lines."""
    return lb_requests(read_raw_text(spark, data_dir, "lb_lines"))


# A single regex that matches a well-formed load-balancer log line.
LB_PATTERN = (
    r"^([^ ]*) [^ ]* ([^ ]*):\d* ([^ ]*[:-]\d*) [-.\d]* ([-.\d]*) [-.\d]* "
    r'([-\d]*) ([-\d]*) [-\d]* ([-\d]*) "([^ ]*) ([^ ]*) (?:- |[^ ]*)" "([^"]*)" '
    r"[-A-Z\d]+ [-.A-Za-z\d]*$"
)

LB_REQUESTS = rf"""(
    WITH matched AS (
        SELECT *, regexp_extract(line, '{LB_PATTERN}', ['time', 'client', 'backend', 'seconds',
            'lb_status', 'backend_status', 'bytes', 'method', 'url', 'agent']) AS f
        FROM lb_lines WHERE regexp_matches(line, '{LB_PATTERN}')
    ), urls AS (
        SELECT *, regexp_extract(f.url,
            '^(?:([A-Za-z][-+.A-Za-z\d]*)://(?:[^/?#]*@)?(\[[^/?#]*\]|[^/?#]*?)(?::([^:/?#]*))?'
            || '(/[^?#]*)?|([^?#]*))(\?[^#]*)?(?:#.*)?$',
            ['scheme', 'host', 'port', 'path', 'bare_path', 'query']) AS u
        FROM matched
    ), judged AS (
        SELECT *, u.path || u.bare_path AS path, regexp_matches(u.port, '\D')
            OR contains(regexp_replace(path, '%[[:xdigit:]]{{2}}', '', 'g'), '%') AS bad
        FROM urls
    )
    SELECT balancer, source_file, delivered_at, line,
        CASE WHEN regexp_full_match(f.time, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{{6}}Z')
            THEN try_cast(f.time AS TIMESTAMP) END AS requested_at,
        f.client AS source_ip, f.backend AS backend,
        if(f.seconds LIKE '%-%', NULL, try_cast(f.seconds AS DOUBLE)) AS backend_seconds,
        f.lb_status AS lb_status, f.backend_status AS backend_status,
        if(f.bytes LIKE '%-%', 0, coalesce(try_cast(f.bytes AS BIGINT), 0)) AS bytes_sent,
        f.method AS http_method, f.agent AS user_agent,
        if(bad, '', lower(u.scheme)) AS scheme,
        if(bad, '', trim(u.host, '[]')) AS domain_name,
        if(bad, '', if(path = '', '/', path) || u.query) AS uri
    FROM judged
)"""


def _truncate_to_511_bytes_sql(column: str) -> str:
    prefix = f"left({column}, len([n FOR n IN range(1, 512) IF strlen(left({column}, n)) < 512]))"
    return f"if(strlen({column}) < 512, {column}, {prefix} || if(strlen({prefix}) < 511, chr(65533), ''))"


LB_LOADED = f"""(
    SELECT {TIME_PARTS}, source_ip, http_method, domain_name, scheme,
        {_truncate_to_511_bytes_sql("uri")} AS uri, {_truncate_to_511_bytes_sql("user_agent")} AS user_agent,
        lb_status, backend_status
    FROM {LB_REQUESTS}
)"""


def read_cdn_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse raw CDN logs, dropping malformed lines."""
    return cdn_requests(read_raw_text(spark, data_dir, "cdn_lines"))


# A single regex that matches a well-formed CDN log line. Intended for a non-backtracking engine.
CDN_PATTERN = (
    r"^<\d+>([^ ]*)[ \t][^ \t]+[ \t]s3//[\w|-]+\[\d+\]:[ \t]([-.\d]*)[ \t].*\[.*\][ \t]"
    r'"\w+[ \t]/([\w|]+)/(.+[_/](\d+x\d+|index|subtitles).*)[ \t]HTTP/[\d.]+"[ \t]'
    r'(\d{3})?[ \t](\d+|"-*")[ \t]".*"[ \t]"([^"]*)"[ \t]*([^ \t]*)'
)

CDN_REQUESTS = rf"""(
    SELECT source_file,
        CASE WHEN regexp_full_match(f.time, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
            THEN try_cast(f.time AS TIMESTAMP) END AS requested_at,
        f.client AS client_ip, f.version AS hls_version,
        f.version || '/' || split_part(f.rest, '/', 1) AS title, f.bitrate AS bitrate,
        f.status AS status, coalesce(try_cast(f.bytes AS BIGINT), 0) AS bytes_sent,
        f.agent AS user_agent, f.cache AS cache_result
    FROM (
        SELECT source_file, regexp_extract(line, '{CDN_PATTERN}',
            ['time', 'client', 'version', 'rest', 'bitrate', 'status', 'bytes', 'agent', 'cache']
        ) AS f
        FROM cdn_lines WHERE regexp_matches(line, '{CDN_PATTERN}')
    )
)"""

CDN_LOADED = f"""(
    SELECT {TIME_PARTS}, bytes_sent, hls_version, bitrate, status, user_agent FROM {CDN_REQUESTS}
)"""


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read captured requests, dropping those that fail to decode."""
    return capture_decode(read_raw_text(spark, data_dir, "capture_lines"))


IS_VALID_BASE64 = """regexp_full_match(
    split_part(line, ' ', -1),
    '([[:alnum:]+/]{4})*([[:alnum:]+/]{4}|[[:alnum:]+/]{3}=|[[:alnum:]+/]{2}==)'
)"""

# Matches one hex-encoded UTF-8 sequence, complete or truncated, or any other single byte.
_UTF8_SEQUENCE_PATTERN = (
    "[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?"
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|.."
)

CAPTURES = rf"""(
    WITH decoded AS (
        SELECT source_file, array_to_string(list_transform(
            regexp_extract_all(hex(try(from_base64(split_part(line, ' ', -1)))), '{_UTF8_SEQUENCE_PATTERN}'),
            lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))
        ), '') AS request
        FROM capture_lines WHERE {IS_VALID_BASE64}
    ), by_row AS (
        SELECT *, [regexp_replace(r, '\r$', '') FOR r IN string_split(request, chr(10))] AS all_rows
        FROM decoded
    ), parsed AS (
        SELECT source_file, request,
            [regexp_extract(r, 'GET ([^ ]+)', 1) FOR r IN all_rows
                IF regexp_matches(r, 'GET [^ ]')][-1] AS get_target,
            [regexp_extract(r, '^(.+): (.+)$', ['name', 'value']) FOR r IN all_rows
                IF regexp_matches(r, '.: .')] AS headers
        FROM by_row
    )
    SELECT *, regexp_extract(get_target, '^(?:/\?)*(.+)', 1) AS bare_target,
        replace(bare_target, '/?', '?') AS uri,
        [h.value FOR h IN headers IF h.name = 'Cookie'][-1] AS cookie,
        [h.value FOR h IN headers IF h.name = 'X-Forwarded-Host'][-1] AS forwarded_host,
        [h.value FOR h IN headers IF h.name = 'X-Forwarded-For'][-1] AS client_ip
    FROM parsed
)"""


def read_items(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the latest version of each item for the given API document kind."""
    return current_items(read_dataset(spark, data_dir, "api_docs"), kind)


# Types of the non-string fields, in DuckDB's JSON structure notation.
_JSON_FIELD_TYPES = {
    "groups": ["VARCHAR"],
    "private": "BOOLEAN",
    "rdata": ["VARCHAR"],
    "rules": [
        {
            "protocol": "VARCHAR",
            "to_port": "INT",
            "ipv4": ["VARCHAR"],
            "ipv6": ["VARCHAR"],
            "groups": ["VARCHAR"],
        }
    ],
    "tags": [{"key": "VARCHAR", "value": "VARCHAR"}],
    "team_id": "BIGINT",
    "topics": ["VARCHAR"],
    "ttl": "BIGINT",
}


def valid_documents_sql(kind: str) -> str:
    """Build SQL that selects the valid documents of a kind and adds each item's ``current_seq``."""
    schema = json.dumps(
        {name: _JSON_FIELD_TYPES.get(name, "VARCHAR") for name in KINDS[kind].members}
    )
    key_columns = KINDS[kind].identity
    return f"""(
        SELECT *, max(doc_seq) OVER (PARTITION BY {", ".join(key_columns)}) AS current_seq
        FROM (
            SELECT doc_seq, doc_kind,
                unnest(from_json(if(json_valid(body), body, '{{}}'), '{schema}'))
            FROM api_docs WHERE doc_kind = '{kind}'
        )
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key_columns)}
    )"""


def items(kind: str) -> str:
    """Build SQL that selects the latest version of each item of the given kind."""
    return f"(FROM {valid_documents_sql(kind)} WHERE doc_seq = current_seq)"


LIVE_HOSTS = f"""(
    SELECT host.*, EXISTS (
        FROM {items("monitor_client")} AS client
        WHERE coalesce(client.zone, 'unknown') = host.zone
            AND coalesce(client.instance_id, client.name) = host.instance_id
    ) AS monitored
    FROM {items("instance")} AS host WHERE state IN ('pending', 'running', 'stopping', 'stopped')
)"""


def sessionize_sql(events: str, partition_keys: str) -> str:
    """Build SQL that adds a ``session_no``, incremented after each gap of over 30 minutes."""
    return f"""(
        SELECT *, sum(opens) OVER (PARTITION BY {partition_keys} ORDER BY requested_at) AS session_no
        FROM (
            SELECT *, coalesce(requested_at > lag(requested_at) OVER (
                PARTITION BY {partition_keys} ORDER BY requested_at
            ) + INTERVAL 30 MINUTE, true)::INT AS opens
            FROM {events} WHERE requested_at IS NOT NULL
        )
    )"""


def time_bucket_sql(timestamp_col: str, bucket_seconds: int) -> str:
    """Build SQL that floors a timestamp to the start of its UTC time bucket."""
    return f"make_timestamp(epoch_us({timestamp_col}) // {bucket_seconds}000000 * {bucket_seconds}000000)"
