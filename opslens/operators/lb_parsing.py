"""Parse load balancer access logs. A well-formed line has these single-space-delimited fields::

time name client:port backend t_request t_backend t_response lb_status backend_status
bytes_in bytes_out "method url protocol" "agent" cipher tls
"""

from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from opslens.functions.basics import once
from opslens.functions.text import (
    after_last,
    ascii_lower,
    before,
    before_last,
    truncate_to_bytes,
    parse_long_or_zero,
    last_quoted,
)
from opslens.functions.times import log_time_parts, parse_utc_timestamp
from opslens.operators.screening import filter_accepted, with_rejection_reason
from opslens.schemas import LB_LOG_SCHEMA

# URIs and user agents are truncated to this many bytes in the request table.
MAX_TEXT_BYTES = 511

# Java regex matches an enumerated character class with one table lookup; ranges need many checks.
_WORD = "[^ ]*"
_SECONDS = f"[-.{digits}]*"
_NUMBER = f"[-{digits}]*"

# Regex for each field, in log line order.
_FIELD_PATTERNS = {
    "time": _WORD,
    "name": _WORD,
    "client": rf"{_WORD}:\d*",
    "backend": rf"{_WORD}[:-]\d*",
    "t_request": _SECONDS,
    "t_backend": _SECONDS,
    "t_response": _SECONDS,
    "lb_status": _NUMBER,
    "backend_status": _NUMBER,
    "bytes_in": _NUMBER,
    "bytes_out": _NUMBER,
    "method": f'"{_WORD}',
    "url": _WORD,
    "protocol": f'(?:- |{_WORD})"',
    "agent": '"[^"]*"',
    "cipher": f"[-{ascii_uppercase}{digits}]+",
    "tls": f"[-.{ascii_letters}{digits}]*",
}
_LINE_PATTERN = "^" + " ".join(_FIELD_PATTERNS.values()) + r"\z"
_FIELD_INDEX = {name: index for index, name in enumerate(_FIELD_PATTERNS)}

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*://"


def lb_screen(lines: DataFrame) -> DataFrame:
    """Validate log lines and add their parsed, untruncated fields. Spark prunes unused fields.

    ``requested_at`` is null if the timestamp is invalid, ``backend_ip`` if there is no backend
    address, and ``backend_seconds`` if no backend served the request.
    """
    line = col("line")
    # Fields before the protocol cannot contain spaces, so a single split extracts them all.
    tokens = when(
        line.rlike(_LINE_PATTERN), split(line, " ", _FIELD_INDEX["protocol"] + 1)
    )
    tokenized = lines.withColumn("words", once(tokens))

    def get_field(name: str) -> Column:
        return col("words")[_FIELD_INDEX[name]]

    backend = get_field("backend")
    backend_seconds = get_field("t_backend")
    parsed = tokenized.withColumns(
        {
            "requested_at": parse_utc_timestamp(get_field("time"), r"\.\d{6}"),
            "source_ip": before_last(get_field("client"), ":"),
            "backend_ip": when(backend.contains(":"), before_last(backend, ":")),
            "backend_seconds": when(
                ~backend_seconds.contains("-"), backend_seconds.try_cast("double")
            ),
            "lb_status": get_field("lb_status"),
            "backend_status": get_field("backend_status"),
            "bytes_sent": parse_long_or_zero(get_field("bytes_out")),
            "http_method": substr(get_field("method"), lit(2)),
            "url": get_field("url"),
            "user_agent": last_quoted(line),
            "tls_version": after_last(line, " "),
        }
    )
    validated = with_rejection_reason(
        parsed, col("words").isNotNull(), lit("malformed")
    )
    return _with_url_parts(validated).drop("words")


def lb_requests(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines with their parsed fields."""
    return filter_accepted(lb_screen(lines))


def to_table_schema(requests: DataFrame) -> DataFrame:
    """Add the request table's date and time columns, and truncate the URI and user agent."""
    with_timestamp = requests.withColumn("requested_at", once(col("requested_at")))
    truncated_columns = {
        name: truncate_to_bytes(name, MAX_TEXT_BYTES) for name in ("uri", "user_agent")
    }
    return with_timestamp.withColumns(
        log_time_parts("requested_at") | truncated_columns
    )


def lb_parse(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into request table rows. Invalid timestamps produce undated rows."""
    return to_table_schema(lb_requests(lines)).select(
        *StructType.fromDDL(LB_LOG_SCHEMA).names
    )


def _with_url_parts(requests: DataFrame) -> DataFrame:
    """Split ``url`` into ``scheme``, ``domain_name`` and ``uri``; all are empty for an invalid URL.

    ``parse_url`` is too strict for real traffic: it rejects ``_`` in a host and ``{`` in a query.
    """
    url, origin, host, target = map(col, ("url", "_origin", "_host", "_target"))
    parsed = requests.withColumn(
        "_origin", regexp_extract(url, f"^{_SCHEME}[^/?#]*", 0)
    )
    parsed = parsed.withColumns(
        {
            "_host": substring_index(substring_index(origin, "/", -1), "@", -1),
            "_target": before(substr(url, length(origin) + 1), "#"),
        }
    )
    has_invalid_port = host.rlike(r":\d*[^\d:\]][^:\]]*\z")
    has_invalid_escape = target.contains("%") & before(target, "?").rlike(
        r"%(?!\p{XDigit}{2})"
    )
    url_parts = {
        "scheme": ascii_lower(before(origin, ":")),
        "domain_name": btrim(regexp_replace(host, r":\d*\z", ""), lit("[]")),
        "uri": when(before(target, "?") == "", concat(lit("/"), target)).otherwise(
            target
        ),
    }
    validated = parsed.withColumn("_bad", has_invalid_port | has_invalid_escape)
    url_columns = {
        name: when(col("_bad"), "").otherwise(part) for name, part in url_parts.items()
    }
    return validated.withColumns(url_columns).drop(
        "_origin", "_host", "_target", "_bad"
    )
