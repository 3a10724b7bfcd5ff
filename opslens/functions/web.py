"""Grouping keys and predicates for URIs, user agents and status codes."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, replace

from opslens.functions.basics import ColumnOrName, as_column
from opslens.functions.text import before

# User agents for bot traffic: an uptime monitor (matched by prefix) and a vulnerability scanner.
MONITOR_AGENT_PREFIX = "Pingdom"
SCANNER_AGENT = "ZmEu"


def is_known_scanner(user_agent: ColumnOrName) -> Column:
    """True for the scanner's user agent, ignoring case and trailing spaces."""
    return as_column(user_agent).rlike(rf"^(?i:{SCANNER_AGENT}) *\z")


def is_probe(user_agent: ColumnOrName) -> Column:
    """True for the uptime monitor and the scanner, ignoring case and trailing spaces."""
    return as_column(user_agent).rlike(
        rf"^(?i:{MONITOR_AGENT_PREFIX}|{SCANNER_AGENT} *\z)"
    )


def short_agent(user_agent: ColumnOrName) -> Column:
    """Extract the user agent's product token: the text before the first space or parenthesis."""
    return before(before(user_agent, " "), "(")


def agent_family(user_agent: ColumnOrName) -> Column:
    """Strip platform details from a user agent: ``My App/2 (x)`` becomes ``My App/2``."""
    return before(user_agent, " (")


def uri_path(uri: ColumnOrName) -> Column:
    """Return the URI without its query string."""
    return before(uri, "?")


def path_prefix(uri: ColumnOrName, num_segments: int) -> Column:
    """Return the leading path segments, after replacing ``//`` with ``/`` in a single pass."""
    return before(uri_path(replace(uri, lit("//"), lit("/"))), "/", num_segments + 1)


def query_parameter(uri: ColumnOrName, name: str) -> Column:
    """Extract the first value of a query parameter without decoding; null if absent or empty."""
    value = regexp_extract(uri, rf"(?s)^[^?]*\?(?:.*?&)??\Q{name}\E=([^&]*)", 1)
    return nullif(value, lit(""))


def is_client_error(status: ColumnOrName) -> Column:
    """True for 4xx statuses. Statuses are strings because ``-`` and empty values are valid."""
    return as_column(status).startswith("4")


def is_server_error(status: ColumnOrName) -> Column:
    """True for 5xx statuses."""
    return as_column(status).startswith("5")


def is_status_200(status: ColumnOrName) -> Column:
    """True for status 200, allowing surrounding whitespace, a plus sign and leading zeros."""
    return as_column(status).rlike(r"^\s*\+?0*200\s*\z")
