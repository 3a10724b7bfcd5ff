"""Parse syslog lines from a video CDN. A well-formed line starts with::

    <digits>time host s3//name[digits]: client anything[anything]
    "method /version/rest HTTP/number" status bytes "referer" "agent"

A tab may replace any space, and ``rest`` must contain a bitrate token. ``anything``, ``rest`` and
``referer`` are free text, matched greedily. A single regex with that many wildcards backtracks in
polynomial time on near matches, and the input is client-controlled. Standard lines are therefore
split on fixed delimiters, and the few others are parsed right to left in four linear-time steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    instr,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import StructType

from opslens.functions.basics import once
from opslens.functions.text import after_last, before, parse_long_or_zero, last_quoted
from opslens.functions.times import log_time_parts, parse_utc_timestamp
from opslens.operators.screening import filter_accepted, with_rejection_reason
from opslens.schemas import CDN_LOG_SCHEMA

# Bitrate token that follows "_" or "/" in a path: a resolution, a playlist or subtitles.
_BITRATE = r"\d+x\d+|index|subtitles"

_SEPARATOR = r"[ \t]"
_LOG_NAME = r"s3//[\w|-]+\[\d+\]:"
_CLIENT = r"[-.\d]*"
_VERSION = r"/[\w|]+/"
_PROTOCOL = r'HTTP/[\d.]+"'
_BYTES = r'\d+|"-*"'
_LINE_PREFIX = rf"<\d+>([^ \n]*){_SEPARATOR}[^ \t\n]+{_SEPARATOR}{_LOG_NAME}{_SEPARATOR}({_CLIENT}){_SEPARATOR}"

# A line in the common log format is unambiguous if it has no stray quotes from the path onward.
_STANDARD_LINE = (
    rf"^<\d+>[^ ]* [^ \t]+ {_LOG_NAME} {_CLIENT} [^ ]* [^ ]* \[[^ ]* [^ ]*\] "
    rf'"\w+ {_VERSION}(?=[^ ]+[_/](?:{_BITRATE}))[^ "]+ {_PROTOCOL} '
    rf'(?:\d{{3}})? (?:{_BYTES}) "[^"]*" "[^"]*"[^"]*\z'
)

# Token index of each field when a standard line is split on spaces.
_FIELD_POSITIONS = {"client": 3, "path": 9, "status": 11, "bytes": 12}

# Each step finds the last occurrence of a delimiter in the first line and moves the captured fields
# to separate lines. The result has seven lines only if every step matched.
_REWRITE_STEPS = (
    (rf'(.*)"{_SEPARATOR}"([^"]*)"(.*)', "$1\n$2\n$3"),
    (
        rf'(.*){_SEPARATOR}{_PROTOCOL}{_SEPARATOR}(\d{{3}})?{_SEPARATOR}({_BYTES}){_SEPARATOR}".*',
        "$1\n$2\n$3",
    ),
    (rf"(.*)([_/](?:{_BITRATE}))", "$1\n$2"),
    (
        rf'{_LINE_PREFIX}[^\[\n]*\[.*\]{_SEPARATOR}"\w+{_SEPARATOR}({_VERSION}.+)\n',
        "$1\n$2\n$3",
    ),
)
_PARSED_FIELDS = ("time", "client", "path", "status", "bytes", "agent", "trailer")


def cdn_screen(lines: DataFrame) -> DataFrame:
    """Validate lines and add their parsed fields.

    ``requested_at`` is null if the timestamp is invalid. ``cache_result`` is the first token after
    the user agent, or empty if there is none.
    """
    line = col("line")
    tokens = col("words")
    fallback_fields = col("rows")
    is_standard = ~line.contains("\t") & line.rlike(_STANDARD_LINE)
    tokenized = lines.withColumn("words", once(when(is_standard, split(line, " ", 14))))
    with_fallback = tokenized.withColumn(
        "rows", once(when(tokens.isNull(), _evaluate_in_stages(line)))
    )

    def extract_field(name: str, standard_expr: Column | None = None) -> Column:
        value = (
            tokens[_FIELD_POSITIONS[name]] if standard_expr is None else standard_expr
        )
        return when(
            tokens.isNull(), get(fallback_fields, _PARSED_FIELDS.index(name))
        ).otherwise(value)

    raw_timestamp = extract_field("time", substr(tokens[0], instr(tokens[0], ">") + 1))
    path = extract_field("path")
    trailer = extract_field("trailer", after_last(line, '"'))
    relative_path = substr(path, lit(2))
    parsed = with_fallback.withColumns(
        {
            "requested_at": parse_utc_timestamp(raw_timestamp, r"(?:\.\d+)?"),
            "client_ip": extract_field("client"),
            "hls_version": before(relative_path, "/"),
            "title": before(relative_path, "/", 2),
            "bitrate": regexp_extract(path, rf"(?s)^.*[_/]({_BITRATE})", 1),
            "status": extract_field("status"),
            "bytes_sent": parse_long_or_zero(extract_field("bytes")),
            "user_agent": extract_field("agent", last_quoted(line)),
            "cache_result": regexp_extract(trailer, r"[^ \t]+", 0),
        }
    )
    is_well_formed = (
        tokens.isNotNull() | get(fallback_fields, len(_PARSED_FIELDS) - 1).isNotNull()
    )
    return with_rejection_reason(parsed, is_well_formed, lit("malformed")).drop(
        "words", "rows"
    )


def cdn_requests(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines with their parsed fields."""
    return filter_accepted(cdn_screen(lines))


def to_table_schema(requests: DataFrame) -> DataFrame:
    """Add the usage table's time columns to parsed requests."""
    with_timestamp = requests.withColumn("requested_at", once(col("requested_at")))
    return with_timestamp.withColumns(log_time_parts("requested_at"))


def cdn_parse(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into a usage table row, undated if its timestamp is invalid."""
    return to_table_schema(cdn_requests(lines)).select(
        *StructType.fromDDL(CDN_LOG_SCHEMA).names
    )


def _evaluate_in_stages(line: Column) -> Column:
    is_candidate = (
        line.contains("HTTP/") & ~line.contains("\n") & line.rlike(f"^{_LINE_PREFIX}")
    )
    rewritten = when(is_candidate, line)
    for pattern, replacement in _REWRITE_STEPS:
        rewritten = regexp_replace(rewritten, f"(?d)^{pattern}", replacement)
    return split(rewritten, "\n")
