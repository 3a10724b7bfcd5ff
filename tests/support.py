"""Helpers for building inputs and comparing results."""

import base64
import csv
import gzip
import io
import math
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Disable auto-broadcast and partition coalescing so small inputs shuffle and join like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples with UTC timestamps, preserving the DataFrame's order."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sort_rows(collect_in_order(df, *columns))


def sort_rows(records) -> list[tuple]:
    return sorted(records, key=_sort_key)


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view per Parquet dataset in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return sort_rows(_to_tuples(database(data_dir).cursor().sql(sql).to_arrow_table()))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the DuckDB result, allowing for rounding in doubles."""
    table = database(data_dir).cursor().sql(sql).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(table.schema).simpleString()
    actual = rows(df)
    expected = sort_rows(_to_tuples(table))
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if not all(map(_is_close, actual_row, expected_row)):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def report_text(folder: Path) -> str:
    """Concatenate a report's part files in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def report_records(folder: Path) -> list[list[str]]:
    return list(csv.reader(io.StringIO(report_text(folder), newline="")))


def csv_table(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and sorted rows of a flat CSV whose part files each repeat the header."""
    header, *records = report_records(folder)
    return header, sorted(record for record in records if record != header)


def write_log(path: Path, *lines: str, compress: bool = False) -> None:
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if compress else content)


def file_states(folder: Path, pattern: str = "*") -> dict[str, tuple[int, int]]:
    """Return the inode and mtime of each matching file under `folder`, to detect rewrites."""
    files = (
        (path, path.stat()) for path in Path(folder).rglob(pattern) if path.is_file()
    )
    return {
        str(path.relative_to(folder)): (s.st_ino, s.st_mtime_ns) for path, s in files
    }


class SimulatedCrash(Exception):
    """Raised to simulate a process crashing mid-job."""


def stop(*_) -> None:
    raise SimulatedCrash


# The log lines below are synthetic, with client IPs from ranges reserved for documentation.


def lb_line(
    time="2024-01-05T07:08:09.123456Z",
    client="192.0.2.1:4000",
    backend="10.0.0.1:80",
    seconds="0.02",
    statuses="200 200",
    sent="512",
    url="https://shop.example.com:443/api/v1/items?id=7",
    request=None,
    agent="Mozilla/5.0 (X11; Linux)",
    ending="AES128-SHA TLSv1.2",
) -> str:
    request = f"GET {url} HTTP/1.1" if request is None else request
    return (
        f"{time} edge {client} {backend} 0.001 {seconds} 0.001 {statuses} 0 {sent} "
        f'"{request}" "{agent}" {ending}'
    )


def cdn_line(
    time="2024-01-05T07:08:09Z",
    client="192.0.2.1",
    path="/v4/show/ep1_1280x720_003.ts",
    status="200",
    size="4096",
    referer="-",
    agent="Player/1.0",
) -> str:
    return (
        f'<134>{time} cache-1 s3//video-logs[42]: {client} "-" "-" [05/Jan/2024:07:08:09 +0000] '
        f'"GET {path} HTTP/1.1" {status} {size} "{referer}" "{agent}"'
    )


def capture_line(request: str | bytes) -> str:
    raw = request.encode() if isinstance(request, str) else request
    return f"<134>2024-01-05T07:08:09Z cache-1 capture[7]: {base64.b64encode(raw).decode()}"


def lb_row(**overrides) -> tuple:
    """Build a load balancer log row from default values and the given overrides."""
    defaults = {
        "log_year": 2024,
        "log_month": 3,
        "log_day": 5,
        "log_hour": 7,
        "source_ip": "192.0.2.1",
        "http_method": "GET",
        "domain_name": "shop.example.com",
        "scheme": "https",
        "uri": "/",
        "user_agent": "Mozilla/5.0 (X11)",
        "lb_status": "200",
        "backend_status": "200",
    }
    return tuple((defaults | overrides).values())


def create_lines_df(spark, lines) -> DataFrame:
    """Build a DataFrame of indexed log lines from a single load balancer and source file."""
    return spark.createDataFrame(
        [(index, "edge", "a.log", line) for index, line in enumerate(lines)],
        "place int, balancer string, source_file string, line string",
    )


def _to_tuples(table) -> list[tuple]:
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value


def _sort_key(value):
    if value is None:
        return (0,)
    return (
        1,
        tuple(map(_sort_key, value)) if isinstance(value, list | tuple) else value,
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
