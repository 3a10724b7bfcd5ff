"""Streaming jobs for CDN logs and captured requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opslens.functions.times import time_bucket_index, utc_date
from opslens.operators.captures import (
    capture_screen,
    header_value,
    is_get,
    with_request_fields,
)
from opslens.operators.cdn_parsing import to_table_schema, cdn_requests, cdn_screen
from opslens.operators.sessions import SESSION_GAP_S, span_bounds, with_session_start
from opslens.operators.traffic import drop_probe_traffic, filter_valid_timestamps
from opslens.schemas import CDN_LOG_SCHEMA
from opslens.sinks.deltas import DeltaLog
from opslens.sinks.partitions import upsert_by_keys
from opslens.streaming.inbox import Inbox, WatchedJob
from opslens.streaming.runner import (
    make_append_writer,
    apply_watermark,
    make_merge_writer,
    start_job,
)

BITRATE_WINDOWS_SCHEMA = (
    "window_start timestamp, bitrate string, total_bytes bigint, requests bigint"
)
REPLAY_QUEUE_SCHEMA = (
    "source_file string, forwarded_host string, uri string, cookie string"
)

_VIEWER_KEY_COLUMNS = ["client_ip", "user_agent"]
_SPANS_SCHEMA = """
    client_ip string, user_agent string, first_at timestamp, last_at timestamp, requests bigint,
    total_bytes bigint
"""


def ingest_cdn_logs(
    spark: SparkSession,
    inbox_path: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery | WatchedJob:
    """Append valid lines from new gzip files to a usage table, and rejected lines to a side output.

    Truncated files, such as uploads in progress, are skipped until they are complete.
    """
    write_batch = make_append_writer(folder, StructType.fromDDL(CDN_LOG_SCHEMA).names)

    def start_query(lines: DataFrame) -> StreamingQuery:
        return start_job(
            to_table_schema(cdn_screen(lines)), folder, "append", write_batch, every
        )

    return Inbox(spark, inbox_path, folder, files_per_batch, gzip=True).feed(
        start_query, every
    )


def track_bitrate_usage(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    late_limit: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Aggregate bytes served per bitrate over one-hour windows that slide every 15 minutes."""
    requests_df = filter_valid_timestamps(
        drop_probe_traffic(cdn_requests(lines), ok_only=True)
    )
    usage_df = (
        apply_watermark(requests_df, "requested_at", late_limit)
        .groupBy(window("requested_at", "1 hour", "15 minutes"), "bitrate")
        .agg(F.sum("bytes_sent").alias("total_bytes"), count("*").alias("requests"))
        .withColumns(
            {"window_start": col("window.start"), "day": utc_date("window.start")}
        )
        .drop("window")
    )
    write_batch = make_merge_writer(
        folder, "day", upsert_by_keys(["window_start", "bitrate"])
    )
    return start_job(usage_df, folder, "update", write_batch, every, state_partitions)


def track_viewer_sessions(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize non-probe requests by viewer. Read the result with :func:`read_viewer_sessions`.

    Spark's session windows drop rows behind the watermark. Here each batch appends its spans, which
    are merged on read, so an arbitrarily late row can still merge two sessions.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_bucket = time_bucket_index("requested_at", SESSION_GAP_S).alias("slot")
        spans = batch_df.groupBy(*_VIEWER_KEY_COLUMNS, time_bucket).agg(
            *span_bounds("requested_at"),
            count("*").alias("requests"),
            F.sum("bytes_sent").alias("total_bytes"),
        )
        _open_span_log(batch_df.sparkSession, folder).absorb(spans, batch_id)

    requests_df = filter_valid_timestamps(drop_probe_traffic(cdn_requests(lines)))
    projected_df = requests_df.select(
        *_VIEWER_KEY_COLUMNS, "requested_at", "bytes_sent"
    )
    return start_job(projected_df, folder, "append", write_batch, every)


def read_viewer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all viewer sessions recorded so far."""
    sessions_df = _open_span_log(spark, folder).read()
    return sessions_df.withColumnsRenamed(
        {"first_at": "session_start", "last_at": "session_end"}
    )


def queue_captures(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append captured GET requests to a replay queue, and undecodable lines to a side output."""
    requests_df = with_request_fields(capture_screen(lines)).where(
        is_get() | col("reason").isNotNull()
    )
    replay_df = requests_df.withColumns(
        {
            "forwarded_host": header_value("X-Forwarded-Host"),
            "cookie": header_value("Cookie"),
        }
    )
    write_batch = make_append_writer(
        folder, StructType.fromDDL(REPLAY_QUEUE_SCHEMA).names
    )
    return start_job(replay_df, folder, "append", write_batch, every)


def _open_span_log(spark: SparkSession, folder: str) -> DeltaLog:
    return DeltaLog(spark, f"{folder}/table", _SPANS_SCHEMA, _merge_spans)


def _merge_spans(spans: DataFrame) -> DataFrame:
    return (
        with_session_start(spans, _VIEWER_KEY_COLUMNS, SESSION_GAP_S)
        .groupBy(*_VIEWER_KEY_COLUMNS, "session_start")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("requests").alias("requests"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .withColumnRenamed("session_start", "first_at")
    )
