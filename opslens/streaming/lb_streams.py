"""Streaming jobs for load balancer logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    current_timestamp,
    desc,
    lit,
    sha2,
    unhex,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opslens.functions.times import (
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from opslens.functions.web import is_client_error, is_server_error
from opslens.operators.lb_parsing import to_table_schema, lb_requests, lb_screen
from opslens.operators.lb_reports import TOP_K
from opslens.operators.ordering import top_per_group
from opslens.operators.traffic import drop_probe_traffic, filter_valid_timestamps
from opslens.schemas import LB_LOG_SCHEMA
from opslens.sinks.partitions import upsert_by_keys
from opslens.streaming.inbox import Inbox, WatchedJob
from opslens.streaming.runner import (
    make_append_writer,
    apply_watermark,
    make_merge_writer,
    read_result,
    start_job,
)

STATUS_WINDOW_S = 5 * MINUTE

STATUS_WINDOWS_SCHEMA = """
    balancer string, window_start timestamp, requests bigint, client_errors bigint,
    server_errors bigint
"""
TOP_CLIENTS_SCHEMA = "log_date date, row_no int, source_ip string, requests bigint"


def ingest_lb_logs(
    spark: SparkSession,
    inbox_path: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery | WatchedJob:
    """Append valid lines from new files to a table, and rejected lines to a side output.

    Each file is ingested once, regardless of name or age. Read results with :func:`read_ingested`.
    """
    write_batch = make_append_writer(folder, StructType.fromDDL(LB_LOG_SCHEMA).names)

    def start_query(lines: DataFrame) -> StreamingQuery:
        return start_job(
            to_table_schema(lb_screen(lines)), folder, "append", write_batch, every
        )

    return Inbox(spark, inbox_path, folder, files_per_batch).feed(start_query, every)


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests ingested so far by the job in ``folder``."""
    return read_result(spark, folder, LB_LOG_SCHEMA)


def track_status_windows(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    late_limit: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count deduplicated non-probe requests and errors per balancer and five-minute window.

    Lines are tracked by SHA-256 digest to keep the state small. Deduplication uses an aggregation
    because ``dropDuplicates`` would shuffle every copy of a heavily duplicated line to one task.
    A line is new if it has not appeared in an earlier batch.
    """
    key_cols = ["balancer", "window_start", "day"]
    count_cols = ["requests", "client_errors", "server_errors"]

    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*key_cols)
            .agg(*(F.sum(c).alias(c) for c in count_cols))
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_start = time_bucket_start(
            time_bucket_index("requested_at", STATUS_WINDOW_S), STATUS_WINDOW_S
        )
        counts_df = (
            batch_df.where("is_new")
            .withColumns(
                {"window_start": window_start, "day": utc_date("requested_at")}
            )
            .groupBy(*key_cols)
            .agg(
                count("*").alias("requests"),
                count_if(is_client_error("lb_status")).alias("client_errors"),
                count_if(is_server_error("lb_status")).alias("server_errors"),
            )
        )
        make_merge_writer(folder, "day", merge_counts)(counts_df, batch_id)

    requests_df = filter_valid_timestamps(
        drop_probe_traffic(lb_requests(lines))
    ).withColumns(
        {"digest": unhex(sha2("line", 256)), "batch_time": current_timestamp()}
    )
    deduplicated_df = (
        apply_watermark(requests_df, "requested_at", late_limit)
        .groupBy("balancer", "requested_at", "lb_status", "digest")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return start_job(
        deduplicated_df, folder, "update", write_batch, every, state_partitions
    )


def track_top_clients(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    late_limit: str | None = None,
    state_partitions: int | None = None,
    k: int = TOP_K,
) -> StreamingQuery:
    """Maintain the daily top ``k`` clients by request count, excluding probe traffic.

    Counts only increase, so only the current top clients and those with updated counts need ranking.
    """
    requests_df = filter_valid_timestamps(drop_probe_traffic(lb_requests(lines)))
    counts_df = (
        apply_watermark(requests_df, "requested_at", late_limit)
        .groupBy(window("requested_at", "1 day"), "source_ip")
        .agg(count("*").alias("requests"))
        .select(
            utc_date("window.start").alias("log_date"),
            lit(None).cast("int").alias("row_no"),
            "source_ip",
            "requests",
        )
    )

    def rerank(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        candidates_df = upsert_by_keys(["log_date", "source_ip"])(
            existing_df, updates_df
        )
        return top_per_group(
            candidates_df, ["log_date"], [desc("requests"), "source_ip"], k
        )

    write_batch = make_merge_writer(folder, "log_date", rerank)
    return start_job(counts_df, folder, "update", write_batch, every, state_partitions)
