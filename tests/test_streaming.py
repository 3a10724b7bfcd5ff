"""Tests for streaming jobs with late data, duplicate rows and replayed micro-batches."""

import os
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from opslens import workspace
from opslens.plans.cell_table import CellTable
from opslens.schemas import CDN_LOG_SCHEMA, DATASET_SCHEMAS, LB_LOG_SCHEMA
from opslens.sources.datasets import stream_dataset
from opslens.streaming import cdn_streams, lb_streams, store_streams
from opslens.streaming.inbox import Inbox
from opslens.streaming.runner import read_result
from opslens.workspace import session_settings
from tests.support import capture_line, cdn_line, lb_line, rows, utc, write_log

ARRIVAL_TIME = utc("2024-02-01")


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def run_waves(spark, tmp_path):
    """Run a job after each input batch, deleting its last commit to force a replay on restart."""

    def run_batches(start_query, dataset, *batches):
        inbox = f"{tmp_path}/inbox"
        job_dir = tmp_path / "job"
        for batch in batches:
            spark.createDataFrame(batch, DATASET_SCHEMAS[dataset]).write.mode(
                "append"
            ).parquet(inbox)
            start_query(
                stream_dataset(spark, inbox, dataset), folder=str(job_dir)
            ).awaitTermination()
            delete_last_commit(job_dir)
        return str(job_dir)

    return run_batches


def delete_last_commit(job_dir):
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def lb(time, **fields):
    return (
        "edge",
        "a.log",
        ARRIVAL_TIME,
        lb_line(time=f"2024-01-{time}:00.000000Z", **fields),
    )


def cdn(time):
    return ("a.log", ARRIVAL_TIME, cdn_line(time=f"2024-01-{time}:00Z", size=10))


def test_ingest_loads_lines_exactly_once(spark, tmp_path):
    job_dir = tmp_path / "job"
    file_groups = ["a/1.log", "a/07:00.log"], ["b/2.log", "b/_2.log"]
    for file_group in file_groups:
        for name in file_group:
            write_log(tmp_path / "inbox" / name, lb_line(), lb_line(), "junk")
        job = lb_streams.ingest_lb_logs(
            spark, f"{tmp_path}/inbox", str(job_dir), files_per_batch=1
        )
        job.awaitTermination()
        delete_last_commit(job_dir)
    assert lb_streams.read_ingested(spark, str(job_dir)).count() == 8
    rejected = rows(spark.read.parquet(f"{job_dir}/rejected"), "source_file", "batch")
    assert [name for name, _ in rejected] == sorted(file_groups[0] + file_groups[1])
    assert sorted(batch_id for _, batch_id in rejected) == [0, 1, 2, 3]


def test_hidden_file_triggers_ingest_and_listing_is_cleaned_up(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    monkeypatch.setattr(workspace, "shared_folder", lambda _: f"{tmp_path}/shared")
    write_log(inbox / "_b.log")
    write_log(tmp_path / "whole", lb_line())
    job = lb_streams.ingest_lb_logs(spark, str(inbox), job_dir, "100 milliseconds")
    try:
        (tmp_path / "whole").replace(inbox / "_b.log")
        for _ in range(600):
            if (tmp_path / "job/checkpoint/commits/0").exists() or job.awaitTermination(
                0.2
            ):
                break
    finally:
        job.stop()
    assert lb_streams.read_ingested(spark, job_dir).count() == 1
    assert (
        os.listdir(tmp_path / "shared") == []
        and len(os.listdir(f"{job_dir}/arrivals")) == 1
    )


def test_poll_failure_terminates_job_and_restart_resumes_ingest(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = lb_streams.ingest_lb_logs(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/job", "1 second"
    )
    job.inbox.root = f"{tmp_path}/unmounted/inbox"
    with pytest.raises(StreamingQueryException, match="unmounted"):
        job.awaitTermination(120)
    assert not job.isActive

    job = lb_streams.ingest_lb_logs(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/job", "1 second"
    )
    try:
        write_log(tmp_path / "whole", lb_line())
        (tmp_path / "whole").rename(tmp_path / "inbox/.a")
        job.processAllAvailable()
        assert not job.awaitTermination(2)
    finally:
        job.stop()
    assert lb_streams.read_ingested(spark, f"{tmp_path}/job").count() == 1


def test_truncated_gzip_file_is_reported_once_and_ingested_when_complete(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    write_log(inbox / "07:00.log", cdn_line(size=1), compress=True)
    write_log(inbox / "_slow", cdn_line(size=2), cdn_line(size=3), compress=True)
    full_content = (inbox / "_slow").read_bytes()
    sizes_per_run = []
    # Simulate an upload that stalls and then completes.
    for content in (full_content[:-9], full_content[:-9], full_content):
        (inbox / "_slow").write_bytes(content)
        cdn_streams.ingest_cdn_logs(spark, str(inbox), job_dir).awaitTermination()
        sizes_per_run.append(
            [
                size
                for (size,) in rows(
                    read_result(spark, job_dir, CDN_LOG_SCHEMA), "bytes_sent"
                )
            ]
        )
    assert sizes_per_run == [[1], [1], [1, 2, 3]]
    failed_files_df = (
        Inbox(spark, str(inbox), job_dir).arrivals().dropna(subset="fault")
    )
    assert rows(failed_files_df, "source_file") == [("_slow",)]


def test_running_job_ingests_files_regardless_of_modification_time(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    write_log(inbox / "new.log", lb_line())
    write_log(tmp_path / "restored.log", lb_line())
    os.utime(tmp_path / "restored.log", (0, ARRIVAL_TIME.timestamp()))
    job = lb_streams.ingest_lb_logs(spark, str(inbox), job_dir, "100 milliseconds")
    try:
        job.processAllAvailable()
        (tmp_path / "restored.log").rename(inbox / "restored.log")
        job.processAllAvailable()
    finally:
        job.stop()
    assert read_result(spark, job_dir, LB_LOG_SCHEMA).count() == 2


def test_status_windows_count_late_lines_and_drop_duplicates(spark, run_waves):
    duplicate = lb("05T07:04", statuses="404 404")
    batches = [duplicate, duplicate, lb("09T07:05")], [
        duplicate,
        lb("05T07:00", statuses="503 -"),
    ]
    job_dir = run_waves(lb_streams.track_status_windows, "lb_lines", *batches)
    assert rows(read_result(spark, job_dir, lb_streams.STATUS_WINDOWS_SCHEMA)) == [
        ("edge", utc("2024-01-05 07:00"), 2, 1, 1),
        ("edge", utc("2024-01-09 07:05"), 1, 0, 0),
    ]


def test_status_windows_drop_lines_older_than_watermark(spark, run_waves):
    start_query = partial(lb_streams.track_status_windows, late_limit="1 day")
    job_dir = run_waves(
        start_query, "lb_lines", [lb("09T07:05")], [lb("05T07:00"), lb("09T01:00")]
    )
    window_starts = rows(
        read_result(spark, job_dir, lb_streams.STATUS_WINDOWS_SCHEMA), "window_start"
    )
    assert window_starts == [(utc("2024-01-09 01:00"),), (utc("2024-01-09 07:05"),)]


def test_state_retains_counts_for_clients_outside_top_k(spark, run_waves):
    batches = (
        [lb("05T07:00", client=f"{ip}:1") for ip in ips] for ips in ("aaabbc", "ccc")
    )
    start_query = partial(lb_streams.track_top_clients, k=2, state_partitions=3)
    job_dir = run_waves(start_query, "lb_lines", *batches)
    assert sum(map(str.isdigit, os.listdir(f"{job_dir}/checkpoint/state/0"))) == 3
    day = date(2024, 1, 5)
    assert rows(read_result(spark, job_dir, lb_streams.TOP_CLIENTS_SCHEMA)) == [
        (day, 1, "c", 4),
        (day, 2, "a", 3),
    ]


def test_each_line_is_counted_in_four_sliding_windows(spark, run_waves):
    job_dir = run_waves(
        cdn_streams.track_bitrate_usage,
        "cdn_lines",
        [cdn("05T00:15")],
        [cdn("05T00:14")],
    )
    windows = rows(
        read_result(spark, job_dir, cdn_streams.BITRATE_WINDOWS_SCHEMA),
        "window_start",
        "total_bytes",
    )
    assert windows[0][0] == utc("2024-01-04 23:15")
    assert [total for _, total in windows] == [10, 20, 20, 20, 10]


def test_late_lines_merge_sessions_across_midnight(spark, run_waves):
    first_batch = [
        cdn(time) for time in ("05T22:40", "05T23:40", "06T00:40", "06T01:11")
    ]
    late_batch = [cdn("05T23:10"), cdn("06T00:10")]
    job_dir = run_waves(
        cdn_streams.track_viewer_sessions, "cdn_lines", first_batch, late_batch
    )
    assert [
        row[2:] for row in rows(cdn_streams.read_viewer_sessions(spark, job_dir))
    ] == [
        (utc("2024-01-05 22:40"), utc("2024-01-06 00:40"), 5, 50),
        (utc("2024-01-06 01:11"), utc("2024-01-06 01:11"), 1, 10),
    ]


def test_capture_queue(spark, run_waves):
    # The requests and cookie are synthetic.
    lines = [
        capture_line("GET /?a\r\nCookie: s=1\r\n"),
        capture_line("POST /"),
        "junk!",
    ]
    batch = [("a.log", ARRIVAL_TIME, line) for line in lines]
    job_dir = run_waves(cdn_streams.queue_captures, "capture_lines", batch, batch)
    queue_df = read_result(spark, job_dir, cdn_streams.REPLAY_QUEUE_SCHEMA)
    assert rows(queue_df) == [("a.log", None, "a", "s=1")] * 2
    assert spark.read.parquet(f"{job_dir}/rejected").count() == 2


def test_metric_density_deduplicates_by_second_across_batches(spark, run_waves):
    def make_datapoint(host, time):
        return ("ns", "m", "host", host, utc(f"2024-01-05 {time}"), None)

    catalog_df = spark.createDataFrame(
        [("ns", "m", [("host", "a")] * 2)], DATASET_SCHEMAS["metric_catalog"]
    )
    first_batch = [
        make_datapoint("a", "00:24:00.1"),
        make_datapoint("unlisted", "00:24:00"),
    ]
    second_batch = [make_datapoint("a", "00:24:00.9"), make_datapoint("a", "00:23:59")]
    start_query = partial(store_streams.track_metric_density, catalog=catalog_df)
    job_dir = run_waves(start_query, "metric_points", first_batch, second_batch)
    slices = rows(
        store_streams.read_metric_density(spark, job_dir), "slice_start", "datapoints"
    )
    assert slices == [(utc("2024-01-05 00:00"), 1), (utc("2024-01-05 00:24"), 1)]


def test_object_counters(spark, run_waves):
    oldest_mtime = utc("2020-01-01")
    newest_mtime = utc("2024-01-01")
    pages = [
        ("b", "x", 1, None, newest_mtime, None),
        ("b", "dir/", 9, "", newest_mtime, None),
    ], [("b", "y", 2, "", oldest_mtime, None)]
    job_dir = run_waves(store_streams.track_object_counters, "object_listing", *pages)
    assert rows(read_result(spark, job_dir, store_streams.OBJECT_COUNTERS_SCHEMA)) == [
        ("b", "", 2, 3, oldest_mtime, newest_mtime)
    ]


def test_late_put_does_not_restore_deleted_cell(spark, tmp_path, run_waves):
    base_df = spark.createDataFrame(
        [("r", "f", "a", "base")], DATASET_SCHEMAS["wide_cells"]
    )
    table = CellTable.create(base_df, f"{tmp_path}/cells")
    batches = [(9, "delete", "r", "f", [("a", None)])], [
        (1, "put", "r", "f", [("a", "late"), ("b", "new")])
    ]
    run_waves(
        partial(store_streams.apply_cell_edits, table=table), "cell_edits", *batches
    )
    assert rows(table.read()) == [("r", "f", "b", "new", 1)]
