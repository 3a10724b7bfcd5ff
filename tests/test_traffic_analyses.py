"""Boundary-case tests for sessions, request rates, error bursts and usage from raw log lines."""

from datetime import date, timedelta

from opslens.operators import cdn_insights, cdn_reports, lb_clients, lb_health
from opslens.operators.cdn_parsing import cdn_parse, cdn_requests
from opslens.operators.deliveries import find_redelivered_files
from opslens.operators.lb_parsing import lb_requests
from opslens.operators.traffic import edge_daily_agent_traffic
from opslens.plans.cdn_analyzer import analyze_cdn_logs
from tests.support import (
    cdn_line,
    collect_in_order,
    lb_line,
    create_lines_df,
    report_text,
    rows,
    utc,
    write_log,
)

ONE_MICROSECOND = 1e-6


def at(seconds):
    return utc("2024-01-05") + timedelta(seconds=seconds)


def format_timestamp(seconds):
    return f"{at(seconds):%Y-%m-%dT%H:%M:%S.%fZ}"


def parse_lb_requests(spark, lines):
    return lb_requests(create_lines_df(spark, lines))


def parse_cdn_requests(spark, lines):
    return cdn_requests(create_lines_df(spark, lines))


def test_session_continues_when_gap_equals_timeout(spark):
    lines = [
        lb_line(time=format_timestamp(seconds))
        for seconds in (0, 1800, 3600, 5400 + ONE_MICROSECOND)
    ]
    lines += [
        lb_line(time=format_timestamp(1800), statuses="503 -"),
        lb_line(time=format_timestamp(4000), agent="ZmEu"),
    ]
    assert rows(
        lb_clients.lb_client_sessions(parse_lb_requests(spark, lines)).drop("source_ip")
    ) == [
        (at(0), at(3600), 4, 1, 1),
        (at(5400 + ONE_MICROSECOND), at(5400 + ONE_MICROSECOND), 1, 1, 0),
    ]


def test_peak_rate_window_excludes_start_boundary(spark):
    offsets_by_ip = {
        "a": [0, 60, 120],
        "b": [30, 90 - ONE_MICROSECOND, 200, 201],
        "c": [59, 61, 61, 119],
    }
    lines = [
        lb_line(time=format_timestamp(offset), client=f"{ip}:1")
        for ip, offsets in offsets_by_ip.items()
        for offset in offsets
    ]
    assert rows(lb_clients.lb_client_peak_rate(parse_lb_requests(spark, lines))) == [
        ("a", 3, 1, at(0)),
        ("b", 4, 2, at(90 - ONE_MICROSECOND)),
        ("c", 4, 3, at(61)),
    ]


def test_tls_usage_counts_clients_by_highest_version_used(spark):
    client_versions = [
        ("old", "TLSv1"),
        ("both", "TLSv1"),
        ("both", "TLSv1.2"),
        ("plain", "-"),
    ]
    lines = [
        lb_line(client=f"{ip}:1", ending=f"AES {version}")
        for ip, version in client_versions
    ]
    assert rows(
        lb_clients.tls_usage(parse_lb_requests(spark, lines)).drop("balancer")
    ) == [
        ("TLSv1", 2, 2, 1),
        ("TLSv1.2", 1, 1, 1),
    ]


def test_error_burst_ends_at_healthy_or_empty_window(spark):
    status_classes_by_window = {0: "52", 1: "5", 3: "5", 4: "522", 5: "5"}
    lines = [
        lb_line(
            time=format_timestamp(600 * window_index), statuses=f"{status_class}00 -"
        )
        for window_index, status_classes in status_classes_by_window.items()
        for status_class in status_classes
    ]
    assert rows(
        lb_health.lb_error_bursts(parse_lb_requests(spark, lines)).drop("balancer")
    ) == [
        (at(0), at(1200), 3, 2),
        (at(1800), at(2400), 1, 1),
        (at(3000), at(3600), 1, 1),
    ]


def test_redelivered_files_match_on_line_content_and_frequency(spark):
    files = {
        "z": (0, "aab"),
        "m": (5, "aba"),
        "b": (5, "abb"),
        "a": (5, "bab"),
        "c": (5, "ab"),
    }
    lines_df = spark.createDataFrame(
        [
            (name, at(offset), line)
            for name, (offset, content) in files.items()
            for line in content
        ],
        "source_file string, delivered_at timestamp, line string",
    )
    assert rows(find_redelivered_files(lines_df)) == [("b", "a", 3), ("m", "z", 3)]


def test_agent_missing_from_one_source_gets_zero_totals(spark):
    traffic_df = edge_daily_agent_traffic(
        parse_lb_requests(spark, [lb_line()]), parse_cdn_requests(spark, [cdn_line()])
    )
    assert rows(traffic_df.drop("log_date")) == [
        ("Mozilla/5.0", 1, 512, 0, 0),
        ("Player/1.0", 0, 0, 1, 4096),
    ]


def test_bitrate_switches_are_counted_across_windows_but_not_across_sessions(spark):
    segments = [
        (1790, "2x2"),
        (1790, "1x1"),
        (1795, "index"),
        (1810, "3x3"),
        (3605, "3x3"),
        (9000, "1x1"),
    ]
    lines = [
        cdn_line(
            time=format_timestamp(offset), path=f"/v4/show/ep_{bitrate}.ts", size=1
        )
        for offset, bitrate in segments
    ]
    sessions_df = cdn_insights.cdn_playback_sessions(parse_cdn_requests(spark, lines))
    assert rows(sessions_df.drop("client_ip", "user_agent", "title")) == [
        (at(1790), at(3605), 4, 4, 2, "3x3"),
        (at(9000), at(9000), 1, 1, 0, "1x1"),
    ]


def test_nonzero_p95_bandwidth_requires_fifteen_active_windows(spark):
    lines = [
        cdn_line(
            time=format_timestamp(86_400 * day + 300 * window_index),
            size=300 * (window_index + 1),
        )
        for day, num_active_windows in enumerate((14, 15))
        for window_index in range(num_active_windows)
    ]
    assert rows(
        cdn_insights.cdn_bandwidth_p95(parse_cdn_requests(spark, lines)).drop(
            "total_bytes"
        )
    ) == [
        (date(2024, 1, 5), 8 * 14, 0),
        (date(2024, 1, 6), 8 * 15, 8),
    ]


def test_user_agent_reports_are_sorted_by_bytes(spark):
    lines = [
        cdn_line(agent=agent, size=size)
        for agent, size in [("a", 1), ("b", 9), ("c", 5)]
    ]
    log_df = cdn_parse(create_lines_df(spark, lines))
    assert collect_in_order(cdn_reports.cdn_by_agent(log_df), "user_agent") == [
        ("b",),
        ("c",),
        ("a",),
    ]
    assert collect_in_order(cdn_reports.cdn_per_day_agent(log_df), "user_agent") == [
        ("a",),
        ("c",),
        ("b",),
    ]


def test_cdn_analyzer_end_to_end(spark, tmp_path):
    write_log(
        tmp_path / "in/a.gz", cdn_line(), cdn_line(status="404"), "junk", compress=True
    )
    write_log(tmp_path / "in/b.log", cdn_line(time="", agent="", size=1), compress=True)
    table_path = f"{tmp_path}/table"
    source_paths = [f"{tmp_path}/in/a", f"{tmp_path}/in/b.log"]
    analyze_cdn_logs(
        spark, table_path, source_paths, rejected_path=f"{tmp_path}/rejected"
    )
    analyze_cdn_logs(spark, table_path, report_path=f"{tmp_path}/report")
    assert rows(spark.read.parquet(f"{tmp_path}/rejected"), "line") == [("junk",)]
    assert report_text(tmp_path / "report") == (
        "Requests per day\ndate,total_bytes,nbrcalls\n1-1-1,1,1\n2024-1-5,4096,1\n\n"
        "Requests per day per user agent\ndate,userAgent,total_bytes,nbrcalls\n"
        "1-1-1,,1,1\n2024-1-5,Player/1.0,4096,1\n\n"
        "Bytes by bitrate\nbitrate,total_bytes,nbrcalls\n1280x720,4097,2\n\n"
        "Bytes by user agent\nuserAgent,total_bytes,nbrcalls\nPlayer/1.0,4096,1\n,1,1\n\n"
    )
