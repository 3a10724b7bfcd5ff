"""Tests for request captures. Requests and cookies are synthetic, some deliberately malformed."""

import random
import re
from datetime import date

import pytest

from opslens.operators import captures
from opslens.plans.replay import build_replay_list
from opslens.schemas import LB_LOG_SCHEMA
from tests.support import capture_line, lb_row, create_lines_df, rows, write_log


def decoded(spark, requests, **options):
    return captures.capture_decode(
        create_lines_df(spark, map(capture_line, requests)), **options
    )


def test_rejection_reasons_for_undecodable_lines(spark):
    cases = {
        "": "blank",
        "prefix ": "no_payload",
        "prefix YQ": "bad_base64",
        "prefix !!!!": "bad_base64",
        "prefix ====": "bad_base64",
        "prefix YQ==YQ==": "bad_base64",
        "prefix YQ==": None,
        "YWJj": None,
    }
    validated_df = captures.capture_screen(create_lines_df(spark, cases))
    assert dict(rows(validated_df, "line", "reason")) == cases


def test_invalid_utf8_bytes_are_replaced(spark):
    raw = b"GET /a\xff\xe6\x97 \xed\xa0\x80"
    assert rows(decoded(spark, [raw]), "request") == [(raw.decode(errors="replace"),)]


def test_filter_is_case_sensitive(spark):
    filtered_df = decoded(
        spark, ["Host: a.example", "host: a.example"], contains="Host: a"
    )
    assert rows(filtered_df, "place") == [(0,)]


def test_uri_and_url(spark):
    cases = {
        "GET /a/?x=1 HTTP/1.1": ("/a?x=1", "http://t/a?x=1"),
        "GET /?x=/?y HTTP/1.1": ("x=?y", "http://t/?x=?y"),
        "GET /?/?x": ("x", "http://t/?x"),
        "GET /?": ("?", "http://t?"),
        "GET /?/?": ("?", "http://t/??"),
        "GET /a\r\nNote: GET  GET /b GET /c\r\n": ("/b", "http://t/b"),
    }
    requests_df = captures.capture_requests(
        decoded(spark, [*cases, "POST /a", "GET \r\n"]), "t"
    )
    assert [row[1:] for row in rows(requests_df, "place", "uri", "url")] == list(
        cases.values()
    )


def test_header_parsing_matches_python_reference(spark):
    fragments = [
        "Cookie",
        "cookie",
        "É",
        ": ",
        ": ",
        ":",
        " ",
        "a",
        "\r",
        "\n",
        "\r\n",
        "\u2028",
    ]
    rng = random.Random(3)
    requests = [
        "\nCookie: ".join("".join(rng.choices(fragments, k=6)) for _ in "abc")
        for _ in range(1_500)
    ]

    def parse_expected(request):
        matches = (
            re.fullmatch("(.+): (.+)", line.removesuffix("\r"))
            for line in request.split("\n")
        )
        return dict(match.groups() for match in matches if match)

    actual_df = decoded(spark, requests).select(
        "place",
        captures.parse_headers().alias("all"),
        captures.header_value("Cookie").alias("one"),
    )
    assert rows(actual_df) == [
        (
            index,
            sorted(parse_expected(request).items()),
            parse_expected(request).get("Cookie"),
        )
        for index, request in enumerate(requests)
    ]


def test_header_allowlist_requires_exact_match(spark):
    request = "GET /\ncookie: a\nAccept: b\nHost: c"
    requests_df = captures.capture_requests(
        decoded(spark, [request]), header_allow=["Host", "Cookie"]
    )
    assert rows(requests_df, "headers") == [([("Host", "c")],)]


def test_replay_groups_link_ips_transitively_by_shared_cookie(spark):
    edges = [
        ("c", "1"),
        ("b", "1"),
        ("b", "2"),
        ("d", "2"),
        ("d", "3"),
        ("a", "3"),
        ("e", "4"),
    ]
    requests = [f"X-Forwarded-For: {ip}\nCookie: {cookie}" for ip, cookie in edges]
    requests += ["X-Forwarded-For: f", "X-Forwarded-For: g", "Cookie: 4"]
    assert rows(captures.replay_groups(decoded(spark, requests))) == [
        ("a", "a", 4, 1),
        ("b", "a", 4, 2),
        ("c", "a", 4, 1),
        ("d", "a", 4, 2),
        ("e", "e", 1, 1),
        ("f", "f", 1, 1),
        ("g", "g", 1, 1),
    ]


def test_replay_coverage_is_zero_without_captured_gets(spark):
    log_df = spark.createDataFrame(
        [lb_row(uri="/a?x"), lb_row(http_method="POST")], LB_LOG_SCHEMA
    )
    assert rows(captures.replay_coverage(decoded(spark, ["POST /a"]), log_df)) == [
        ("/a", 1, 0, 1, 0)
    ]


def test_replay_list_reads_each_selected_file_once(spark, tmp_path):
    inbox = tmp_path / "inbox"

    def build():
        days = [date(2024, 3, 13), date(2024, 3, 14)]
        return build_replay_list(
            spark, str(inbox), str(tmp_path / "out"), "t", days=days, contains="H: x"
        )

    matching_line = capture_line("GET /a\nH: x")
    other_site_line = capture_line("GET /b\nH: y")
    write_log(
        inbox / "2024-03-13.log", matching_line, other_site_line, "junk!", compress=True
    )
    write_log(inbox / "2024-03-13" / "2024-03-20.log", "not gzip, and never opened")
    build()
    (inbox / "2024-03-13.log").write_text("not gzip either, but already finished")
    write_log(inbox / "2024-03-14.log.gz", capture_line("POST /c"), compress=True)

    output = build()
    assert rows(output.rows()) == [("2024-03-13.log", "/a", "http://t/a", [("H", "x")])]
    assert rows(output.rejected()) == [("2024-03-13.log", "junk!", "bad_base64")]
    assert rows(output.ledger()) == [
        ("2024-03-13.log", 1, 1, 1),
        ("2024-03-14.log.gz", 2, 0, 0),
    ]


def test_replay_list_requires_target_host(spark, tmp_path):
    with pytest.raises(ValueError, match="target host"):
        build_replay_list(spark, str(tmp_path), str(tmp_path / "out"), "")
