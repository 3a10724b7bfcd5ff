"""Tests for load balancer log parsing. All lines are synthetic, many deliberately malformed."""

import pytest

from opslens.operators.lb_parsing import lb_parse, lb_requests, lb_screen
from opslens.operators.screening import filter_accepted, rejected
from tests.support import lb_line, create_lines_df, rows, utc


def parse_lb_rows(spark, lines, *columns):
    return [
        row[1:]
        for row in rows(lb_requests(create_lines_df(spark, lines)), "place", *columns)
    ]


def test_parses_valid_line(spark):
    assert rows(lb_parse(create_lines_df(spark, [lb_line()]))) == [
        (2024, 1, 5, 7, "192.0.2.1", "GET", "shop.example.com", "https")
        + ("/api/v1/items?id=7", "Mozilla/5.0 (X11; Linux)", "200", "200")
    ]


def test_parses_url_components(spark):
    cases = {
        "HTTP://A_b.example.com:80": ("http", "A_b.example.com", "/"),
        "http://h?q=100%": ("http", "h", "/?q=100%"),
        "http://h/a?": ("http", "h", "/a?"),
        "http://h/a#top?x": ("http", "h", "/a"),
        "http://h#top": ("http", "h", "/"),
        "http://u:p@x@h:/a@b": ("http", "h", "/a@b"),
        "http://[2001:db8::80]:80/": ("http", "2001:db8::80", "/"),
        "http://[2001:db8::ab]/": ("http", "2001:db8::ab", "/"),
        "http://h/caf%C3%A9?f={né}": ("http", "h", "/caf%C3%A9?f={né}"),
        "/go?to=http://h:x/": ("", "", "/go?to=http://h:x/"),
        "//a//b": ("", "", "//a//b"),
        "-": ("", "", "-"),
        "": ("", "", "/"),
        "http://h/%zz": ("", "", ""),
        "http://h/a%4": ("", "", ""),
        "http://h:8o/": ("", "", ""),
        "http://[::1]:x/": ("", "", ""),
    }
    lines = [lb_line(url=url) for url in cases]
    assert parse_lb_rows(spark, lines, "scheme", "domain_name", "uri") == list(
        cases.values()
    )


def test_parses_request_without_backend(spark):
    line = lb_line(
        backend="-", seconds="-1", statuses="503 -", sent="-", request="- - - "
    )
    columns = (
        "http_method",
        "uri",
        "backend_ip",
        "backend_seconds",
        "backend_status",
        "bytes_sent",
    )
    assert parse_lb_rows(spark, [line], *columns) == [("-", "-", None, None, "-", 0)]


def test_splits_ip_and_port_on_last_colon(spark):
    lines = [
        lb_line(client="2001:db8::1:443", backend="::1:80"),
        lb_line(client=":", backend=":"),
    ]
    assert parse_lb_rows(spark, lines, "source_ip", "backend_ip") == [
        ("2001:db8::1", "::1"),
        ("", ""),
    ]


def test_overflowing_or_invalid_byte_counts_default_to_zero(spark):
    lines = [lb_line(sent=str(count)) for count in (2**63 - 1, 2**63, -5, "")]
    assert parse_lb_rows(spark, lines, "bytes_sent") == [(2**63 - 1,), (0,), (0,), (0,)]


def test_invalid_timestamps_use_sentinel_date(spark):
    timestamps = [
        "2024-01-05T07:08:09.123Z",
        "2024-01-05T07:08:09Z",
        "2024-01-05T07:08:09.123456+00:00",
        "2023-02-29T07:08:09.123456Z",
        "2024-01-05T24:00:00.000000Z",
        "2024-01-05T23:59:60.000000Z",
        "",
    ]
    parsed_df = lb_parse(
        create_lines_df(spark, [lb_line(time=ts) for ts in timestamps])
    )
    assert [row[:4] for row in rows(parsed_df)] == [(1, 1, 1, 0)] * len(timestamps)


def test_timestamp_preserves_microseconds(spark):
    line = lb_line(time="2024-02-29T23:59:59.999999Z")
    assert parse_lb_rows(spark, [line], "requested_at") == [
        (utc("2024-02-29 23:59:59.999999"),)
    ]


@pytest.mark.parametrize(
    ("agent", "stored"),
    [
        ("a" * 511, "a" * 511),
        ("a" * 600, "a" * 511),
        ("a" * 509 + "日x", "a" * 509 + "\ufffd"),
        ("a" * 508 + "日x", "a" * 508 + "日"),
    ],
    ids=["at the limit", "ascii", "split character", "whole character"],
)
def test_stored_text_is_truncated_to_511_bytes(spark, agent, stored):
    assert rows(
        lb_parse(create_lines_df(spark, [lb_line(agent=agent)])), "user_agent"
    ) == [(stored,)]


def test_malformed_lines_are_rejected_with_original_text(spark):
    malformed = [
        "h2 " + lb_line(),
        lb_line()[:-20],
        lb_line() + " ",
        lb_line() + "\u2028",
        lb_line(agent='say "hi"'),
        lb_line(client="192.0.2.1"),
        lb_line(statuses="OK 200"),
        lb_line(statuses="２００ 200"),
        lb_line(ending=" TLSv1.2"),
    ]
    validated_df = lb_screen(
        create_lines_df(spark, [*malformed, "", lb_line(), lb_line(ending="- ")])
    )
    expected = [(line, "malformed") for line in malformed] + [("", "blank")]
    assert rows(rejected(validated_df), "line", "reason") == sorted(expected)
    assert filter_accepted(validated_df).count() == 2
