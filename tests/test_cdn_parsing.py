"""Tests for CDN log parsing. All lines are synthetic, many deliberately malformed."""

import random
import re
import time

from opslens.operators.cdn_parsing import cdn_parse, cdn_requests, cdn_screen
from opslens.queries.inputs import CDN_PATTERN
from tests.support import cdn_line, create_lines_df, rows, utc


def parse_cdn_rows(spark, lines, *columns):
    return [
        row[1:]
        for row in rows(cdn_requests(create_lines_df(spark, lines)), "place", *columns)
    ]


def test_parses_valid_line(spark):
    assert rows(cdn_parse(create_lines_df(spark, [cdn_line()]))) == [
        (2024, 1, 5, 7, 4096, "v4", "1280x720", "200", "Player/1.0")
    ]


def test_bitrate_uses_last_matching_token(spark):
    cases = {
        "/v4/show/640x360/index.m3u8": ("v4/show", "index"),
        "/v4/show/subtitles/en.vtt": ("v4/show", "subtitles"),
        "/a|b/ep_640x360.ts?alt=_1x22": ("a|b/ep_640x360.ts?alt=_1x22", "1x22"),
        "/v4/two words/index": ("v4/two words", "index"),
    }
    lines = [cdn_line(path=path) for path in cases]
    assert parse_cdn_rows(spark, lines, "title", "bitrate") == list(cases.values())


def test_status_and_bytes(spark):
    lines = [
        cdn_line(status=""),
        *(cdn_line(size=size) for size in ('"-"', '""', 2**40, 2**64)),
    ]
    expected = [("", 4096), ("200", 0), ("200", 0), ("200", 2**40), ("200", 0)]
    assert parse_cdn_rows(spark, lines, "status", "bytes_sent") == expected


def test_parses_timestamps(spark):
    cases = {
        "2024-01-05T07:08:09.25Z": utc("2024-01-05 07:08:09.25"),
        "2024-01-05T07:08:09.123456789Z": utc("2024-01-05 07:08:09.123456"),
        "2024-01-05T07:08:09": None,
        "2024-13-01T07:08:09Z": None,
        "": None,
    }
    lines = [cdn_line(time=text) for text in cases]
    assert parse_cdn_rows(spark, lines, "requested_at") == [
        (ts,) for ts in cases.values()
    ]


def test_malformed_lines(spark):
    lines = [
        cdn_line(path="/v4/index.m3u8"),
        cdn_line(path="/v4/show/poster.jpg"),
        cdn_line(size="-"),
        cdn_line(client="2001:db8::1"),
        cdn_line()[:-1],
    ]
    assert rows(cdn_screen(create_lines_df(spark, lines)), "reason") == [
        ("malformed",)
    ] * len(lines)


def test_matches_reference_regex_on_fuzzed_lines(spark):
    fragments = [
        *' \t"[]>/_\r\u2028é',
        '" "',
        "_9x9",
        "/index",
        '] "PUT /v9/other',
        ' HTTP/2" 404 7 "',
        ' HTTP/2"  "-" "',
    ]
    rng = random.Random(7)
    lines = []
    for _ in range(6_000):
        line = cdn_line(referer="http://example.com/page")
        for _ in range(rng.randrange(5)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(fragments)
                + line[offset + rng.randrange(2) :]
            )
        lines.append(line)

    expected = []
    for index, line in enumerate(lines):
        if match := re.match(CDN_PATTERN, line, re.ASCII):
            _, client, version, subpath, bitrate, status, size, *other_fields = (
                match.groups("")
            )
            title = f"{version}/{subpath.split('/')[0]}"
            size = int(size) if size.isdigit() else 0
            expected.append(
                (index, client, version, title, bitrate, status, size, *other_fields)
            )
    columns = (
        "client_ip",
        "hls_version",
        "title",
        "bitrate",
        "status",
        "bytes_sent",
        "user_agent",
    )
    columns += ("cache_result",)
    assert 2_000 < len(expected) < 5_000
    assert (
        rows(cdn_requests(create_lines_df(spark, lines)), "place", *columns) == expected
    )


def test_long_near_matches_avoid_catastrophic_backtracking(spark):
    adversarial_suffix = '[] "GET /v/x_1x1 HTTP/1" 200 1 "' * 5_000
    lines = [
        cdn_line()[:70] + adversarial_suffix,
        cdn_line(path="/v4/a" + "_1x1/index" * 20_000, status="x"),
    ]
    start_time = time.monotonic()
    assert parse_cdn_rows(spark, lines, "bitrate") == []
    assert time.monotonic() - start_time < 20
