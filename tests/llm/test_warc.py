"""Tests for writing and reading WARC archives, using synthetic pages."""

import gzip
import hashlib
import re
from random import Random

import pytest
from pyspark.errors import PythonException

from opslens.llm.warc.archive import (
    index_archive,
    read_archive,
    read_manifest,
    write_archive,
)
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import sort_rows, rows, utc

CRAWL_TIME = utc("2024-01-02 03:04:05")
ROLLOVER_OPTIONS = {"max_file_bytes": 20_000, "shards": 3}


def pages(spark, table, partitions=3):
    df = spark.createDataFrame(table, "page_id bigint, url string, html string")
    return with_conflicting_columns(df.repartition(partitions))


def build_crawl_records():
    rng = Random(1)
    bodies = [generate_text(rng, 600) for _ in range(150)] + [
        generate_text(rng, 600)
    ] * 80
    return [
        (n, f"https://example.com/{rng.random()}", html)
        for n, html in enumerate(bodies)
    ]


def files(directory):
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    write_archive(
        pages(spark, build_crawl_records()),
        str(archive_dir),
        CRAWL_TIME,
        **ROLLOVER_OPTIONS,
    )
    return archive_dir


def test_files_are_sorted_rolled_over_and_listed_in_manifest(spark, archive):
    contents = files(archive)
    assert len({name.split("-")[1] for name in contents}) == 3 < len(contents)
    assert max(map(len, contents.values())) <= ROLLOVER_OPTIONS["max_file_bytes"]
    assert {path.name for path in archive.iterdir()} == {*contents, "manifest"}
    assert rows(read_manifest(spark, str(archive)), "file", "size_bytes", "sha256") == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in contents.items()
    ]
    decompressed = [gzip.decompress(data).decode() for data in contents.values()]
    assert all(
        text.startswith("WARC/1.1\r\nWARC-Type: warcinfo\r\n") for text in decompressed
    )
    urls = re.findall(r"\nWARC-Target-URI: (\S+)\r", "".join(decompressed))
    assert urls == sorted(url for _, url, _ in build_crawl_records())


def test_rerun_after_crash_writes_identical_bytes(spark, archive, tmp_path):
    (tmp_path / next(iter(files(archive)))).write_bytes(
        b"left by a run that never committed"
    )
    write_archive(
        pages(spark, build_crawl_records()[::-1], partitions=7),
        str(tmp_path),
        CRAWL_TIME,
        **ROLLOVER_OPTIONS,
    )
    assert files(tmp_path) == files(archive)
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, []), str(tmp_path), CRAWL_TIME)


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "\r\n\r\nWARC/1.1\r\n" * 200_000
    cases = [
        (1, "http://example.com/a b\r\nWARC-Type: forged", large_html, "revisit", 9),
        (9, None, large_html, "response", None),
        (9, None, large_html, "revisit", 9),
        (None, "http://example.com/é", large_html, "revisit", 9),
        (2, "u", small_html, "response", None),
        (2, "u", small_html, "response", None),
        (3, "u", small_html, "response", None),
        (4, "u", None, "response", None),
        (5, "", "", "response", None),
        (6, "u", huge_html, "response", None),
    ]
    write_archive(pages(spark, [row[:3] for row in cases]), str(tmp_path), CRAWL_TIME)
    index_df = index_archive(spark, str(tmp_path))
    payloads = [(html or "").encode() for _, _, html, _, _ in cases]
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert rows(index_df, *columns) == sort_rows(
        (row[0], len(payload), hashlib.sha1(payload).hexdigest(), *row[3:])
        for row, payload in zip(cases, payloads, strict=True)
    )
    assert len(set(rows(index_df, "record_id"))) == len(cases)
    stored = {
        payload for (payload,) in rows(read_archive(spark, str(tmp_path)), "payload")
    }
    assert stored == {None, *payloads}


@pytest.mark.parametrize("kept_bytes", [0, -5])
def test_reading_truncated_file_raises(spark, archive, tmp_path, kept_bytes):
    read_manifest(spark, str(archive)).write.parquet(f"{tmp_path}/manifest")
    for name, data in files(archive).items():
        (tmp_path / name).write_bytes(data[:kept_bytes])
    with pytest.raises(PythonException, match="cannot read pages-"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path), CRAWL_TIME)
    assert rows(index_archive(spark, str(tmp_path))) == []
