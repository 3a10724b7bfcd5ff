"""Tests for reading log files and listing storage."""

import gzip
import os
import zlib
from datetime import date
from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, spark_partition_id, when

from opslens import workspace
from opslens.plans.lb_analyzer import load_lb_logs
from opslens.plans.tree_copy import copy_tree
from opslens.sources import file_tasks, lines, listing
from opslens.sources.filesystem import reads_from
from opslens.sources.walks import Paging
from opslens.workspace import session_settings
from tests.support import rows, utc, write_log


@pytest.fixture
def logs(tmp_path):
    write_log(tmp_path / "2024-03-01.log", "one")
    write_log(tmp_path / "2024-03-12.log", "twelve")
    write_log(tmp_path / "2024-03-13" / "deep" / "node.log", "deep")
    write_log(tmp_path / "_SUCCESS", "marker")
    return tmp_path


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("", ["deep", "one", "twelve"]),
        ("2024-03-01.log", ["one"]),
        ("2024-03-1", ["deep", "twelve"]),
        ("*.log", ["one", "twelve"]),
    ],
    ids=["tree", "file", "prefix", "glob"],
)
def test_scan_accepts_directory_file_prefix_or_glob(spark, logs, source, expected):
    assert rows(lines.scan_log_lines(spark, f"{logs}/{source}"), "line") == [
        (x,) for x in expected
    ]


def test_scan_without_recursion(spark, logs):
    assert lines.scan_log_lines(spark, str(logs), recursive=False).count() == 2


def test_missing_source_raises_file_not_found(spark, logs):
    with pytest.raises(FileNotFoundError, match="1999"):
        lines.scan_log_lines(spark, f"{logs}/1999")


def test_prefix_finds_gzip_files_with_colons_in_their_names(spark, tmp_path):
    for day in ("24", "25"):
        write_log(tmp_path / f"2024-03-{day}T07:00:00.000-edge.log", day, compress=True)
    assert rows(lines.scan_gzip_lines(spark, f"{tmp_path}/2024-03-24"), "line") == [
        ("24",)
    ]


@pytest.mark.parametrize("compress", [False, True], ids=["text", "gzip"])
def test_scan_skips_only_marker_and_temporary_files(spark, tmp_path, compress):
    names = sorted(
        ["a.log", "_b.log", ".c.log", "_d/e.log", "07:00:00.log", "_x=1/f", "_metadata"]
    )
    for name in names:
        write_log(tmp_path / name, name, compress=compress)
    for marker in ("_SUCCESS", "_temporary/0/part", ".gone.crc", "g.log._COPYING_"):
        write_log(tmp_path / marker, "marker")
    scan = lines.scan_gzip_lines if compress else lines.scan_log_lines
    assert rows(scan(spark, str(tmp_path), root=str(tmp_path))) == [
        (name, name) for name in names
    ]
    for source in ("_b.log", "_b"):
        assert rows(scan(spark, f"{tmp_path}/{source}"), "line") == [("_b.log",)]


def test_load_lists_source_once_and_cleans_up_listing(spark, logs, monkeypatch):
    listing_spy = Mock(wraps=listing.list_prefixes)
    shared_dir = logs.with_name(f"{logs.name}-shared")
    monkeypatch.setattr(lines, "list_prefixes", listing_spy)
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(shared_dir))
    load_lb_logs(spark, [str(logs)], f"{logs}-table", f"{logs}-rejected")
    assert listing_spy.call_count == 1 and list(shared_dir.iterdir()) == []
    assert spark.read.parquet(f"{logs}-rejected").count() == 3


def test_scan_bypasses_spark_file_index(spark, logs):
    assert not reads_from(lines.scan_log_lines(spark, str(logs)), str(logs))


def test_scan_finds_hidden_file_beyond_first_listing_page(spark, logs, monkeypatch):
    monkeypatch.setattr(listing, "Paging", partial(Paging, 1, 1))
    write_log(logs / "2024-03-13" / "deep" / "_hidden.log", "hidden")
    actual = rows(lines.scan_log_lines(spark, str(logs)), "line")
    assert actual == [("deep",), ("hidden",), ("one",), ("twelve",)]


def test_hidden_text_file_is_split_on_line_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "TEXT_BYTES_PER_TASK", 10)
    input_lines = ["123456789", "", "12345678", "x" * 35, "a", "bb"]
    write_log(tmp_path / "_big.log", *input_lines)
    write_log(tmp_path / "_packed.gz", "unpacked", compress=True)
    actual = rows(
        lines.scan_log_lines(spark, str(tmp_path)).select("line", spark_partition_id())
    )
    assert [line for line, _ in actual] == sorted([*input_lines, "unpacked"])
    assert len({partition_id for _, partition_id in actual}) > 2


def test_compression_codec_is_detected_from_magic_bytes(spark, tmp_path):
    codecs = {"gz": "gzip", "bz2": "bz2", "zst": "zstd", "lz4": "lz4"}
    for extension, codec in codecs.items():
        with pa.output_stream(tmp_path / f"a.{extension}", codec) as stream:
            stream.write(b"text\n")
    (tmp_path / "a.deflate").write_bytes(zlib.compress(b"text\n"))
    write_log(tmp_path / "plain.gz", "text")
    # Synthetic header that mimics Hadoop's block compression format.
    (tmp_path / "blocks.snappy").write_bytes(b"\0\0\0\5")
    lines_df = lines.read_text_files(
        lines.list_log_files(spark, [str(tmp_path)]), tolerant=True
    )
    assert (
        rows(lines_df.select("line", isnull("fault")))
        == [(None, False)] + [("text", True)] * 6
    )


def test_union_of_overlapping_sources_keeps_duplicates(spark, logs):
    lines_df = lines.scan_log_lines(spark, str(logs))
    assert lines.union_log_sources(lines_df, lines_df).count() == 6


def test_scan_filters_file_names_by_date_or_glob(spark, logs):
    def scan_matching(**filters):
        return rows(lines.scan_lines_by_name(spark, str(logs), **filters), "line")

    assert scan_matching(days=[date(2024, 3, 12), date(2024, 3, 13)]) == [("twelve",)]
    assert scan_matching(days=[date(2024, 3, 1)], glob="node.*") == [
        ("deep",),
        ("one",),
    ]
    assert scan_matching(days=[]) == []


@pytest.mark.parametrize("compress", [False, True], ids=["text", "gzip"])
def test_scan_handles_special_characters_in_paths_and_content(
    spark, tmp_path, compress
):
    # Synthetic content with every line-ending style and an invalid UTF-8 byte.
    content = b"crlf\r\n\nlone\rcr\n \xff \nunfinished"
    name = "a b+c%20[é]/x=1/{n}.log"
    root = tmp_path / "r [1]"
    (root / name).parent.mkdir(parents=True)
    (root / name).write_bytes(gzip.compress(content) if compress else content)
    scan = lines.scan_gzip_lines if compress else lines.scan_log_lines
    expected = sorted(
        (name, line) for line in ["crlf", "", "lone\rcr", " \ufffd ", "unfinished"]
    )
    assert rows(scan(spark, str(root), root=str(root))) == expected


def test_large_gzip_file_is_fully_read_and_repartitioned(spark, tmp_path):
    input_lines = [
        os.urandom(40).hex() for _ in range(2 * file_tasks.BLOCK_BYTES // 80)
    ]
    members = (
        "".join(f"{line}\n" for line in chunk)
        for chunk in (input_lines[:10], input_lines[10:])
    )
    (tmp_path / "big").write_bytes(
        b"".join(gzip.compress(m.encode(), 1) for m in members)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        actual = rows(
            lines.scan_gzip_lines(spark, str(tmp_path)).select(
                "line", spark_partition_id()
            )
        )
    assert [line for line, _ in actual] == sorted(input_lines)
    assert (
        len({partition_id for _, partition_id in actual}) > 1
        or spark.sparkContext.defaultParallelism == 1
    )


def test_truncated_gzip_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.gz").write_bytes(gzip.compress(os.urandom(5_000))[:-100])
    with pytest.raises(PySparkException, match="cut.gz as gzip"):
        lines.scan_gzip_lines(spark, str(tmp_path)).count()


def test_listing_includes_hidden_and_empty_files_but_not_directories(spark, tmp_path):
    files = {"a/_x": b"1", "a/d/.y": b"", "a/d/e/z: é": b"123", "b/top": b"12"}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (0, utc("2024-01-01 00:01").timestamp()))
    (tmp_path / "b" / "empty").mkdir()
    listing_df = listing.list_objects(
        spark, [f"{tmp_path}/a/", f"file://{tmp_path}/b", f"{tmp_path}/a"]
    )
    assert rows(listing_df) == [
        (*name.split("/", 1), len(content), None, utc("2024-01-01 00:01"))
        for name, content in files.items()
    ]


def test_listing_is_complete_when_tasks_requeue_directories(spark, tmp_path):
    names = sorted(f"{a}/{b}/{c}" for a in "abc" for b in "def" for c in "gh")
    for name in names:
        write_log(tmp_path / name)
    listing_df = listing.list_files(spark, [str(tmp_path)], Paging(1, 1))
    assert rows(listing_df, "rel_path") == [(name,) for name in names]


def test_task_count_scales_with_file_count_and_size():
    assert listing.FileWork(0, 0, 0, cores=8).tasks() == 1
    assert listing.FileWork(3, 10, 5, cores=8).tasks() == 3
    assert listing.FileWork(10**4, 2**40, 2**30, cores=8).tasks() > 4_000


def test_each_large_file_gets_its_own_partition(spark):
    size_col = when(col("id") % 100 == 0, 2**40).otherwise(1).alias("size_bytes")
    files_df = spark.range(400, numPartitions=1).select(size_col)
    partitioned_df = listing.FileWork.of(files_df).deal(files_df, bytes_per_task=2**40)
    partition_sizes = rows(
        partitioned_df.groupBy(spark_partition_id()).agg(
            F.sum("size_bytes").alias("n")
        ),
        "n",
    )
    assert partition_sizes[-4:] == [(2**40,)] * 4


def test_single_file_is_copied_and_verified(spark, tmp_path):
    write_log(tmp_path / "one.txt", "content")
    for target, expected_path in (
        ("new/other.txt", "new/other.txt"),
        ("new", "new/one.txt"),
    ):
        result = copy_tree(spark, f"{tmp_path}/one.txt", f"{tmp_path}/{target}")
        assert result.intact and rows(result.verdicts, "verdict") == [("match",)]
        assert (tmp_path / expected_path).read_text() == "content\n"
