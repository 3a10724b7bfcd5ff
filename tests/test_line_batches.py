"""Tests that log reads use bounded memory, regardless of the number of lines per block."""

import pytest

from opslens.plans.lb_analyzer import analyze_lb_logs, load_lb_logs
from opslens.sources import file_tasks
from opslens.sources.file_tasks import BLOCK_BYTES
from opslens.sources.lines import scan_gzip_lines, scan_log_lines
from tests.support import lb_line, rows, write_log

LONG_FILE_NAME = f"{'node' * 50}.log"
LINE_COUNT = 100_001


@pytest.fixture(autouse=True)
def large_batches_fail(monkeypatch):
    original_read = file_tasks.read_lines

    def read_with_size_limit(batches, tolerant):
        for batch in original_read(batches, tolerant):
            if (batch_bytes := batch.get_total_buffer_size()) > 2 * BLOCK_BYTES:
                raise MemoryError(f"a task held {batch_bytes} bytes at once")
            yield batch

    monkeypatch.setattr(file_tasks, "read_lines", read_with_size_limit)


@pytest.mark.parametrize("compress", [False, True], ids=["text", "gzip"])
def test_scans_all_short_lines_in_bounded_batches(spark, tmp_path, compress):
    lines = [str(number) if number % 3 else "" for number in range(LINE_COUNT)]
    write_log(tmp_path / LONG_FILE_NAME, *lines, compress=compress)
    scan = scan_gzip_lines if compress else scan_log_lines
    lines_df = scan(spark, str(tmp_path), root=str(tmp_path))
    assert rows(lines_df) == [(LONG_FILE_NAME, line) for line in sorted(lines)]


@pytest.fixture
def padded_log(tmp_path):
    # Synthetic log: two requests separated by many blank lines.
    path = tmp_path / "logs" / LONG_FILE_NAME
    write_log(path, lb_line(agent="first"), *[""] * LINE_COUNT, lb_line(agent="last"))
    return str(path)


def test_reports_requests_among_blank_lines_using_bounded_batches(
    spark, tmp_path, padded_log
):
    report_df = analyze_lb_logs(
        spark, f"{tmp_path}/table", [padded_log], f"{tmp_path}/report"
    )
    assert rows(report_df.where("section_no = 1"), "key1", "requests") == [
        ("2024-1-5", 2)
    ]
    assert rows(report_df.where("section_no = 5"), "key1", "requests") == [
        ("first", 1),
        ("last", 1),
    ]


def test_loads_or_rejects_every_line_in_bounded_batches(spark, tmp_path, padded_log):
    load_lb_logs(spark, [padded_log], f"{tmp_path}/table", f"{tmp_path}/rejected")
    assert rows(spark.read.parquet(f"{tmp_path}/table"), "user_agent") == [
        ("first",),
        ("last",),
    ]
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == LINE_COUNT
