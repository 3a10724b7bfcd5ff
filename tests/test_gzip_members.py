"""Tests for splitting gzip files across tasks and recovering lines from corrupt files.

All test files and their corruption are synthetic.
"""

import gzip
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from opslens.plans.log_salvage import salvage_cdn_logs
from opslens.sources import gzip_tasks
from opslens.sources.gzip_members import VERIFICATION_STATUSES, MemberIndex
from opslens.sources.lines import list_log_files, scan_gzip_lines
from tests.support import cdn_line, sort_rows, rows


def member(text, level=6):
    return gzip.compress(text, level, mtime=0)


def corrupt_checksum(compressed):
    return compressed[:-8] + bytes([compressed[-8] ^ 1]) + compressed[-7:]


def build_member_index(spark, folder, contents, range_bytes):
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return MemberIndex.of(
        list_log_files(spark, [str(folder)], root=str(folder)), range_bytes
    )


def generate_random_text_chunks(rng):
    sample_lines = [
        "",
        "é" * 40,
        "crlf\r",
        *(f"request {number}" for number in range(9)),
    ]
    text = "\n".join(rng.choices(sample_lines, k=rng.randrange(60))).encode()
    offsets = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(25)))
    return [
        text[start:stop]
        for start, stop in zip([0, *offsets], [*offsets, len(text)], strict=True)
    ]


def test_split_read_of_valid_files_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(5)
    contents = {
        f"{n}.gz": b"".join(map(member, generate_random_text_chunks(rng)))
        for n in range(40)
    }
    contents["nested"] = member(
        b"a" * 50 + member(b"hidden\nlines\n" * 9) + b"\nb\n", level=0
    )
    index = build_member_index(
        spark, tmp_path, contents | {"empty": b""}, range_bytes=37
    )
    expected = rows(scan_gzip_lines(spark, str(tmp_path), root=str(tmp_path)))
    assert rows(index.lines()) == [(*row, "verified") for row in expected]
    assert set(rows(index.account(), "outcome", "lost_bytes")) == {("intact", 0)}
    assert index.runs.count() > 5 * len(contents)


def test_data_loss_is_limited_to_corrupt_members(spark, tmp_path):
    rng, contents, expected = random.Random(6), {}, []
    for name in map(str, range(40)):
        chunks = [
            (text, rng.random() < 0.2) for text in generate_random_text_chunks(rng)
        ]
        members = (
            corrupt_checksum(member(t)) if is_corrupt else member(t)
            for t, is_corrupt in chunks
        )
        contents[name] = b"".join(members)
        segments = b"".join(
            b"\0" if is_corrupt else text for text, is_corrupt in chunks
        ).split(b"\0")
        for segment_idx, segment in enumerate(segments):
            lines = segment.split(b"\n")
            for line_idx, line in enumerate(lines):
                is_last = line_idx == len(lines) - 1
                at_gap = (segment_idx and not line_idx) or (
                    is_last and segment_idx < len(segments) - 1
                )
                text = line.removesuffix(b"\r").decode(errors="replace")
                if line or not is_last:
                    expected.append((name, text, "partial" if at_gap else "verified"))
    index = build_member_index(spark, tmp_path, contents, range_bytes=101)
    assert rows(index.lines()) == sort_rows(expected)
    counts = Counter((name, status) for name, _, status in expected)
    assert rows(
        index.account(),
        "source_file",
        *(f"{status}_lines" for status in VERIFICATION_STATUSES),
    ) == [
        (name, *(counts[name, status] for status in VERIFICATION_STATUSES))
        for name in sorted(contents)
    ]


def test_reports_truncation_and_non_gzip_bytes(spark, tmp_path):
    first, last = member(b"a\nb"), member(b"x\ny\n")
    truncated = member(b"c\nd\nefg\n", level=0)[:-11]
    contents = {
        "cut": first + truncated,
        "resumed": first + truncated + last,
        "text": b"plain\n",
    }
    index = build_member_index(spark, tmp_path, contents, range_bytes=1)
    assert rows(index.lines()) == [
        ("cut", "a", "verified"),
        ("cut", "bc", "unverified"),
        ("cut", "d", "unverified"),
        ("cut", "e", "partial"),
        ("resumed", "a", "verified"),
        ("resumed", "b", "partial"),
        ("resumed", "x", "partial"),
        ("resumed", "y", "verified"),
    ]
    assert rows(index.gaps()) == [
        ("resumed", len(first), len(first + truncated)),
        ("text", 0, 6),
    ]
    assert rows(index.account(), "source_file", "is_cut", "outcome") == [
        ("cut", True, "salvaged"),
        ("resumed", False, "salvaged"),
        ("text", False, "lost"),
    ]


@pytest.mark.parametrize("missing_bytes", [0, 1, 8, 9, 500])
def test_large_member_is_read_in_bounded_blocks(tmp_path, missing_bytes):
    compressed = member(b"one line, over and over\n" * 10**6)
    (path := tmp_path / "large").write_bytes(
        compressed[: len(compressed) - missing_bytes]
    )
    decompressed = zlib.decompressobj(31).decompress(path.read_bytes())
    byte_range = {"path": [str(path)], "start": [0], "stop": [path.stat().st_size]}
    (runs,) = gzip_tasks.find_runs([pa.record_batch(byte_range)])
    assert runs.select(["is_sound", "line_ends"]).to_pylist() == [
        {"is_sound": not missing_bytes, "line_ends": decompressed.count(b"\n")}
    ]
    run_batch = pa.record_batch(
        {"source_file": ["large"], "proof": ["any"]} | byte_range
    )
    blocks = [block["line"] for block in gzip_tasks.read_inner_lines([run_batch])]
    assert sum(map(len, blocks)) == decompressed.count(b"\n") - 1
    assert max(block.nbytes for block in blocks) < 3 * gzip_tasks.BLOCK_BYTES


@pytest.mark.parametrize("trust_cut", [False, True])
def test_salvage_loads_trusted_lines_and_quarantines_the_rest(
    spark, tmp_path, trust_cut
):
    verified, unverified, partial = (
        f"{cdn_line(size=size)}\n".encode() for size in "123"
    )
    content = (
        member(verified + b"nonsense\n") + member(unverified + partial, level=0)[:-20]
    )
    (tmp_path / "cut.gz").write_bytes(content)
    table_path = f"{tmp_path}/table"
    rejected_path = f"{tmp_path}/aside"
    salvage_cdn_logs(
        spark, [f"{tmp_path}/cut.gz"], table_path, rejected_path, trust_cut
    )
    assert (
        rows(spark.read.parquet(table_path), "bytes_sent")
        == [(1,), (2,)][: 1 + trust_cut]
    )
    reasons = [("malformed",), ("partial",), ("unverified",)]
    assert rows(spark.read.parquet(rejected_path), "reason") == reasons[: 3 - trust_cut]
