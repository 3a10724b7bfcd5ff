"""Tests for archive syncs and inbox audits. All file corruption is simulated."""

import gzip
import hashlib
import os

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from opslens.plans.cdn_analyzer import analyze_cdn_logs
from opslens.plans.inbox_audit import audit_inbox
from opslens.plans.tree_copy import sync_tree
from opslens.sources import file_tasks
from tests.support import cdn_line, file_states, lb_line, rows, utc, write_log


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def write_files(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text)
        os.utime(directory / name, (0, 0))


def read_file_contents(directory):
    return {name: (directory / name).read_text() for name in file_states(directory)}


def write_truncated_gzip(path):
    lines = "".join(cdn_line(agent=os.urandom(20).hex()) + "\n" for _ in range(30_000))
    path.write_bytes(gzip.compress(lines.encode(), 1)[:-100])


def test_sync_copies_only_missing_and_corrupt_files(spark, tmp_path):
    source = tmp_path / "source"
    archive = tmp_path / "archive"
    files = {
        "_d/07:00.log": "lost",
        "cut": "whole",
        "empty": "",
        "flipped": "abc",
        "intact": "ok",
    }
    write_files(source, files)
    write_files(
        archive, {"cut": "whol", "flipped": "abx", "intact": "ok", "older": "stays"}
    )
    before = file_states(archive)
    source_before = file_states(source)
    expected = [
        ("_d/07:00.log", "copied", None, md5("lost"), 4),
        ("cut", "replaced", md5("whol"), md5("whole"), 5),
        ("empty", "copied", None, md5(""), 0),
        ("flipped", "replaced", md5("abx"), md5("abc"), 3),
        ("intact", "kept", md5("ok"), md5("ok"), 2),
    ]
    dry_run_df = sync_tree(spark, str(source), str(archive), dry_run=True)
    assert [row[:3] for row in rows(dry_run_df)] == [row[:3] for row in expected]
    assert file_states(archive) == before

    assert rows(sync_tree(spark, str(source), str(archive))) == expected
    after = file_states(archive)
    assert (
        read_file_contents(archive) == files | {"older": "stays"}
        and file_states(source) == source_before
    )
    assert {name for name in before if before[name] == after[name]} == {
        "intact",
        "older",
    }

    assert (
        rows(sync_tree(spark, str(source), str(archive)), "sync_action")
        == [("kept",)] * 5
    )
    assert file_states(archive) == after


def test_sync_copies_single_file_to_new_name(spark, tmp_path):
    write_files(tmp_path, {"one.log": "text"})
    for action in ("copied", "kept"):
        result_df = sync_tree(
            spark, f"{tmp_path}/one.log", f"{tmp_path}/new/folder/other.log"
        )
        assert rows(result_df, "sync_action", "new_md5") == [(action, md5("text"))]
    assert read_file_contents(tmp_path / "new") == {"folder/other.log": "text"}


def test_rerun_after_crash_leaves_no_temp_files(spark, tmp_path):
    write_files(tmp_path / "source", {"a": "first", "b": "second"})
    write_files(tmp_path / "archive", {"a": "first", "b.0._COPYING_": "sec"})
    sync_tree(spark, f"{tmp_path}/source", f"{tmp_path}/archive")
    assert read_file_contents(tmp_path / "archive") == read_file_contents(
        tmp_path / "source"
    )


def test_checksum_mismatch_raises_and_preserves_target(tmp_path, monkeypatch):
    def digest_with_corrupt_copy(uri, copy_to=None, original_digest=file_tasks._digest):
        if copy_to:
            copy_to.write(b"noise")
        return original_digest(uri, copy_to)

    monkeypatch.setattr(file_tasks, "_digest", digest_with_corrupt_copy)
    write_files(tmp_path, {"source": "new", "target": "old"})
    batch = pa.record_batch(
        {name: [f"{tmp_path}/{name}"] for name in ("name", "source", "target")}
    )
    with pytest.raises(OSError, match="differs"):
        list(file_tasks.copy_files([batch]))
    assert read_file_contents(tmp_path) == {"source": "new", "target": "old"}


def test_sync_raises_on_invalid_paths(spark, tmp_path):
    write_files(
        tmp_path, {"source/a": "file", "archive/a/b": "in a folder of the file's name"}
    )
    with pytest.raises(PythonException):
        sync_tree(spark, f"{tmp_path}/source", f"{tmp_path}/archive")
    with pytest.raises(ValueError, match="overlap"):
        sync_tree(spark, str(tmp_path), f"{tmp_path}/archive")
    with pytest.raises(FileNotFoundError):
        sync_tree(spark, f"{tmp_path}/absent", f"{tmp_path}/archive")


def test_audit_classifies_every_inbox_file(spark, tmp_path):
    early = "2024-01-05T07:00:00.000001"
    late = "2024-01-06T00:00:00.000000"
    timestamps = f"{late}Z", f"{early}Z", "2024-02-30T00:00:00.000000Z"
    older_malformed_line = lb_line(time="2020-01-01T00:00:00.000000Z")[:-20]
    write_log(
        tmp_path / "lb/_held/.a:1", *map(lb_line, timestamps), "", older_malformed_line
    )
    write_log(tmp_path / "lb/empty.log")
    write_log(tmp_path / "lb/foreign.log", cdn_line())
    write_log(tmp_path / "lb/_SUCCESS")
    write_log(
        tmp_path / "cdn/_a.log",
        *[cdn_line(f"{late}Z", agent="ZmEu")] * 2,
        compress=True,
    )
    write_log(tmp_path / "cdn/empty.log", compress=True)
    write_log(tmp_path / "cdn/no-bytes.gz")
    write_log(tmp_path / "cdn/plain.gz", cdn_line())
    write_truncated_gzip(tmp_path / "cdn/cut.gz")

    audit = audit_inbox(spark, {feed: f"{tmp_path}/{feed}" for feed in ("lb", "cdn")})
    assert rows(audit.files.drop("size_bytes", "fault")) == [
        ("cdn", "_a.log", 2, 2, utc(late), utc(late), "loadable"),
        ("cdn", "cut.gz", None, None, None, None, "unreadable"),
        ("cdn", "empty.log", 0, 0, None, None, "empty"),
        ("cdn", "no-bytes.gz", 0, 0, None, None, "empty"),
        ("cdn", "plain.gz", None, None, None, None, "unreadable"),
        ("lb", "_held/.a:1", 5, 3, utc(early), utc(late), "loadable"),
        ("lb", "empty.log", 0, 0, None, None, "empty"),
        ("lb", "foreign.log", 1, 0, None, None, "rejected"),
    ]
    assert audit.unreadable == audit.files.where("fault <> ''").count() == 2


def test_audit_accepts_single_hidden_file_as_inbox(spark, tmp_path):
    write_log(tmp_path / "_one", lb_line())
    write_log(tmp_path / "_one-more", lb_line())
    audit = audit_inbox(spark, {"lb": f"{tmp_path}/_one"})
    assert rows(audit.files, "rel_path", "loadable") == [("_one", 1)]
    with pytest.raises(ValueError, match="feeds"):
        audit_inbox(spark, {"mail": str(tmp_path)})


def test_load_skips_and_reports_entire_truncated_file(spark, tmp_path):
    write_log(tmp_path / "inbox/good.gz", cdn_line(), compress=True)
    write_truncated_gzip(tmp_path / "inbox/cut.gz")
    errors_path = f"{tmp_path}/faults"
    analyze_cdn_logs(
        spark, f"{tmp_path}/table", [f"{tmp_path}/inbox"], faults_path=errors_path
    )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 1
    assert rows(spark.read.parquet(errors_path), "source_file") == [
        (f"file:{tmp_path}/inbox/cut.gz",)
    ]
