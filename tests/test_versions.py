"""Tests that versioned directories and delta logs delete only paths written by this process."""

from pathlib import Path

import pytest

from opslens.sinks.deltas import DeltaLog
from opslens.sinks.versions import VersionedDirectory
from opslens.sources import filesystem
from tests.support import SimulatedCrash, rows, stop, write_log


def publish(versioned_dir, content, before_commit=lambda: None):
    with versioned_dir.publishing() as version_path:
        write_log(Path(version_path, "content"), content)
        before_commit()
    return version_path


def test_removes_only_paths_owned_by_current_process(spark, tmp_path):
    owned_path = filesystem.allocate_unique_path(f"{tmp_path}/own")
    unowned_path = f"{tmp_path}/taken"
    for directory in (owned_path, unowned_path):
        write_log(Path(directory, "file"))
    filesystem.claim_path_if_absent(spark, unowned_path)
    filesystem.remove_own(
        spark, owned_path, unowned_path, str(tmp_path), f"{owned_path}/.."
    )
    assert list(tmp_path.rglob("*")) == [Path(unowned_path), Path(unowned_path, "file")]


def test_uncommitted_version_is_never_current_and_old_owned_versions_are_deleted(
    spark, tmp_path, monkeypatch
):
    versioned_dir = VersionedDirectory(spark, str(tmp_path))
    prior_run_version = publish(versioned_dir, "first")
    monkeypatch.setattr(filesystem, "_own_paths", set())
    with pytest.raises(SimulatedCrash):
        publish(versioned_dir, "stopped", stop)
    assert versioned_dir.current() == prior_run_version

    *_, previous_version, latest_version = (
        publish(versioned_dir, content) for content in "abc"
    )
    assert versioned_dir.current() == latest_version and versioned_dir.superseded() == [
        prior_run_version
    ]
    assert sorted(map(str, tmp_path.iterdir())) == [
        prior_run_version,
        previous_version,
        latest_version,
    ]


def test_running_delta_log_deletes_segments_superseded_by_compaction(spark, tmp_path):
    delta_log = DeltaLog(
        spark, str(tmp_path), "id bigint", lambda df: df.distinct(), fan_in=2
    )
    for batch_id in range(5):
        delta_log.absorb(spark.range(batch_id, batch_id + 2, numPartitions=1), batch_id)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["0-3", "4-4"]
    assert rows(delta_log.read()) == [(i,) for i in range(6)]
