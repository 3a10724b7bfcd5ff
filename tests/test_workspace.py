"""Tests for the shared workspace directory and Spark session helpers."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from opslens import workspace
from opslens.sources.filesystem import exists
from tests.support import rows


def create_fake_session(master):
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_session_requires_checkpoint_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(create_fake_session("yarn"))


def test_local_session_reuses_one_temporary_directory(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = create_fake_session("local[2]")
    assert workspace.shared_folder(session) == workspace.shared_folder(session)
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize("size", [0, 5])
def test_collects_metrics_during_materialization(spark, size):
    df = spark.range(10).limit(size)
    _, metrics = workspace.materialize_measuring(df, count("*"), F.max("id"))
    assert metrics == (size, size - 1 if size else None)


def test_session_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    with pytest.raises(ZeroDivisionError), workspace.session_settings(spark, overrides):
        raise ZeroDivisionError
    assert {key: spark.conf.get(key) for key in overrides} == original_conf


def test_scratch_data_is_deleted_on_release_or_context_exit(spark):
    with workspace.ScratchSpace() as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.store(spark.range(2))
        materialized_df = workspace.materialize(second_df)
        file_paths = [
            df.inputFiles()[0] for df in (first_df, second_df, materialized_df)
        ]
        scratch.release(first_df, materialized_df)
        assert [exists(spark, path) for path in file_paths] == [False, True, True]
    assert [exists(spark, path) for path in file_paths] == [False, False, True]


def test_package_is_shipped_once(spark):
    workspace.ship_package(spark)
    workspace.ship_package(spark)
    assert sum("opslens-" in path for path in spark.sparkContext.listFiles) == 1
