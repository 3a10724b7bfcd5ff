"""Tests for sealing, scrubbing and repairing an archive. All files and corruption are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from opslens.operators.file_blocks import compute_block_digests
from opslens.plans.sealed_archive import SealedArchive
from opslens.sinks import versions
from opslens.sources import file_tasks
from opslens.sources.listing import list_files
from tests.support import SimulatedCrash, file_states, rows, stop

FULL_CONTENT = "aaaabbbbcc"


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def write_files(directory, files):
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text)
    return str(directory)


def create_archive(spark, tmp_path, dir_name, files):
    return SealedArchive(
        spark, write_files(tmp_path / dir_name, files), f"{tmp_path}/manifest"
    )


def test_repair_locates_corrupt_blocks_and_restores_from_partial_replicas(
    spark, tmp_path
):
    names = "_d/07:00 gone", "cut", "grown", "hopeless", "intact", "scattered"
    create_archive(
        spark, tmp_path, "original", dict.fromkeys(names, FULL_CONTENT) | {"empty": ""}
    ).seal(4)
    current_files = {
        "cut": "aaaab",
        "grown": FULL_CONTENT + "+",
        "hopeless": "Xaaabbbbc",
        "intact": FULL_CONTENT,
    }
    archive = create_archive(
        spark, tmp_path, "a", current_files | {"scattered": "aaaaXbbbcX", "new": "n"}
    )
    replicas = [
        write_files(
            tmp_path / "b",
            {"scattered": "XaaabbbbcX", "cut": FULL_CONTENT, "hopeless": "aaaa"},
        ),
        write_files(
            tmp_path / "c",
            {"scattered": "XaaaXbbbcc", "_d/07:00 gone": FULL_CONTENT, "empty": ""},
        ),
    ]
    states_before = file_states(tmp_path)
    assert rows(archive.repair(replicas)) == [
        ("_d/07:00 gone", "missing", 10, None, 3, 3, 0, md5(FULL_CONTENT), "repaired"),
        ("cut", "damaged", 10, 5, 3, 2, 4, md5(FULL_CONTENT), "repaired"),
        ("empty", "missing", 0, None, 1, 1, 0, md5(""), "repaired"),
        ("grown", "grown", 10, 11, 3, 0, None, None, "kept"),
        ("hopeless", "damaged", 10, 9, 3, 2, 0, None, "lost"),
        ("intact", "intact", 10, 10, 3, 0, None, None, "kept"),
        ("new", "unsealed", None, 1, None, None, None, None, "kept"),
        ("scattered", "damaged", 10, 10, 3, 2, 4, md5(FULL_CONTENT), "repaired"),
    ]
    changed_files = {
        name for name, _ in file_states(tmp_path).items() ^ states_before.items()
    }
    assert changed_files == {"a/_d/07:00 gone", "a/cut", "a/empty", "a/scattered"}
    assert rows(
        archive.scrub().where("verdict <> 'intact'"), "rel_path", "verdict"
    ) == [("grown", "grown"), ("hopeless", "damaged"), ("new", "unsealed")]


def test_reseal_adds_new_files_and_preserves_existing_checksums(
    spark, tmp_path, monkeypatch
):
    archive = create_archive(spark, tmp_path, "a", {"old": FULL_CONTENT})
    assert archive.seal(4) == 1
    write_files(
        tmp_path / "a",
        {"old": FULL_CONTENT.upper(), "new": FULL_CONTENT, "next.0._COPYING_": "aa"},
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(versions, "write_bytes", stop)
        archive.seal(5)
    assert archive.seal(5) == 1
    assert rows(archive.scrub(), "rel_path", "verdict", "blocks") == [
        ("new", "intact", 2),
        ("old", "damaged", 3),
    ]
    states_before = file_states(tmp_path)
    assert archive.seal() == 0 and file_states(tmp_path) == states_before


def test_large_file_is_hashed_in_parallel_across_all_cores(spark, tmp_path):
    text = "".join(map(str, range(20_000)))
    files_df = list_files(spark, [write_files(tmp_path, {"large": text})])
    blocks = rows(
        compute_block_digests(files_df, 100).select(
            "start", "md5", spark_partition_id()
        )
    )
    expected = [
        (offset, md5(text[offset : offset + 100]))
        for offset in range(0, len(text), 100)
    ]
    assert [block[:2] for block in blocks] == expected
    assert (
        len({partition_id for *_, partition_id in blocks})
        == spark.sparkContext.defaultParallelism
    )


def test_block_modified_after_verification_leaves_target_unchanged(tmp_path):
    write_files(tmp_path, {"donor": "aaaaXbbb", "target": "old"})
    block_ranges = [
        ("target", f"{tmp_path}/target", f"{tmp_path}/donor", offset, 4, md5(text))
        for offset, text in ((0, "aaaa"), (4, "bbbb"))
    ]
    batch = pa.record_batch(list(zip(*block_ranges, strict=True)), names=list("abcdef"))
    states_before = file_states(tmp_path)
    with pytest.raises(OSError, match="from byte 4"):
        list(file_tasks.assemble_files([batch]))
    assert file_states(tmp_path) == states_before


def test_invalid_archive_operations_are_rejected(spark, tmp_path):
    archive = create_archive(spark, tmp_path, "a", {})
    with pytest.raises(ValueError, match="overlap"):
        SealedArchive(spark, archive.archive, f"{archive.archive}/manifest")
    with pytest.raises(ValueError, match="overlap"):
        archive.repair([archive.archive])
    with pytest.raises(ValueError, match="one byte"):
        archive.seal(0)
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        archive.scrub()
    with pytest.raises(FileNotFoundError, match="no folder"):
        SealedArchive(spark, f"{tmp_path}/typo", archive.manifest).seal()
