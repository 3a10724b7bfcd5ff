"""Tests for exactly-once retraction of rows from a stored log table."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from opslens.operators import multisets, sieve
from opslens.operators.file_copy import move_files
from opslens.plans import log_retraction
from opslens.plans.log_retraction import reconcile, retract
from opslens.plans.table_upkeep import TieredLog
from opslens.sinks import journal
from opslens.workspace import session_settings
from tests.support import (
    LARGE_DATA_CONF,
    SimulatedCrash,
    file_states,
    sort_rows,
    rows,
    stop,
)
from tests.test_upkeep import (
    IDLE,
    OLD,
    SCHEMA,
    UNDATED,
    append,
    count_files_per_day,
    folder_of,
)


@pytest.fixture
def log(spark, tmp_path):
    return TieredLog(spark, f"{tmp_path}/a b+c/live", f"{tmp_path}/archive")


def test_retracts_rows_by_count_from_both_tiers_and_preserves_other_files(
    spark, log, tmp_path, monkeypatch
):
    monkeypatch.setattr(log_retraction, "FILES_PER_READ", 3)
    append(
        TieredLog(spark, log.archive, log.live),
        OLD,
        "merged",
        ["/", "/", "/", None, "/a"],
    )
    unaffected_rows = append(log, IDLE, "load-1", ["/", "/b"]) + append(
        log, (2024, 3, 9), "other", ["/"]
    )
    duplicate_rows = append(log, IDLE, "load-2", ["/", "/b"])
    append(log, UNDATED, "part-[1]", ["/u", "/u", "/v"], zone=["east", "west", "north"])
    retractions = [
        *duplicate_rows,
        (*OLD, "/"),
        (*OLD, "/"),
        (*OLD, None),
        (*UNDATED, "/u"),
    ]
    first_load_files = file_states(log.live, "load-1")

    summary_df = retract(log, "doubled", spark.createDataFrame(retractions, SCHEMA))
    assert rows(summary_df.drop("digest")) == [
        (*UNDATED, 1, 1, 1),
        (*OLD, 3, 3, 1),
        (*IDLE, 2, 2, 1),
    ]
    live_rows = [*unaffected_rows, (*UNDATED, "/u"), (*UNDATED, "/v")]
    archived_rows = [("archive", *OLD, "/"), ("archive", *OLD, "/a")]
    assert rows(log.read(SCHEMA)) == sort_rows(
        [*archived_rows, *(("live", *row) for row in live_rows)]
    )
    undated_df = spark.read.parquet(str(Path(log.live, folder_of(UNDATED))))
    assert rows(undated_df) == [("/u", "west"), ("/v", "north")]
    assert file_states(log.live, "load-1") == first_load_files
    assert count_files_per_day(log.live)[folder_of(IDLE)] == 1

    files_before = file_states(tmp_path)
    retry_summary_df = retract(
        log, "doubled", spark.createDataFrame(retractions[::-1], SCHEMA)
    )
    with pytest.raises(ValueError, match="other rows"):
        retract(
            log,
            "doubled",
            spark.createDataFrame([*retractions[:-1], (*UNDATED, "/v")], SCHEMA),
        )
    assert rows(retry_summary_df) == rows(summary_df)
    assert file_states(tmp_path) == files_before


def test_interrupted_retraction_resumes_and_applies_once(spark, log, monkeypatch):
    def move_one_then_crash(moves_df, _):
        stop(move_files(moves_df.orderBy("target").limit(1), 1))

    retractions_df = spark.createDataFrame(
        append(log, IDLE, "load", ["/", "/", "/"])[:1], SCHEMA
    )
    for fault in (
        (journal, "move_files", move_one_then_crash),
        (journal, "make_folder", stop),
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(*fault)
            retract(log, "once", retractions_df)
        with pytest.raises(RuntimeError, match="unfinished"):
            log.read(SCHEMA)
    assert rows(retract(log, "once", retractions_df), "removed") == [(1,)]
    assert rows(log.read(SCHEMA), "uri") == [("/",), ("/",)]


def test_missing_rows_abort_retraction_unless_allowed(spark, log):
    stored_rows = append(log, IDLE, "load", ["/"])
    retractions_df = spark.createDataFrame([*stored_rows * 2, (*OLD, "/")], SCHEMA)
    files_before = file_states(log.live)
    with pytest.raises(LookupError, match="lack 2 "):
        retract(log, "too-many", retractions_df)
    with pytest.raises(ValueError, match="plain name"):
        retract(log, "../elsewhere", retractions_df)
    assert file_states(log.live) == files_before
    summary_df = retract(log, "too-many", retractions_df, allow_absent=True)
    assert rows(summary_df.drop("digest")) == [(*OLD, 1, 0, 0), (*IDLE, 2, 1, 1)]
    assert log.read(SCHEMA).isEmpty()


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session's tasks so far."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_retained_rows_are_shuffled_only_once(spark, log):
    rng = Random(1)
    stored_rows = append(
        log, IDLE, "load", [rng.randbytes(100).hex() for _ in range(20_000)]
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, LARGE_DATA_CONF):
        retract(log, "few", spark.createDataFrame(stored_rows[:20], SCHEMA))
    assert (
        0.5
        < (get_shuffle_write_bytes(spark) - bytes_before)
        / sum(len(uri) for *_, uri in stored_rows)
        < 1.5
    )
    assert rows(log.read(SCHEMA).drop("tier")) == sorted(stored_rows[20:])
    assert count_files_per_day(log.live)[folder_of(IDLE)] == 1


def test_retraction_handles_hash_collisions_and_preserves_column_types(
    spark, log, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(-1).cast("bigint"))
    append(log, IDLE, "load", ["/a", "/a", "/a", "/b", None], size=[1, 1, 2, 1, 1])
    retract(
        log, "one", spark.createDataFrame([(*IDLE, "/a", 1)], f"{SCHEMA}, size int")
    )
    remaining_df = spark.read.parquet(str(Path(log.live, folder_of(IDLE))))
    assert remaining_df.dtypes == [("uri", "string"), ("size", "bigint")]
    assert rows(remaining_df) == [(None, 1), ("/a", 1), ("/a", 2), ("/b", 1)]


def test_bloom_filter_has_bounded_size_and_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "WORD_BITS", 6)
    hashed_df = spark.range(3_000).withColumn("hash", xxhash64("id"))
    bloom_filter_df = sieve.build_bloom_filter(hashed_df.where("id < 250"), "hash")
    candidates, non_matches = (
        rows(df, "id")
        for df in sieve.split_by_bloom_filter(hashed_df, "hash", bloom_filter_df)
    )
    assert bloom_filter_df.count() <= 64 and len(candidates) < 350
    assert candidates[:250] == [(number,) for number in range(250)]
    assert sorted(candidates + non_matches) == rows(hashed_df, "id")


def test_reconcile_counts_missing_and_duplicate_rows_separately(spark):
    stored_rows = [(*IDLE, "/a"), (*IDLE, "/a"), (*UNDATED, None)]
    expected_rows = [(*IDLE, "/a"), (*IDLE, "/b"), (*UNDATED, None), (*OLD, "/")]
    daily_diff_df = reconcile(
        *(spark.createDataFrame(data, SCHEMA) for data in (stored_rows, expected_rows))
    )
    assert rows(daily_diff_df) == [
        (*UNDATED, 1, 1, 0, 0),
        (*OLD, 0, 1, 1, 0),
        (*IDLE, 2, 2, 1, 1),
    ]


def test_rows_are_repeated_in_bounded_steps(spark, monkeypatch):
    monkeypatch.setattr(multisets, "COPIES_PER_STEP", 3)
    repeated_df = multisets.repeat_rows(spark.range(8).selectExpr("id", "id AS n"), "n")
    assert rows(repeated_df) == [
        (number,) for number in range(8) for _ in range(number)
    ]
