"""Tests for log table archival, restore and compaction, including crash recovery at each step."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from opslens.operators.file_copy import move_files
from opslens.plans import table_upkeep
from opslens.plans.log_holds import RetentionHold
from opslens.plans.table_upkeep import TieredLog, MaintenancePolicy
from opslens.sinks import journal
from tests.support import SimulatedCrash, file_states, rows, stop

SCHEMA = "log_year int, log_month int, log_day int, uri string"
UPKEEP = MaintenancePolicy(date(2024, 3, 31), retention_days=30, small_file_bytes=2_000)
OLD = (2024, 2, 29)
OLDER = (2023, 12, 31)
FIRST_KEPT = (2024, 3, 1)
IDLE = (2024, 3, 2)
UNDATED = (1, 1, 1)
LARGE_FILE_URIS = [f"/{i**7}" for i in range(500)]
RETENTION_HOLD = RetentionHold(
    "outage", date(*OLD), date(*FIRST_KEPT), until=date(2024, 4, 7)
)


def folder_of(day):
    return "log_year={}/log_month={}/log_day={}".format(*day)


@pytest.fixture
def log(spark, tmp_path):
    return TieredLog(spark, f"{tmp_path}/a b+c/live", f"{tmp_path}/archive")


def append(log, day, file_name, uris, **extra_columns):
    """Write a Parquet file to a daily partition of the live table and return its rows."""
    path = Path(log.live, folder_of(day), file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({"uri": pa.array(uris, pa.string()), **extra_columns}), path
    )
    return [(*day, uri) for uri in uris]


def populate_log(log):
    """Write partitions covering every maintenance action and return the rows expected afterward."""
    live_rows = append(log, IDLE, "large", LARGE_FILE_URIS) + append(
        log, IDLE, "small", ["/"]
    )
    archive_rows = append(log, OLDER, "alone", ["/"]) + append(
        log, OLD, "large", LARGE_FILE_URIS
    )
    for file_name in ("part-0", "part-[1]"):
        live_rows += append(log, FIRST_KEPT, file_name, ["/", "/"]) + append(
            log, UNDATED, file_name, [file_name]
        )
        archive_rows += append(log, OLD, file_name, ["/", file_name])
    return sorted(
        [("live", *row) for row in live_rows]
        + [("archive", *row) for row in archive_rows]
    )


def count_files_per_day(root):
    data_files = Path(root).glob("log_year=*/*/*/[!._]*")
    return Counter(str(path.parent.relative_to(root)) for path in data_files)


def test_maintenance_archives_and_compacts_only_eligible_partitions(log, tmp_path):
    expected = populate_log(log)
    idle_file_states = file_states(Path(log.live, folder_of(IDLE)))
    assert log.maintain(UPKEEP) == {"merge": 6, "copy": 2}
    assert rows(log.read(SCHEMA)) == expected
    assert count_files_per_day(log.live) == Counter(
        map(folder_of, [FIRST_KEPT, UNDATED, IDLE, IDLE])
    )
    assert count_files_per_day(log.archive) == Counter(
        map(folder_of, [OLDER, OLD, OLD])
    )
    assert file_states(Path(log.live, folder_of(IDLE))) == idle_file_states
    assert sum(len(file_states(directory)) for directory in log.leftovers()) == 8

    states_before = file_states(tmp_path)
    assert log.maintain(UPKEEP) == {}
    assert file_states(tmp_path) == states_before


def test_recovers_from_crash_at_each_step_without_data_loss_or_duplicates(
    log, monkeypatch
):
    def crash_during_step(step):
        call_indices = iter(range(step + 1))

        def failing_move_files(moves_df, count):
            if next(call_indices) < step:
                return move_files(moves_df, count)
            return stop(move_files(moves_df.orderBy("source").limit(2), 2))

        return failing_move_files

    expected = populate_log(log)
    original_states = file_states(log.live).items()
    faults = [
        (table_upkeep, "_merge", stop),
        (journal.MoveJournal, "_apply", stop),
        (journal, "move_files", crash_during_step(0)),
        (journal, "move_files", crash_during_step(1)),
        (journal, "make_folder", stop),
    ]
    for fault_index, fault in enumerate(faults):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(*fault)
            log.maintain(UPKEEP)
        assert (original_states <= file_states(log.live).items()) == (fault_index < 3)
        assert (count_files_per_day(log.archive).total() == 3) == (fault_index >= 3)
        if fault_index:
            with pytest.raises(RuntimeError, match="unfinished"):
                log.read(SCHEMA)
    assert log.maintain(UPKEEP) == {}
    assert rows(log.read(SCHEMA)) == expected


def test_maintenance_terminates_without_data_loss_under_continuous_ingestion(
    log, monkeypatch
):
    def append_then_apply_moves(
        *args, original_carry_out=journal.MoveJournal.carry_out
    ):
        file_name = next(file_names)
        append(log, OLD, file_name, [f"/{file_name}"])
        original_carry_out(*args)

    file_names = iter(["during", "last"])
    append(log, OLD, "part-0", ["/before"])
    monkeypatch.setattr(journal.MoveJournal, "carry_out", append_then_apply_moves)
    log.maintain(UPKEEP)
    actual = rows(log.read(SCHEMA), "tier", "uri")
    assert actual == [("archive", "/before"), ("archive", "/during"), ("live", "/last")]


def test_late_arriving_rows_merge_into_archived_partition_with_schema_evolution(log):
    append(log, OLD, "part-0", ["/early"])
    log.maintain(UPKEEP)
    append(log, OLD, "part-0", ["/late"], note=["new column"])
    assert log.maintain(MaintenancePolicy(date(2024, 3, 31), retention_days=365)) == {
        "merge": 2
    }
    assert rows(log.read(f"{SCHEMA}, note string"), "tier", "uri", "note") == [
        ("archive", "/early", None),
        ("archive", "/late", "new column"),
    ]


def test_compaction_repeats_when_output_files_are_still_small(log, monkeypatch):
    monkeypatch.setattr(table_upkeep, "FILES_PER_READ", 60)
    for i in range(70):
        append(log, FIRST_KEPT, str(i), ["/"] * (i % 2))
    assert (
        log.maintain(MaintenancePolicy(date(2024, 3, 1), 0, small_file_bytes=1_000))[
            "merge"
        ]
        > 72
    )
    assert count_files_per_day(log.live).total() == 1 and log.read(SCHEMA).count() == 35


def get_live_days(log):
    return {row[1:4] for row in rows(log.read(SCHEMA)) if row[0] == "live"}


def test_restored_partitions_stay_live_until_hold_expires(log):
    expected = sorted(row[1:] for row in populate_log(log))
    log.maintain(UPKEEP)
    unaffected_file_states = file_states(Path(log.archive, folder_of(OLDER)))
    assert log.restore(RETENTION_HOLD, RETENTION_HOLD.until, 2_000) == {"copy": 2}
    assert get_live_days(log) == {OLD, FIRST_KEPT, IDLE, UNDATED}
    assert count_files_per_day(log.archive) == {folder_of(OLDER): 1}
    assert file_states(Path(log.archive, folder_of(OLDER))) == unaffected_file_states

    last_day_plan_df = log.plan(MaintenancePolicy(RETENTION_HOLD.until, 30)).where(
        "home = 'live'"
    )
    assert dict(rows(last_day_plan_df, "day", "held_until")) == {
        "0001-01-01": None,
        "2024-02-29": RETENTION_HOLD.until,
        "2024-03-01": RETENTION_HOLD.until,
    }
    log.maintain(MaintenancePolicy(date(2024, 4, 8), 30, 2_000))
    assert get_live_days(log) == {UNDATED}
    assert rows(log.read(SCHEMA).drop("tier")) == expected


def test_interrupted_restore_blocks_only_affected_partitions_until_maintenance_completes_it(
    log, monkeypatch
):
    expected = append(log, OLD, "a", ["/old"]) + append(log, IDLE, "a", ["/idle"])
    log.maintain(UPKEEP)
    expected += append(log, OLD, "a", ["/late"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(journal, "move_files", lambda *args: stop(move_files(*args)))
        log.restore(RETENTION_HOLD, UPKEEP.today)
    assert rows(log.read_days(SCHEMA, date(*FIRST_KEPT), date(*IDLE)), "uri") == [
        ("/idle",)
    ]
    with pytest.raises(RuntimeError, match="unfinished"):
        log.read_days(SCHEMA, date(*OLD), date(*IDLE))

    assert log.maintain(UPKEEP) == {}
    assert rows(log.read(SCHEMA)) == sorted(("live", *row) for row in expected)
    states_before = file_states(log.live)
    assert (
        log.restore(RETENTION_HOLD, UPKEEP.today) == {}
        and file_states(log.live) == states_before
    )


def test_overlapping_holds_can_be_extended_and_released(log):
    def get_planned_tiers():
        return rows(log.plan(UPKEEP), "home", "held_until")

    append(log, OLD, "a", ["/"])
    log.holds.place(RETENTION_HOLD)
    for until in (date(2024, 4, 1), date(2024, 5, 1)):
        log.holds.place(RetentionHold("billing", date(*OLDER), date(*OLD), until))
    assert get_planned_tiers() == [("live", date(2024, 5, 1))]
    log.holds.lift("billing")
    assert log.holds.all() == [RETENTION_HOLD] and get_planned_tiers() == [
        ("live", RETENTION_HOLD.until)
    ]
    log.holds.lift("outage")
    assert get_planned_tiers() == [("archive", None)]


def test_invalid_holds_are_rejected_and_not_persisted(log):
    with pytest.raises(ValueError, match="last day"):
        RetentionHold("backwards", date(*IDLE), date(*OLD), RETENTION_HOLD.until)
    with pytest.raises(ValueError, match="lapsed"):
        log.restore(RETENTION_HOLD, date(2024, 4, 8))
    with pytest.raises(FileNotFoundError):
        log.restore(RETENTION_HOLD, UPKEEP.today)
    with pytest.raises(LookupError):
        log.holds.lift("outage")


def test_invalid_maintenance_requests_are_rejected(spark, log):
    with pytest.raises(ValueError, match="overlap"):
        TieredLog(spark, log.live, f"{log.live}/archive")
    with pytest.raises(ValueError, match="retention"):
        MaintenancePolicy(date(2024, 3, 31), -1)
    with pytest.raises(FileNotFoundError):
        log.maintain(UPKEEP)
    Path(log.live, "batch=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="kept by day"):
        log.maintain(UPKEEP)
