"""Tests for key-value records and wide-column tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from opslens.operators import cells, keyvalue
from opslens.operators.cells import PurgeRule
from opslens.plans import cleanup
from opslens.plans.cell_table import CellTable
from opslens.plans.flat_reports import write_version_report
from opslens.schemas import DATASET_SCHEMAS
from opslens.workspace import session_settings
from tests.support import LARGE_DATA_CONF, csv_table, collect_in_order, rows, utc

NOW = utc("2024-03-31 12:00")


def create_dataset_df(spark, dataset, *records):
    return spark.createDataFrame(records, DATASET_SCHEMAS[dataset])


def edit(seq, operation, *attrs):
    return (seq, operation, "r", "f", list(attrs))


def test_early_expiry_uses_exclusive_threshold_and_is_idempotent(spark, tmp_path):
    ttls = [0, 863_999, 864_000, None]
    records = [("n", "s", f"k{index}", 7, ttl) for index, ttl in enumerate(ttls)]
    records += [("n", "S", "k4", 7, 5), ("n", None, "k5", 7, 5)]
    first_run = cleanup.expire_early(
        create_dataset_df(spark, "kv_records", *records), f"{tmp_path}/1", "n", "s"
    )
    assert (first_run.scanned, first_run.expired) == (4, 2)
    updated_ttls = [
        ttl for _, ttl in rows(first_run.records, "record_key", "ttl_seconds")
    ]
    assert updated_ttls == [1, 1, 864_000, None, 5, 5]
    second_run = cleanup.expire_early(first_run.records, f"{tmp_path}/2", "n", "s")
    assert rows(second_run.records) == rows(first_run.records)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cleanup.expire_early(first_run.records, f"{tmp_path}/1", "n", "s")


def test_smaller_samples_are_subsets_of_larger_samples(spark):
    records_df = create_dataset_df(
        spark, "kv_records", *(("n", "s", f"k{key}", 1, 1) for key in range(500))
    )
    sample_0, sample_10, sample_30, sample_100 = (
        set(rows(keyvalue.kv_sample_scan(records_df, percent=percent)))
        for percent in (0, 10, 30, 100)
    )
    assert (
        set() == sample_0 < sample_10 < sample_30 < sample_100
        and len(sample_100) == 500
    )
    with pytest.raises(ValueError, match="percent"):
        keyvalue.kv_sample_scan(records_df, percent=101)


def test_version_report(spark, tmp_path):
    records = [
        ("n", None, "k", 2**32 - 1, ttl) for ttl in (43_199, 43_200, 2**32 - 1, None)
    ]
    records_df = create_dataset_df(
        spark, "kv_records", *records, ("other", "s", "k", 1, 1)
    )
    write_version_report(records_df, str(tmp_path), NOW, namespace="n")
    assert csv_table(tmp_path / "generation") == (
        ["Namespace", "Set", "Generation", "Number of keys"],
        [["n", "", "4294967295", "4"]],
    )
    expiry_dates = [day for _, _, day, _ in csv_table(tmp_path / "expiration")[1]]
    assert expiry_dates == ["2024-03-31", "2024-04-01", "2160-05-07", "never"]


def test_keys_are_deduplicated_by_latest_write(spark):
    key_versions = [
        ("rewritten", 1, None),
        ("rewritten", 2, 0),
        ("kept", 1, 5),
        ("kept", 1, None),
        ("k", 1, 86_400),
    ]
    records_df = create_dataset_df(
        spark, "kv_records", *(("n", "s", *version) for version in key_versions)
    )
    assert rows(keyvalue.keys_remaining_by_day(records_df, NOW)) == [
        ("n", "s", date(2024, 3, 31), 1, 2),
        ("n", "s", date(2024, 4, 1), 1, 1),
    ]


@pytest.mark.parametrize(
    ("rule", "kept", "suspects"),
    [
        (PurgeRule(r"day=2015\d+\z"), ["day=20150101\n", "day=20160101", "junk"], []),
        (
            PurgeRule(r"day=2015", r"\d{8}\z"),
            ["day=20160101", "junk"],
            [("junk", False)],
        ),
        (PurgeRule(r"day=2015", r"\d{8}\z", True), ["day=20160101"], [("junk", True)]),
    ],
    ids=["no suspect check", "suspects kept", "suspects deleted"],
)
def test_purge(spark, tmp_path, rule, kept, suspects):
    keys = ["day=20150101", "day=20150101\n", "day=20160101", "junk"]
    cells_df = create_dataset_df(
        spark,
        "wide_cells",
        *((key, "f", qualifier, "v") for key in keys for qualifier in "ab"),
    )
    result = cleanup.purge(cells_df, str(tmp_path), rule)
    assert rows(result.cells) == [
        (key, "f", qualifier, "v") for key in kept for qualifier in "ab"
    ]
    assert rows(result.suspects) == suspects
    assert result.deleted_rows == len(keys) - len(kept)


def test_empty_delete_pattern_is_rejected():
    with pytest.raises(ValueError, match="every row"):
        PurgeRule("")


def test_scan_is_in_byte_order_across_partitions(spark):
    keys = ["Z", "é", "\uffff", "😀", *map(str, range(200))]
    cells_df = create_dataset_df(
        spark,
        "wide_cells",
        *((key, f, q, "v") for key in keys for f, q in ("ba", "ab")),
    )
    with session_settings(spark, LARGE_DATA_CONF):
        actual = collect_in_order(cells.cells_scan(cells_df))
    assert actual == [
        (key, 2, [("a", "b", "v"), ("b", "a", "v")]) for key in sorted(keys)
    ]


def test_wide_row_is_paginated_and_counts_as_multiple_regions(spark):
    wide_row_cells = [("b", "", qualifier, "") for qualifier in "vwxyz"]
    cells_df = create_dataset_df(
        spark, "wide_cells", ("a", "", "", ""), *wide_row_cells, ("c", "", "", "")
    )
    pages = rows(
        cells.cells_scan_pages(cells_df, 2), "row_key", "page_no", "cell_count"
    )
    assert pages == [("a", 1, 1), ("b", 1, 2), ("b", 2, 2), ("b", 3, 1), ("c", 1, 1)]
    assert rows(cells.compute_region_splits(cells_df, 4)) == [
        (1, "a", "b", 2, 11),
        (4, "c", "c", 1, 1),
    ]


def test_get_put_and_delete(spark):
    cells_df = create_dataset_df(
        spark, "wide_cells", ("r", "f", "album", "old"), ("s", "f", "album", "other")
    )
    schema = DATASET_SCHEMAS["cell_edits"].replace(
        "cell_value: string", "cell_value: int"
    )
    cells_df = cells.cells_put(
        cells_df, spark.createDataFrame([edit(1, "put", ("rating", 5))], schema)
    )
    assert rows(cells.cells_get(cells_df, ["r", "r", "absent"]), "cell_value") == [
        ("5",),
        ("old",),
    ]
    cells_df = cells.cells_delete(
        cells_df, create_dataset_df(spark, "wide_cells", ("r", "f", "album", ""))
    )
    assert rows(cells_df, "cell_value") == [("5",), ("other",)]


def test_cell_table_merge_is_independent_of_batch_order(spark, tmp_path):
    base_df = create_dataset_df(
        spark, "wide_cells", ("r", "f", "a", "base"), ("r", "f", "kept", "base")
    )
    newer_edits = [
        edit(5, "delete", ("a", None)),
        edit(6, "put", ("", "first"), ("", None), (None, "x")),
    ]
    older_edits = [
        edit(1, "put", ("a", "stale"), ("b", "new")),
        edit(2, "touch", ("kept", "x")),
        edit(3, "put"),
    ]
    table = CellTable.create(base_df, f"{tmp_path}/table")
    for batch in (newer_edits, older_edits, newer_edits + older_edits):
        table.merge(create_dataset_df(spark, "cell_edits", *batch))
    expected = [("", "", 6), ("b", "new", 1), ("kept", "base", None)]
    reopened = CellTable(spark, table.folder)
    assert rows(reopened.read(), "qualifier", "cell_value", "edit_seq") == expected
    assert rows(
        CellTable.create(base_df, table.folder).read().drop("edit_seq")
    ) == rows(base_df)


def test_merge_is_append_only_and_compaction_preserves_tombstones(spark, tmp_path):
    def snapshot_part_files():
        return {(path, path.stat().st_mtime_ns) for path in tmp_path.rglob("part-*")}

    CellTable.create(
        create_dataset_df(spark, "wide_cells", ("r", "f", "a", "base")), str(tmp_path)
    )
    table = CellTable(spark, str(tmp_path), fan_in=2)
    batches = (
        edit(9, "delete", ("a", None)),
        edit(8, "put", ("b", "x")),
        edit(1, "put", ("a", "y")),
    )
    for batch in batches:
        files_before = snapshot_part_files()
        table.merge(create_dataset_df(spark, "cell_edits", batch))
        assert files_before < snapshot_part_files()
    edit_log = table.pending()
    assert edit_log.superseded() == [f"{edit_log.folder}/0-0", f"{edit_log.folder}/1-1"]
    assert rows(table.read(), "qualifier", "cell_value") == [("b", "x")]

    Path(edit_log.folder, "0-1/_SUCCESS").unlink()
    assert rows(table.read(), "qualifier", "cell_value") == [("b", "x")]


def test_empty_set_name_matches_records_without_a_set(spark, tmp_path):
    records_df = create_dataset_df(
        spark, "kv_records", *(("n", name, "k", 1, None) for name in (None, "", "s"))
    )
    report_df = write_version_report(
        records_df, str(tmp_path), utc("2024-01-01"), namespace="n", set_name=""
    )
    assert rows(report_df, "report", "key_count") == [
        ("expiration", 2),
        ("generation", 2),
    ]


def test_cell_table_requires_create_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileNotFoundError):
        CellTable(spark, str(tmp_path)).merge(create_dataset_df(spark, "cell_edits"))
    assert (
        rows(
            CellTable.create(
                create_dataset_df(spark, "wide_cells"), str(tmp_path)
            ).read()
        )
        == []
    )
    assert (tmp_path / "notes.txt").exists()


def test_cell_table_create_rejects_overwriting_its_source(spark, tmp_path):
    table = CellTable.create(
        create_dataset_df(spark, "wide_cells", ("r", "f", "a", "v")), f"{tmp_path}/a b"
    )
    with pytest.raises(ValueError, match="another folder"):
        CellTable.create(table.read(), table.folder)
    assert CellTable.create(table.read(), f"{table.folder}2").read().count() == 1
