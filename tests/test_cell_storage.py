"""Tests for key-range partitioning, compaction and typed export of wide-column tables."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from opslens.operators.cell_pivot import (
    CellColumn,
    RowLayout,
    parse_row_key_hour,
    typed_rows,
)
from opslens.plans import cell_table
from opslens.plans.cell_export import export_cells, read_export
from opslens.plans.cell_table import CellTable
from opslens.queries.cells import EXPORTED_COLUMNS
from opslens.schemas import CELLS_SCHEMA, DATASET_SCHEMAS
from opslens.sinks import versions
from opslens.sinks.key_ranges import find_range_index
from opslens.sources import filesystem
from tests.support import SimulatedCrash, file_states, final_plan, rows, stop, utc

KEYS = [f"k{number:03}" for number in range(200)]


def create_cells_df(spark, cells):
    return spark.createDataFrame(cells, CELLS_SCHEMA).coalesce(1)


def create_edits_df(spark, *edits):
    """Build edits from ``(edit_seq, row_key, value)`` tuples; a None or empty value is a delete."""
    records = [
        {"edit_seq": seq, "edit_kind": "put" if value else "delete", "row_key": key}
        | {"col_family": "f", "attrs": [{"qualifier": "q", "cell_value": value or ""}]}
        for seq, key, value in edits
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records), DATASET_SCHEMAS["cell_edits"]
    )


def values(df):
    return dict(rows(df, "row_key", "cell_value"))


@pytest.fixture
def table(spark, tmp_path):
    base_df = create_cells_df(spark, [(key, "f", "q", "base") for key in KEYS])
    return CellTable.create(base_df, str(tmp_path), range_bytes=400)


def test_range_lookup_uses_byte_order(spark):
    start_keys = ["", "a", "a\0", "é", "\uffff", "😀"]
    keys_df = spark.createDataFrame(
        [(key + suffix,) for key in start_keys for suffix in ("", "\0")], "k string"
    )
    indexed_df = keys_df.select("k", find_range_index("k", start_keys))
    for key, range_index in rows(indexed_df):
        assert range_index == sum(start_key <= key for start_key in start_keys) - 1
    assert "from_json" not in final_plan(indexed_df.toDF("k", "number"))


def test_ranges_are_disjoint_and_pruned_by_get_and_scan(spark, table):
    ranges = table.ranges()
    range_keys = [
        rows(spark.read.parquet(f"{table.folder}/{f}"), "row_key")
        for f in ranges.values()
    ]
    assert len(ranges) > 3 and [key for keys in range_keys for (key,) in keys] == KEYS
    assert [keys[0][0] for keys in range_keys[1:]] == list(ranges)[1:]

    _, second, third, *_ = ranges
    table.merge(create_edits_df(spark, (1, second, "new"), (2, third, "elsewhere")))
    expected_scan = {key: "base" for (key,) in range_keys[1]} | {second: "new"}
    keys_df = spark.createDataFrame(
        [(second,), (second,), (f"{second}x",)], "row_key string"
    )
    get_cases = [(table.get(keys), {second: "new"}) for keys in ([second], keys_df)]
    for df, expected in [*get_cases, (table.scan(second, third), expected_scan)]:
        assert values(df) == expected
        opened = [
            f
            for f in ranges.values()
            if filesystem.reads_from(df, f"{table.folder}/{f}")
        ]
        assert opened == [ranges[second]]


def test_compaction_rewrites_only_modified_ranges_and_keeps_tombstones(spark, table):
    before = file_states(table.folder, "base.*/*/part-*")
    first_range = table.ranges()[""]
    table.merge(
        create_edits_df(spark, (5, "k000", None), (6, "a", None), (7, "k001", "new"))
    )
    expected = values(table.read())
    table.compact()
    after = file_states(table.folder, "part-*")
    assert {str(Path(name).parent) for name in before.keys() - after.keys()} == {
        first_range
    }
    assert len(after.items() - before.items()) == 1 and table.superseded() == []
    assert rows(
        table.base().where("edit_seq > 0"), "row_key", "edit_seq", "cell_value"
    ) == [("a", 6, None), ("k000", 5, None), ("k001", 7, "new")]

    table.merge(
        create_edits_df(spark, (1, "k000", "late"), (2, "a", "late"), (3, "k001", None))
    )
    assert (
        values(table.read())
        == expected
        == dict.fromkeys(KEYS[1:], "base") | {"k001": "new"}
    )


def test_oversized_ranges_split_only_at_row_boundaries(spark, tmp_path):
    wide_row = [("wide", "f", str(number), "x" * 20) for number in range(300)]
    table = CellTable.create(
        create_cells_df(spark, wide_row), str(tmp_path), range_bytes=400
    )
    assert len([folder for folder in table.ranges().values() if folder]) == 1
    table.merge(
        create_edits_df(spark, *((seq, key, "value") for seq, key in enumerate(KEYS)))
    )
    table.compact()
    assert len(table.ranges()) > 4 and table.read().count() == 500


def test_interrupted_compaction_preserves_reads_and_completes_on_retry(
    spark, table, monkeypatch
):
    table.merge(create_edits_df(spark, (5, "k000", None), (6, "k199", "new")))
    expected = rows(table.read())
    steps = (
        (cell_table, "write_ranges"),
        (versions, "write_bytes"),
        (versions, "remove_own"),
    )
    for module, step in steps:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(module, step, stop)
            table.compact()
        assert rows(table.read()) == expected
    table.compact()
    assert rows(table.read()) == expected and table.pending().batches() == 0
    assert table.superseded() == []


def test_superseded_files_from_earlier_run_are_listed_but_not_deleted(
    spark, table, monkeypatch
):
    table.merge(create_edits_df(spark, (1, "k000", "new")))
    superseded_paths = [f"{table.folder}/{table.ranges()['']}", table.pending().folder]
    monkeypatch.setattr(filesystem, "_own_paths", set())
    table.compact()
    assert table.superseded() == superseded_paths and all(
        map(file_states, superseded_paths)
    )


def test_file_count_stays_bounded_over_100_batches(spark, table):
    rng, latest_edits, file_counts = Random(1), {}, []
    for seq in rng.sample(range(100), 100):
        edit = seq, rng.choice(KEYS[::20]), rng.choice([None, f"v{seq}"])
        latest_edits[edit[1]] = max(edit, latest_edits.get(edit[1], edit))
        table.merge(create_edits_df(spark, edit), compact_after=15)
        file_counts.append(len(file_states(table.folder)))
    assert max(file_counts[30:]) <= max(file_counts[:30]) + 4
    expected = dict.fromkeys(KEYS, "base") | {
        key: value for _, key, value in latest_edits.values()
    }
    assert values(table.read()) == {
        key: value for key, value in expected.items() if value
    }


def test_export_routes_each_cell_to_exactly_one_output(spark, tmp_path):
    row_key = "a/yyyymmddhh=2024022923"
    epoch_key = "yyyymmddhh=1970010100"
    valid_cells = [
        (row_key, "d", "views", "007"),
        (row_key, "d", "state", ""),
        (row_key, "meta", "origin", " "),
    ]
    invalid_values = ["", " 7", "-7", "7\n", "٧", "1" * 19]
    overflow = [
        (f"{n}{epoch_key}", "d", "views", text) for n, text in enumerate(invalid_values)
    ]
    overflow += [(row_key, "D", "plan", "case"), (row_key, "meta", "state", "family")]
    invalid_hours = [
        "2023022900",
        "2024010124",
        "2024130100",
        "1969123123",
        "202401010",
        "2024010100\n",
    ]
    quarantine = [
        (f"yyyymmddhh={hour}", "d", q, "1")
        for hour in invalid_hours
        for q in ("views", "")
    ]

    layout = RowLayout(EXPORTED_COLUMNS, {"key_hour": parse_row_key_hour()})
    export = export_cells(
        create_cells_df(spark, valid_cells + overflow + quarantine),
        str(tmp_path),
        layout,
    )
    assert rows(export.rows) == [
        *(
            (f"{n}{epoch_key}", utc("1970-01-01"), None, None, None, None, 1)
            for n in range(6)
        ),
        (row_key, utc("2024-02-29 23:00"), 7, "", None, " ", 2),
    ]
    assert rows(export.overflow) == sorted(overflow)
    assert rows(export.quarantine) == sorted(quarantine)


def test_export_replaces_previous_version_atomically(spark, tmp_path):
    layout = RowLayout([CellColumn("unit.price", "f", "q", "double")])
    folder = str(tmp_path)
    for text in ("junk", "2", "1.5"):
        export_cells(create_cells_df(spark, [("r", "f", "q", text)]), folder, layout)
    assert len(list(tmp_path.iterdir())) == 2
    with pytest.raises(ValueError, match="1 of 2 cells"):
        export_cells(
            create_cells_df(spark, [("r", "f", "q", "3"), ("r", "f", "q", "4")]),
            folder,
            layout,
        )
    export = read_export(spark, folder)
    assert (rows(export.rows), rows(export.overflow)) == ([("r", 1.5, 0)], [])


def test_typed_rows_uses_partial_aggregation_without_collecting_lists(spark):
    plan = final_plan(
        typed_rows(spark.createDataFrame([tuple("rdqv")], CELLS_SCHEMA), RowLayout([]))
    )
    assert (
        "partial_count" in plan
        and "collect_" not in plan
        and plan.count("Exchange") == 1
    )
    with pytest.raises(ValueError, match="of its own"):
        RowLayout([CellColumn("a", "f", "q"), CellColumn("b", "f", "q")])
