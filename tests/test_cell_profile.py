"""Tests for wide-column table profiling, suggested mappings and export/import round trips."""

import pytest
from pyspark.sql.functions import lit, nullif

from opslens.operators.cell_pivot import RowLayout
from opslens.operators.cell_profile import profile_cells, suggest_columns
from opslens.plans.cell_export import export_cells, import_cells
from opslens.schemas import DATASET_SCHEMAS
from opslens.workspace import materialize
from tests.support import final_plan, rows

TYPE_MISMATCH_VALUES = [
    "007",
    "-0",
    "+1",
    " 1",
    "1\n",
    str(2**63),
    "TRUE",
    "2023-02-29",
    "2024-1-5",
]
VALUES = {
    ("d", "views"): [
        *map(str, range(-30, 30)),
        str(2**63 - 1),
        str(-(2**63)),
        "",
        *TYPE_MISMATCH_VALUES[:6],
    ],
    ("d", "Views"): ["true", "false"] * 10 + TYPE_MISMATCH_VALUES[6:7],
    ("row", "key"): ["2024-02-29"] * 17 + ["1000-01-01", *TYPE_MISMATCH_VALUES[7:]],
    ("d", "mixed"): ["1"] * 8 + ["one"],
    ("é", ""): [""] * 4,
    ("d", "rare"): ["1"],
}
CELLS = [
    (f"k{index}", *column_key, value)
    for column_key, values in VALUES.items()
    for index, value in enumerate(values)
]


@pytest.fixture(scope="module")
def cells(spark):
    return materialize(
        spark.createDataFrame(CELLS, DATASET_SCHEMAS["wide_cells"]).coalesce(2)
    )


def test_type_inference_requires_90_percent_of_non_empty_cells_in_canonical_form(cells):
    assert rows(profile_cells(cells)) == [
        ("d", "Views", 21, 0, 5, 0, 20, 0, "boolean"),
        ("d", "mixed", 9, 0, 3, 8, 0, 0, "string"),
        ("d", "rare", 1, 0, 1, 1, 0, 0, "bigint"),
        ("d", "views", 69, 1, 20, 62, 0, 0, "bigint"),
        ("row", "key", 20, 0, 10, 0, 0, 18, "date"),
        ("é", "", 4, 4, 0, 0, 0, 0, "string"),
    ]
    with pytest.raises(ValueError, match="over 50"):
        profile_cells(cells, 50)


def test_suggests_frequent_columns_with_unique_sanitized_names(cells):
    profile_df = profile_cells(cells)
    names = [
        column.name for column in suggest_columns(profile_df, reserved=["D_Mixed"])
    ]
    assert names == ["d_views", "d_views_2", "row_key_2", "d_mixed_2", "cell"]
    assert [column.qualifier for column in suggest_columns(profile_df, 2)] == [
        "views",
        "Views",
    ]


@pytest.mark.parametrize("max_columns", [0, 64])
def test_export_import_round_trip_is_lossless(spark, cells, tmp_path, max_columns):
    columns = suggest_columns(profile_cells(cells), max_columns)
    layout = RowLayout(columns, {"usable": nullif("row_key", lit("k3"))})
    export_cells(cells, str(tmp_path), layout)
    imported_df = import_cells(spark, str(tmp_path))
    assert rows(imported_df.drop("stored_as")) == sorted(CELLS)
    assert "Exchange" not in final_plan(imported_df)

    stored_cells = rows(imported_df, "cell_value", "stored_as")
    assert {
        stored_as for value, stored_as in stored_cells if value in TYPE_MISMATCH_VALUES
    } == {"overflow"}
    data_types = {column.data_type for column in columns}
    assert {stored_as for _, stored_as in stored_cells} == {
        "overflow",
        "quarantine",
        *data_types,
    }
