"""Queries on a wide-column table and its pending edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, nvl2

from opslens.functions.text import md5_prefix_to_long
from opslens.operators import cells
from opslens.operators.cell_pivot import CellColumn, RowLayout, parse_row_key_hour
from opslens.operators.cell_profile import profile_cells, suggest_columns
from opslens.operators.cells import CELL_KEY, PurgeRule
from opslens.plans.cell_export import export_cells, import_cells
from opslens.plans.cell_table import CellTable
from opslens.plans.cleanup import purge
from opslens.sources.datasets import read_dataset
from opslens.workspace import new_scratch_path

# Row keys end in an hour timestamp. Keys from 2010 to 2015 are purged; keys without one are suspect.
OLD_KEY_PATTERN = r"yyyymmddhh=201[0-5]\d+\z"
EXPECTED_KEY_PATTERN = r"yyyymmddhh=\d{10}\z"

CELLS_PER_PAGE = 100
NUM_REGIONS = 16

EXPORTED_COLUMNS = (
    CellColumn("views", "d", "views", "bigint", pattern="[0-9]{1,18}"),
    CellColumn("row_state", "d", "state"),
    CellColumn("row_plan", "d", "plan"),
    CellColumn("row_origin", "meta", "origin"),
)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "wide_cells")


def _read_cell_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "cell_edits")


_ROW_AGGREGATES = """
    count(*) AS cell_count,
    list(struct_pack(col_family, qualifier, cell_value) ORDER BY col_family, qualifier) AS cells
"""


def cells_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all rows in key order, each with a sorted list of its cells."""
    return cells.cells_scan(_cells(spark, data_dir))


CELLS_SCAN_SQL = f"SELECT row_key, {_ROW_AGGREGATES} FROM wide_cells GROUP BY ALL"


def cells_scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all rows in key order, paginating the cells of wide rows."""
    return cells.cells_scan_pages(_cells(spark, data_dir), CELLS_PER_PAGE)


CELLS_SCAN_PAGES_SQL = f"""
    SELECT row_key, 1 + (place - 1) // {CELLS_PER_PAGE} AS page_no, {_ROW_AGGREGATES}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY col_family, qualifier) AS place
        FROM wide_cells
    )
    GROUP BY ALL
"""


def cells_balanced_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key ranges that split the table into regions of roughly equal size."""
    return cells.compute_region_splits(_cells(spark, data_dir), NUM_REGIONS)


CELLS_BALANCED_REGIONS_SQL = f"""
    SELECT (1 + earlier * {NUM_REGIONS} // overall)::BIGINT AS region_no, min(row_key) AS first_key,
        max(row_key) AS last_key, count(*) AS row_count, sum(size)::BIGINT AS total_bytes
    FROM (
        SELECT row_key, sum(strlen(row_key || col_family || qualifier || cell_value)) AS size,
            sum(size) OVER (ORDER BY row_key) - size AS earlier, sum(size) OVER () AS overall
        FROM wide_cells GROUP BY row_key
    )
    GROUP BY ALL
"""


def cells_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a backup of all rows affected by pending edits."""
    return cells.cells_get(_cells(spark, data_dir), _read_cell_edits(spark, data_dir))


CELLS_GET_SQL = (
    "SELECT * FROM wide_cells WHERE row_key IN (SELECT row_key FROM cell_edits)"
)


def _apply_edits_sql(edit_kinds: str) -> str:
    return f"""
        SELECT row_key, col_family, qualifier, coalesce(cell_value, '') AS cell_value, edit_seq
        FROM (
            SELECT *, 'put' AS edit_kind FROM wide_cells
            UNION ALL BY NAME
            SELECT * EXCLUDE (attrs), unnest(attrs, recursive := true),
                generate_subscripts(attrs, 1) AS place
            FROM cell_edits WHERE edit_kind IN ({edit_kinds})
        )
        WHERE qualifier IS NOT NULL
        QUALIFY edit_kind = 'put' AND 1 = row_number() OVER (
            PARTITION BY row_key, col_family, qualifier
            ORDER BY edit_seq DESC NULLS LAST, place DESC
        )
    """


EDITED_CELLS_SQL = _apply_edits_sql("'put', 'delete'")


def cells_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table with only the pending puts applied."""
    puts = _read_cell_edits(spark, data_dir).where(col("edit_kind") == "put")
    return cells.cells_put(_cells(spark, data_dir), puts)


CELLS_PUT_SQL = f"""SELECT * EXCLUDE (edit_seq) FROM ({_apply_edits_sql("'put'")})"""


def cells_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table with only the pending deletes applied."""
    deletes = _read_cell_edits(spark, data_dir).where(col("edit_kind") == "delete")
    return cells.cells_delete(_cells(spark, data_dir), cells.explode_edits(deletes))


CELLS_DELETE_SQL = (
    f"""SELECT * EXCLUDE (edit_seq) FROM ({_apply_edits_sql("'delete'")})"""
)


def wide_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table, merge all pending edits into it, and read it back."""
    table = CellTable.create(
        _cells(spark, data_dir), new_scratch_path(spark, "cell-table")
    )
    table.merge(_read_cell_edits(spark, data_dir))
    return table.read().drop("edit_seq")


WIDE_TABLE_UPSERT_SQL = f"SELECT * EXCLUDE (edit_seq) FROM ({EDITED_CELLS_SQL})"


def classify_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row key as ``delete``, ``suspect`` or ``keep`` in a dry run of the purge."""
    return cells.classify_row_keys(
        _cells(spark, data_dir), PurgeRule(OLD_KEY_PATTERN, EXPECTED_KEY_PATTERN)
    )


CLASSIFY_ROW_KEYS_SQL = f"""
    SELECT DISTINCT row_key, CASE
        WHEN regexp_matches(row_key, '{OLD_KEY_PATTERN}') THEN 'delete'
        WHEN regexp_matches(row_key, '{EXPECTED_KEY_PATTERN}') THEN 'keep' ELSE 'suspect'
    END AS key_class, key_class = 'delete' AS deleted
    FROM wide_cells
"""


def purge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class and flag the classes deleted by a purge that includes suspect rows."""
    rule = PurgeRule(OLD_KEY_PATTERN, EXPECTED_KEY_PATTERN, delete_suspects=True)
    return cells.count_rows_by_purge_class(
        cells.classify_row_keys(_cells(spark, data_dir), rule)
    )


PURGE_COUNTS_SQL = f"""
    SELECT key_class, key_class <> 'keep' AS deleted, count(*) AS row_count
    FROM ({CLASSIFY_ROW_KEYS_SQL}) GROUP BY key_class
"""


def purge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out old and suspect rows and return the remaining cells. Nothing is written."""
    rule = PurgeRule(OLD_KEY_PATTERN, EXPECTED_KEY_PATTERN, delete_suspects=True)
    return cells.purge_rows(_cells(spark, data_dir), rule)


PURGE_ROWS_SQL = f"""
    SELECT * FROM wide_cells
    WHERE row_key IN (SELECT row_key FROM ({CLASSIFY_ROW_KEYS_SQL}) WHERE key_class = 'keep')
"""


def wide_row_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table without its old rows. Suspect rows are reported and kept."""
    rule = PurgeRule(OLD_KEY_PATTERN, EXPECTED_KEY_PATTERN)
    return purge(_cells(spark, data_dir), new_scratch_path(spark, "purge"), rule).cells


WIDE_ROW_PURGE_SQL = (
    f"SELECT * FROM wide_cells WHERE NOT regexp_matches(row_key, '{OLD_KEY_PATTERN}')"
)


def wide_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows with an hour-suffixed key as a typed table, storing all other cells separately."""
    layout = RowLayout(EXPORTED_COLUMNS, {"key_hour": parse_row_key_hour()})
    return export_cells(
        _cells(spark, data_dir), new_scratch_path(spark, "cell-export"), layout
    ).rows


WIDE_TABLE_EXPORT_SQL = r"""
    WITH keyed AS (
        SELECT *, regexp_extract(row_key, 'yyyymmddhh=(\d{8}(?:[01]\d|2[0-3]))\z', 1) AS digits,
            try_cast(concat_ws('-', digits[:4], digits[5:6], digits[7:8]) AS DATE)
                + to_hours(try_cast(digits[9:] AS INT)) AS key_hour,
            [col_family, qualifier] AS address
        FROM wide_cells
    ), pivoted AS (
        SELECT row_key, key_hour, count(*) AS cells,
            max(try_cast(cell_value AS BIGINT)) FILTER (
                address = ['d', 'views'] AND regexp_full_match(cell_value, '\d{1,18}')
            ) AS views,
            max(cell_value) FILTER (address = ['d', 'state']) AS row_state,
            max(cell_value) FILTER (address = ['d', 'plan']) AS row_plan,
            max(cell_value) FILTER (address = ['meta', 'origin']) AS row_origin
        FROM keyed WHERE year(key_hour) >= 1970 GROUP BY row_key, key_hour
    )
    SELECT * EXCLUDE (cells),
        cells - list_count([views::VARCHAR, row_state, row_plan, row_origin]) AS overflow_cells
    FROM pivoted
"""


def wide_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values and infer a data type for each column family and qualifier."""
    return profile_cells(_cells(spark, data_dir))


_CELLS_WITH_INFERRED_TYPE = """(
    SELECT *, CASE
        WHEN try_cast(cell_value AS BIGINT)::VARCHAR = cell_value THEN 'bigint'
        WHEN cell_value IN ('true', 'false') THEN 'boolean'
        WHEN try_cast(cell_value AS DATE)::VARCHAR = cell_value
            AND cell_value GLOB '[1-9]???-??-??' THEN 'date'
        ELSE 'string' END AS spelled
    FROM wide_cells
)"""

WIDE_TABLE_PROFILE_SQL = f"""
    SELECT col_family, qualifier, count(*) AS cells,
        count(*) FILTER (cell_value = '') AS empty_cells,
        max(strlen(cell_value))::INT AS longest_bytes,
        count(*) FILTER (spelled = 'bigint') AS bigint_cells,
        count(*) FILTER (spelled = 'boolean') AS boolean_cells,
        count(*) FILTER (spelled = 'date') AS date_cells,
        CASE WHEN cells = empty_cells THEN 'string'
            WHEN 10 * bigint_cells >= 9 * (cells - empty_cells) THEN 'bigint'
            WHEN 10 * boolean_cells >= 9 * (cells - empty_cells) THEN 'boolean'
            WHEN 10 * date_cells >= 9 * (cells - empty_cells) THEN 'date'
            ELSE 'string' END AS data_type
    FROM {_CELLS_WITH_INFERRED_TYPE} GROUP BY col_family, qualifier
"""


def wide_table_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table with the schema inferred from its profile, then read all cells back."""
    cells_df = _cells(spark, data_dir)
    export_dir = new_scratch_path(spark, "cell-export")
    export_cells(
        cells_df, export_dir, RowLayout(suggest_columns(profile_cells(cells_df)))
    )
    return import_cells(spark, export_dir)


WIDE_TABLE_IMPORT_SQL = f"""
    WITH chosen AS (
        FROM ({WIDE_TABLE_PROFILE_SQL}) QUALIFY 20 * cells >= max(cells) OVER ()
        ORDER BY cells DESC, col_family, qualifier LIMIT 64
    )
    SELECT row_key, col_family, qualifier, cell_value,
        if(data_type IN ('string', spelled), data_type, 'overflow') AS stored_as
    FROM {_CELLS_WITH_INFERRED_TYPE} LEFT JOIN chosen USING (col_family, qualifier)
"""


def wide_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge four edit batches, compact twice, and return each cell's base state and latest value."""
    table = CellTable.create(
        _cells(spark, data_dir), new_scratch_path(spark, "cell-table")
    )
    batch_col = floor(md5_prefix_to_long(col("edit_seq").cast("string"), 1) / 4) + 1
    for batch_no in (1, 2, 3, 4):
        table.merge(_read_cell_edits(spark, data_dir).where(batch_col == batch_no))
        if batch_no in (2, 3):
            table.compact()
    base_state = nvl2("cell_value", lit("value"), lit("marker")).alias("base_state")
    base_df = table.base().select(
        *CELL_KEY, base_state, col("edit_seq").alias("base_seq")
    )
    joined_df = (
        table.winners().join(base_df, CELL_KEY, "left").fillna({"base_state": "absent"})
    )
    return joined_df.select(
        *CELL_KEY, "base_state", "base_seq", "cell_value", "edit_seq"
    )


WIDE_TABLE_COMPACTION_SQL = """
    WITH entries AS (
        SELECT *, 'put' AS edit_kind, true AS folded FROM wide_cells
        UNION ALL BY NAME
        SELECT * EXCLUDE (attrs), md5(edit_seq::VARCHAR) < 'c' AS folded,
            unnest(attrs, recursive := true), generate_subscripts(attrs, 1) AS place
        FROM cell_edits WHERE edit_kind IN ('put', 'delete')
    ), histories AS (
        SELECT row_key, col_family, qualifier, list(
            struct_pack(folded, edit_kind, edit_seq, cell_value)
            ORDER BY edit_seq DESC NULLS LAST, place DESC
        ) AS history
        FROM entries WHERE qualifier IS NOT NULL GROUP BY ALL
    )
    SELECT row_key, col_family, qualifier,
        CASE base.edit_kind WHEN 'put' THEN 'value' WHEN 'delete' THEN 'marker' ELSE 'absent'
        END AS base_state, base.edit_seq AS base_seq,
        if(winner.edit_kind = 'put', coalesce(winner.cell_value, ''), NULL) AS cell_value,
        winner.edit_seq AS edit_seq
    FROM (
        SELECT *, history[1] AS winner, [e FOR e IN history IF e.folded][1] AS base FROM histories
    )
"""
