"""Tests for the table, partition and CSV report sinks."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from opslens.sinks import partitions
from opslens.sinks.reports import (
    SectionHeading,
    ReportSection,
    write_flat_csv,
    write_sectioned_csv,
)
from opslens.sinks.tables import write_table, write_tables
from opslens.sources.tables import CatalogTable, JdbcTable, read_table
from opslens.workspace import ScratchSpace, session_settings
from tests.support import (
    LARGE_DATA_CONF,
    csv_table,
    final_plan,
    report_records,
    report_text,
    rows,
)

COUNTS_SCHEMA = "day int, key string, n bigint"
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r",
    "back\\slash",
    "#",
    "日本",
]


@pytest.fixture(params=["parquet", "json", "catalog"])
def table(request, tmp_path):
    if request.param == "catalog":
        return CatalogTable(tmp_path.name)
    return f"{tmp_path}/table.{request.param}"


def create_section(spark, pairs, title="my title"):
    df = spark.createDataFrame(pairs, "key string, n bigint")
    return ReportSection(SectionHeading(title, ["Key", "Value"]), df, ["key"])


def test_write_table_creates_then_appends(spark, table):
    df = spark.createDataFrame([(1, "a", 1)], COUNTS_SCHEMA)
    write_table(df.limit(0), table, partition_by=["day"])
    assert rows(read_table(spark, table, COUNTS_SCHEMA)) == []
    for _ in range(2):
        write_table(df, table, partition_by=["day"])
    assert rows(read_table(spark, table, COUNTS_SCHEMA)) == [(1, "a", 1)] * 2


def test_jdbc_table_uses_jdbc_writer(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda _, *args: calls.append(args))
    # The URL and password are dummy values.
    target = JdbcTable(
        "jdbc:mysql://db.example/logs", "requests", {"password": "made-up"}
    )
    write_table(spark.range(1), target, partition_by=["id"])
    assert calls == [(target.url, "requests", "append", {"password": "made-up"})]
    assert "made-up" not in repr(target)


def test_jdbc_read_uses_one_partition_per_day(spark, monkeypatch):
    calls = []

    def fake_jdbc_read(_, url, table, predicates=None, properties=None):
        calls.append((table, predicates, properties))
        return spark.sql("VALUES (3, 1), (3, NULL)")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    credentials = {"user": "made-up"}
    read_table(
        spark,
        JdbcTable("jdbc:mysql://db.example/logs", "log", credentials, ["month", "day"]),
    )
    assert calls == [
        ("(SELECT DISTINCT month, day FROM log) parts", None, credentials),
        ("log", ["month = 3 AND day = 1", "month = 3 AND day IS NULL"], credentials),
    ]


def test_concurrent_write_failure_propagates_to_caller(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tables({f"{tmp_path}/new": spark.range(1), str(tmp_path): spark.range(1)})


def test_sectioned_csv_output_format(spark, tmp_path):
    sections = [
        create_section(spark, [("foo", 1), ("bar", 2), ("curry", 1024)]),
        create_section(spark, [], "none"),
    ]
    non_empty_section_text = "my title\nKey,Value\nbar,2\ncurry,1024\nfoo,1\n\n"
    write_sectioned_csv(sections, f"{tmp_path}/all")
    write_sectioned_csv(sections, f"{tmp_path}/filled", skip_empty=True)
    assert (
        report_text(tmp_path / "all") == non_empty_section_text + "none\nKey,Value\n\n"
    )
    assert report_text(tmp_path / "filled") == non_empty_section_text


def test_sectioned_csv_is_sorted_across_part_files(spark, tmp_path):
    pairs = sorted((key, 1) for key in [*EDGE_CASE_STRINGS, *map(str, range(300))])
    with session_settings(spark, LARGE_DATA_CONF):
        write_sectioned_csv(
            [create_section(spark, pairs[::-1], "a, title")], f"{tmp_path}/report"
        )
    assert len(list((tmp_path / "report").glob("part-*"))) > 1
    data_rows = [[key, "1"] for key, _ in pairs]
    assert report_records(tmp_path / "report") == [
        ["a, title"],
        ["Key", "Value"],
        *data_rows,
        [],
    ]


def test_flat_csv_round_trip(spark, tmp_path):
    df = create_section(spark, [(key, 1) for key in EDGE_CASE_STRINGS]).rows
    write_flat_csv(df, f"{tmp_path}/flat", {"key": "A key", "n": "Count"})
    assert csv_table(tmp_path / "flat") == (
        ["A key", "Count"],
        sorted([k, "1"] for k in EDGE_CASE_STRINGS),
    )


def test_report_is_replaced_only_in_overwrite_mode(spark, tmp_path):
    path = f"{tmp_path}/report"
    write_sectioned_csv([create_section(spark, [], "old")], path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_sectioned_csv([create_section(spark, [], "new")], path)
    write_sectioned_csv([create_section(spark, [], "new")], path, mode="overwrite")
    assert report_text(path) == "new\nKey,Value\n\n"


def test_backfill_overwrites_only_partitions_in_date_range(spark, table):
    days = [date(2024, 3, day) for day in range(1, 6)]
    schema = "note string, logdate date"
    existing_df = spark.createDataFrame(
        [("old", day) for day in days if day != days[3]], schema
    )
    write_table(existing_df, table, partition_by=["logdate"])
    source_df = spark.createDataFrame(
        [("new", days[0]), ("new", days[1]), ("new", days[1])], schema
    )
    for _ in range(2):
        partitions.backfill_partitions(
            source_df, table, "logdate", "logdate", days[1], days[3]
        )
        expected = [
            ("new", days[1]),
            ("new", days[1]),
            ("old", days[0]),
            ("old", days[4]),
        ]
        assert rows(read_table(spark, table, schema)) == expected
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def test_backfill_pushes_down_date_filter_and_scans_source_once(
    spark, tmp_path, monkeypatch
):
    def store_and_truncate_source(scratch, df):
        assert "GreaterThan(y,2023)" in final_plan(df)
        staged_df = original_store(scratch, df)
        for part_file in (tmp_path / "source").glob("part-*"):
            part_file.write_bytes(b"")
        return staged_df

    days = [(2023, 12, 30), (2023, 12, 31), (2024, 1, 31), (2024, 2, 1), (2024, 2, 2)]
    spark.createDataFrame(days, "y int, m int, d int").write.parquet(
        f"{tmp_path}/source"
    )
    source_df = spark.read.parquet(f"{tmp_path}/source")
    target = f"{tmp_path}/t"
    original_store = ScratchSpace.store
    monkeypatch.setattr(ScratchSpace, "store", store_and_truncate_source)
    start_date = date(*days[1])
    end_date = date(*days[3])
    partitions.backfill_partitions(
        source_df, target, ["y", "m", "d"], "day", start_date, end_date
    )
    assert rows(spark.read.parquet(target), "y", "m", "d") == days[1:4]


def test_backfill_rejects_reversed_date_range(spark, tmp_path):
    with pytest.raises(ValueError, match="after its end"):
        partitions.backfill_partitions(
            spark.range(1), str(tmp_path), "id", "d", date.max, date.min
        )


def add(spark, path, change_id, *changes):
    def sum_counts(existing_df, updates_df):
        return (
            existing_df.unionByName(updates_df)
            .groupBy("day", "key")
            .agg(F.sum("n").alias("n"))
        )

    partitions.merge_partitions(
        spark.createDataFrame(changes, COUNTS_SCHEMA),
        str(path),
        "day",
        change_id,
        sum_counts,
    )
    return rows(read_table(spark, str(path), COUNTS_SCHEMA))


def test_merge_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    add(spark, tmp_path, "first", (1, "a", 1), (2, "a", 1))
    files_before = sorted((tmp_path / "day=1").iterdir())
    for change_id in ("second", "second", "first"):
        assert add(spark, tmp_path, change_id, (2, "a", 5)) == [
            (1, "a", 1),
            (2, "a", 6),
        ]
    assert add(spark, tmp_path, "empty") == [(1, "a", 1), (2, "a", 6)]
    assert sorted((tmp_path / "day=1").iterdir()) == files_before
    assert not list((tmp_path / "_staged").iterdir())


@pytest.mark.parametrize(
    "days_replaced", [[], [1], [1, 2]], ids=["none", "some", "all"]
)
def test_merge_recovers_from_interrupted_write(
    spark, tmp_path, monkeypatch, days_replaced
):
    original_replace = partitions.replace_partitions

    def replace_then_interrupt(df, *args):
        original_replace(df.where(col("day").isin(days_replaced)), *args)
        raise KeyboardInterrupt

    add(spark, tmp_path, "v1.0", (1, "a", 1), (2, "a", 1))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(partitions, "replace_partitions", replace_then_interrupt)
        add(spark, tmp_path, "v2.0", (1, "a", 10), (2, "a", 10))
    assert add(spark, tmp_path, "v3.0", (2, "a", 100)) == [(1, "a", 11), (2, "a", 111)]
    assert add(spark, tmp_path, "v2.0", (1, "a", 10), (2, "a", 10)) == [
        (1, "a", 11),
        (2, "a", 111),
    ]
