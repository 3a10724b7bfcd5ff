"""Partition-level overwrites, backfills and merges that leave other partitions unchanged."""

import re
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, make_date
from pyspark.sql.types import StructType

from opslens.functions.basics import ColumnOrName, as_column
from opslens.sources.filesystem import (
    list_child_names,
    exists,
    is_committed,
    make_folder,
    own_folder,
)
from opslens.sources.tables import CatalogTable, file_format, read_table
from opslens.workspace import ScratchSpace, cached, session_settings

# Takes the existing rows of the affected partitions and the changes; returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def replace_partitions(
    rows: DataFrame, table: str | CatalogTable, partition_col: str
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    spark = rows.sparkSession
    rows = rows.hint("rebalance", partition_col)
    if isinstance(table, CatalogTable):
        # insertInto ignores the equivalent writer option and would truncate the whole table.
        with session_settings(
            spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            columns = spark.table(table.name).columns
            rows.select(*columns).write.insertInto(table.name, overwrite=True)
    else:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(partition_col).save(table, file_format(table))


def backfill_partitions(
    source: DataFrame,
    target: str | CatalogTable,
    date_col: ColumnOrName | Sequence[str],
    partition_col: str,
    start: date,
    end: date,
) -> None:
    """Rebuild the target's daily partitions from ``start`` to ``end`` inclusive.

    ``date_col`` is the source date column, or the year, month and day column names, which allow
    predicate pushdown. The source is scanned once. Days without source rows are cleared. The result
    depends only on the source, so an interrupted backfill can be recovered by rerunning it.
    """
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    if not isinstance(date_col, Column | str):
        parts = [col(name) for name in date_col]
        source = source.where(
            _is_on_or_after(*parts, start)
            & ~_is_on_or_after(*parts, end + timedelta(1))
        )
        date_col = make_date(*parts)
    rows = source.withColumn(partition_col, as_column(date_col).cast("date"))
    rows = rows.where(col(partition_col).between(start, end))
    with ScratchSpace() as scratch:
        staged = scratch.store(rows)
        days_with_data = set(_partition_values(staged, partition_col))
        replace_partitions(staged, target, partition_col)
    days = {start + timedelta(days=offset) for offset in range((end - start).days + 1)}
    for day in sorted(days - days_with_data):
        _clear_partition(rows, target, partition_col, day)


def merge_partitions(
    changes: DataFrame,
    path: str,
    partition_col: str,
    change_id: str | int,
    merge: MergeFunction,
) -> None:
    """Merge changes into the table at ``path``, exactly once per ``change_id``.

    Only the affected partitions are read and rewritten. The merged rows are fully staged before
    any partition is overwritten, so the next call can complete an interrupted merge without
    applying changes twice. Concurrent writers are not supported.
    """
    spark = changes.sparkSession
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", str(change_id)):
        raise ValueError(f"a change id must be a plain name, not {change_id!r}")
    _recover_interrupted_merges(spark, path, partition_col, changes.schema)
    with cached(changes):
        # Stateful streaming requires every batch to be evaluated, even a skipped one.
        affected = _partition_values(changes, partition_col)
        if exists(spark, f"{path}/_merged/{change_id}"):
            return
        make_folder(spark, path)
        existing = read_table(spark, path, changes.schema).where(
            col(partition_col).isin(affected)
        )
        cast_columns = (
            col(field.name).cast(field.dataType) for field in changes.schema
        )
        with own_folder(spark, f"{path}/_staged/{change_id}") as staged:
            merge(existing, changes).select(*cast_columns).write.parquet(staged)
            _publish(spark, staged, path, partition_col, changes.schema, change_id)


def upsert_by_keys(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts rows by ``keys``."""

    def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return existing.join(changes, list(keys), "left_anti").unionByName(changes)

    return merge


def _recover_interrupted_merges(
    spark: SparkSession, path: str, partition_col: str, schema: StructType
) -> None:
    for name in list_child_names(spark, f"{path}/_staged"):
        staged = f"{path}/_staged/{name}"
        change_id = name.rpartition(".")[0]
        if is_committed(spark, staged) and not exists(
            spark, f"{path}/_merged/{change_id}"
        ):
            _publish(spark, staged, path, partition_col, schema, change_id)


def _publish(
    spark: SparkSession,
    staged: str,
    path: str,
    partition_col: str,
    schema: StructType,
    change_id: str | int,
) -> None:
    replace_partitions(read_table(spark, staged, schema), path, partition_col)
    make_folder(spark, f"{path}/_merged/{change_id}")


def _is_on_or_after(year: Column, month: Column, day: Column, first: date) -> Column:
    within_year = (month > first.month) | ((month == first.month) & (day >= first.day))
    return (year > first.year) | ((year == first.year) & within_year)


def _partition_values(rows: DataFrame, partition_col: str) -> list:
    """Collect the distinct partition values; the result is no larger than Spark's file index."""
    return rows.agg(collect_set(partition_col)).first()[0]


def _clear_partition(
    rows: DataFrame, table: str | CatalogTable, partition_col: str, day: date
) -> None:
    spark = rows.sparkSession
    if isinstance(table, CatalogTable):
        spark.sql(
            f"INSERT OVERWRITE TABLE {table.name} PARTITION (`{partition_col}` = '{day}') "
            "SELECT * FROM {nothing}",
            nothing=rows.select(*spark.table(table.name).columns)
            .drop(partition_col)
            .limit(0),
        )
    elif exists(spark, partition := f"{table}/{partition_col}={day}"):
        rows.drop(partition_col).limit(0).write.save(
            partition, file_format(table), "overwrite"
        )
