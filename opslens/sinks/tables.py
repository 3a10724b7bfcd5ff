"""Writers for whole tables and for the lines rejected during a load."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from opslens.operators.screening import filter_accepted, rejected
from opslens.sources.tables import (
    CatalogTable,
    JdbcTable,
    Table,
    file_format,
    read_table,
)

MAX_CONCURRENT_WRITES = 6


def write_table(
    frame: DataFrame,
    table: Table,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    regroup: bool = True,
) -> None:
    """Write rows to a table, creating it with the DataFrame's schema if it does not exist.

    With ``regroup``, rows are first rebalanced on the partition columns. This writes one file per
    small partition and splits large partitions across tasks, at the cost of a shuffle.
    Partitioning is ignored for JDBC tables.
    """
    if isinstance(table, JdbcTable):
        frame.write.jdbc(table.url, table.name, mode, dict(table.options))
        return
    if partition_by and regroup:
        frame = frame.hint("rebalance", *partition_by)
    writer = frame.write.mode(mode).partitionBy(*partition_by)
    if isinstance(table, CatalogTable):
        writer.saveAsTable(table.name)
    else:
        writer.option("partitionOverwriteMode", "static").save(
            table, file_format(table)
        )


def write_tables(tables: Mapping[str, DataFrame], mode: str = "error") -> None:
    """Write independent tables, keyed by path, concurrently so small jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(frame.sparkSession)(write_table),
                frame,
                path,
                mode,
            )
            for path, frame in tables.items()
        ]
    for future in futures:
        future.result()


def store(
    frame: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame by writing it to ``path`` and reading it back."""
    write_table(frame, path, mode, partition_by)
    return read_table(frame.sparkSession, path, frame.schema)


def write_screened(
    screened: DataFrame,
    table: Table,
    columns: Sequence[str],
    rejected_path: str | None,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    regroup: bool = True,
) -> None:
    """Write accepted rows to a table and rejected lines to ``rejected_path``, if given.

    Rejected lines come from a second scan that skips field extraction, so the input is not cached.
    """
    write_table(
        filter_accepted(screened).select(*columns), table, mode, partition_by, regroup
    )
    if rejected_path is not None:
        write_table(rejected(screened).hint("rebalance"), rejected_path, mode)
