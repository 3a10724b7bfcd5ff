"""Table sources: Parquet or JSON files, catalog tables and JDBC tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class CatalogTable:
    """A named table in the session catalog."""

    name: str


@dataclass(frozen=True)
class JdbcTable:
    """A database table. ``options`` are Spark's JDBC options, such as ``user`` or ``batchsize``.

    Reads use one partition per distinct combination of values in the integer ``split_by`` columns.
    """

    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: Sequence[str] = ()


# A string is treated as a file or directory path.
Table = str | CatalogTable | JdbcTable


def file_format(path: str) -> str:
    """Infer the format from the extension: JSON Lines for .json and .jsonl, otherwise Parquet."""
    return "json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet"


def read_table(
    spark: SparkSession, table: Table, schema: str | StructType | None = None
) -> DataFrame:
    """Read a table. Given a schema, return its columns in order, regardless of partitioning."""
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    match table:
        case CatalogTable(name):
            df = spark.table(name)
        case JdbcTable(url, name, options):
            predicates = (
                _build_partition_predicates(spark, table) if table.split_by else None
            )
            df = spark.read.jdbc(
                url, name, predicates=predicates or None, properties=dict(options)
            )
        case path:
            df = spark.read.load(path, file_format(path), read_schema)
    return df.select(*read_schema.names) if read_schema else df


def _build_partition_predicates(spark: SparkSession, table: JdbcTable) -> list[str]:
    """Build one JDBC predicate per partition. The DISTINCT query is pushed down to the database."""
    distinct_query = (
        f"(SELECT DISTINCT {', '.join(table.split_by)} FROM {table.name}) parts"
    )
    return [
        " AND ".join(
            f"{column} IS NULL" if value is None else f"{column} = {int(value)}"
            for column, value in zip(table.split_by, row, strict=True)
        )
        for row in spark.read.jdbc(
            table.url, distinct_query, properties=dict(table.options)
        ).collect()
    ]
