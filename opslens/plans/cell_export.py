"""Convert a wide-column table to a typed table and back, keeping cells that do not fit the schema."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from opslens.operators.cell_pivot import (
    CellColumn,
    RowLayout,
    unpivot_to_cells,
    overflow_cells,
    quarantined_cells,
    typed_rows,
)
from opslens.sinks.tables import write_tables
from opslens.sinks.versions import VersionedDirectory
from opslens.sources.filesystem import read_bytes, write_bytes

logger = logging.getLogger(__name__)

_OUTPUTS = {
    "rows": typed_rows,
    "overflow": overflow_cells,
    "quarantine": quarantined_cells,
}


@dataclass(frozen=True)
class CellExport:
    """Export outputs: typed rows, their overflow cells, and the cells of quarantined rows."""

    rows: DataFrame
    overflow: DataFrame
    quarantine: DataFrame


def export_cells(cells: DataFrame, folder: str, layout: RowLayout) -> CellExport:
    """Write the three outputs, atomically replacing the previous export in ``folder``.

    The export is published only if the output cell count reconciles with the input. A duplicate
    cell in a typed column fails this check and leaves the previous export in place. The column
    mapping is saved alongside the outputs as ``columns.json``.
    """
    spark = cells.sparkSession
    with VersionedDirectory(spark, folder).publishing() as version:
        write_tables(
            {
                f"{version}/{name}": build(cells, layout)
                for name, build in _OUTPUTS.items()
            }
        )
        export = _read_version(spark, version)
        count_expr = sum(
            (count(f"`{column.name}`") for column in layout.columns), lit(0)
        )
        (typed_count,), input_count = export.rows.agg(count_expr).first(), cells.count()
        output_counts = typed_count, export.overflow.count(), export.quarantine.count()
        if sum(output_counts) != input_count:
            raise ValueError(
                f"{sum(output_counts)} of {input_count} cells have a place; is one repeated?"
            )
        mapping = json.dumps([asdict(column) for column in layout.columns], indent=2)
        write_bytes(spark, f"{version}/columns.json", mapping.encode())
    logger.info(
        "%d cells fill columns, %d overflow and %d are quarantined", *output_counts
    )
    return export


def read_export(spark: SparkSession, folder: str) -> CellExport:
    """Read the latest published export in ``folder``."""
    return _read_version(spark, VersionedDirectory(spark, folder).current())


def read_mapping(spark: SparkSession, path: str) -> list[CellColumn]:
    """Read a column mapping from a JSON file."""
    return [CellColumn(**column) for column in json.loads(read_bytes(spark, path))]


def import_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct all cells from the latest export in ``folder``, without a shuffle.

    ``stored_as`` is the type of the cell's column, or ``overflow`` or ``quarantine``. Typed values
    come back in Spark's string format, which matches the original text for suggested columns.
    """
    version = VersionedDirectory(spark, folder).current()
    export = _read_version(spark, version)
    return (
        unpivot_to_cells(export.rows, read_mapping(spark, f"{version}/columns.json"))
        .unionByName(export.overflow.withColumn("stored_as", lit("overflow")))
        .unionByName(export.quarantine.withColumn("stored_as", lit("quarantine")))
    )


def _read_version(spark: SparkSession, version: str) -> CellExport:
    return CellExport(
        **{name: spark.read.parquet(f"{version}/{name}") for name in _OUTPUTS}
    )
