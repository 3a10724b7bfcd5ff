"""Profile the columns of a wide-column table and infer a mapping to typed columns."""

import re
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, octet_length, when

from opslens.operators.cell_pivot import CellColumn

# The canonical string format of each type. Only matching values are cast, so that "007" does not
# become "7" after a round trip. The patterns are mutually exclusive.
CANONICAL_TYPE_PATTERNS = {
    "bigint": "0|-?[1-9][0-9]{0,18}",
    "boolean": "true|false",
    "date": "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}",
}

_MAX_NAME_LENGTH = 60


def profile_cells(cells: DataFrame, min_match_percent: int = 90) -> DataFrame:
    """Count cells by type and infer a data type for each family and qualifier.

    The output has ``cells, empty_cells, longest_bytes``, a ``<type>_cells`` count for each type in
    :data:`CANONICAL_TYPE_PATTERNS`, and ``data_type``: the type matching at least
    ``min_match_percent`` of the non-empty cells, or ``string`` if none does. All cells are profiled
    in a single aggregation, without sampling.
    """
    if not 50 < min_match_percent <= 100:
        raise ValueError(
            "a type must fit over 50 and at most 100 percent of a column's cells"
        )
    raw_value = col("cell_value")
    non_empty_count = col("cells") - col("empty_cells")
    type_counts, type_candidates = [], []
    for data_type, pattern in CANONICAL_TYPE_PATTERNS.items():
        typed_value = when(
            raw_value.rlike(rf"\A(?:{pattern})\z"), raw_value.try_cast(data_type)
        )
        type_counts.append(F.count(typed_value).alias(f"{data_type}_cells"))
        meets_threshold = (
            100 * col(f"{data_type}_cells") >= min_match_percent * non_empty_count
        )
        type_candidates.append(when(meets_threshold & (non_empty_count > 0), data_type))
    return (
        cells.groupBy("col_family", "qualifier")
        .agg(
            F.count("*").alias("cells"),
            count_if(raw_value == "").alias("empty_cells"),
            F.max(octet_length(raw_value)).alias("longest_bytes"),
            *type_counts,
        )
        .withColumn("data_type", coalesce(*type_candidates, lit("string")))
    )


def suggest_columns(
    profile: DataFrame,
    max_columns: int = 64,
    min_fill_percent: int = 5,
    reserved: Iterable[str] = (),
) -> list[CellColumn]:
    """Suggest typed columns for the most frequent (family, qualifier) pairs in a profile.

    Ties are broken by family and qualifier. A pair needs at least ``min_fill_percent`` of the top
    pair's cell count; an export keeps all other cells as overflow. Names use a-z, digits and
    underscores, with a numeric suffix if they would collide with each other or a ``reserved`` name.
    """
    most_frequent = profile.orderBy(desc("cells"), "col_family", "qualifier").take(
        max_columns
    )
    used_names = {"row_key", "overflow_cells", *map(str.lower, reserved)}
    columns = []
    for row in most_frequent:
        if 100 * row.cells >= min_fill_percent * most_frequent[0].cells:
            name = _make_unique_name(f"{row.col_family} {row.qualifier}", used_names)
            used_names.add(name)
            pattern = CANONICAL_TYPE_PATTERNS.get(row.data_type)
            columns.append(
                CellColumn(name, row.col_family, row.qualifier, row.data_type, pattern)
            )
    return columns


def _make_unique_name(label: str, used_names: set[str]) -> str:
    base_name = (
        "_".join(re.findall("[a-z0-9]+", label.lower()))[:_MAX_NAME_LENGTH] or "cell"
    )
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    return next(name for name in candidates if name not in used_names)
