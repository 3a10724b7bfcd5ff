"""Skew-resistant ranks, running totals and medians over groups of any size.

A window function processes each group in a single task. Here rows are sorted into range
partitions (``_slice``), so a large group spans many tasks. A *segment* is the part of a group
within one partition, and only one total per segment is carried across partitions.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from opslens.functions.basics import ColumnOrName
from opslens.workspace import ScratchSpace, checkpoint


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered in ``row_no``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn("row_no", row_number().over(window)).where(col("row_no") <= k)


def sort_into_partitions(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort rows, adding the partition ID ``_slice`` and a consecutive ID within it, ``_place``.

    The result is checkpointed, since recomputing the sort could change the partition boundaries.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order_by).withColumns(position_cols))


def number_rows(sorted_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``row_no`` within each group. A group's rows must be contiguous."""
    with_offsets = _join_partition_offsets(
        sorted_df, group_by, _compute_partition_offsets(sorted_df, group_by, count("*"))
    )
    return with_offsets.select(*_data_columns(sorted_df), _row_no())


def iter_batches(
    df: DataFrame,
    row_count: int,
    batch_size: int,
    order_by: Sequence[str],
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield consecutive batches of at most ``batch_size`` rows from a materialized DataFrame."""
    if row_count > batch_size:
        numbered = scratch.store(number_rows(sort_into_partitions(df, *order_by)))
        for offset in range(0, row_count, batch_size):
            yield numbered.where(
                col("row_no").between(offset + 1, offset + batch_size)
            ).drop("row_no")
    elif row_count:
        yield df


def number_sections(sorted_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Number rows as :func:`number_rows` does, and also number the groups in ``section_no``."""
    group_start_flag = (col("_earlier") == 0).cast("int")
    segments = checkpoint(_compute_partition_offsets(sorted_df, group_by, count("*")))
    group_count = col("_opened")
    section_offsets = (
        segments.groupBy("_slice")
        .agg(F.sum(group_start_flag).alias("_opened"))
        .withColumn(
            "_opened", F.sum(group_count).over(Window.orderBy("_slice")) - group_count
        )
    )
    section_no = group_count + F.sum(group_start_flag).over(
        Window.partitionBy("_slice").orderBy("_first")
    )
    numbered = segments.join(section_offsets, "_slice").withColumn(
        "section_no", section_no
    )
    with_offsets = _join_partition_offsets(sorted_df, group_by, numbered)
    return with_offsets.select(*_data_columns(sorted_df), "section_no", _row_no())


def running_total(
    sorted_df: DataFrame, amount_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum over the group's preceding rows as ``earlier`` and its total as ``overall``."""
    return _join_partition_offsets(
        sorted_df,
        group_by,
        _compute_partition_offsets(sorted_df, group_by, F.sum(amount_col)),
    ).select(
        *_data_columns(sorted_df),
        (_cumulative_sum(amount_col) - col(amount_col)).alias("earlier"),
        col("_overall").alias("overall"),
    )


def exact_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` and ``size``, weighting values by ``count_col``.

    The median of an even number of values is the mean of the middle two. Segment sizes identify
    which segments contain the midpoint, and only those are searched.
    """
    sorted_df = sort_into_partitions(
        df.select(*group_by, value_col, count_col), *group_by, value_col
    )
    offset = col("_earlier")
    total = col("_overall")
    contains_median = total.between(2 * offset, 2 * (offset + col("_size")))
    median_segments = _compute_partition_offsets(
        sorted_df, group_by, F.sum(count_col)
    ).where(contains_median)
    lower = F.min(when(2 * col("_seen") >= total, col(value_col)))
    upper = F.min(when(2 * col("_seen") > total, col(value_col)))
    return (
        _join_partition_offsets(sorted_df, group_by, median_segments)
        .withColumn("_seen", _cumulative_sum(count_col))
        .groupBy(*group_by)
        .agg((lower / 2 + upper / 2).alias("median"), F.max(total).alias("size"))
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, group_by: Sequence[str], size_agg: Column
) -> DataFrame:
    """Compute each segment's first row ID, size, offset within its group, and group total."""
    # A group has at most one segment per partition, which bounds the size of this window.
    group_window = Window.partitionBy(*group_by)
    return (
        sorted_df.groupBy("_slice", *group_by)
        .agg(F.min("_place").alias("_first"), size_agg.alias("_size"))
        .withColumn(
            "_earlier",
            F.sum("_size").over(group_window.orderBy("_slice")) - col("_size"),
        )
        .withColumn("_overall", F.sum("_size").over(group_window))
    )


def _join_partition_offsets(
    sorted_df: DataFrame, group_by: Sequence[str], offsets: DataFrame
) -> DataFrame:
    """Join rows to segment offsets on a null-safe struct key. No key spans multiple partitions."""
    join_key = struct("_slice", *group_by)
    keyed_offsets = offsets.withColumn("_piece", join_key).drop("_slice", *group_by)
    return sorted_df.withColumn("_piece", join_key).join(keyed_offsets, "_piece")


def _data_columns(sorted_df: DataFrame) -> list[str]:
    return [name for name in sorted_df.columns if name not in ("_slice", "_place")]


def _cumulative_sum(amount_col: str) -> Column:
    return col("_earlier") + F.sum(amount_col).over(
        Window.partitionBy("_first").orderBy("_place")
    )


def _row_no() -> Column:
    return (col("_earlier") + col("_place") - col("_first") + 1).alias("row_no")
