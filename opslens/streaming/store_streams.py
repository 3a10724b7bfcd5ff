"""Streaming jobs for metric samples, object listings and cell edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from opslens.functions.times import MINUTE
from opslens.operators.inventory import drop_folder_markers
from opslens.operators.metrics import METRIC_KEY, SERIES_KEY, get_catalog_series
from opslens.plans.cell_table import CellTable
from opslens.sinks.deltas import DeltaLog
from opslens.sinks.tables import write_table
from opslens.streaming.runner import apply_watermark, start_job

SLICE_S = 24 * MINUTE
COMPACT_AFTER = 1_000

# Spark does not handle skew in streaming joins, so salt each series across this many buckets.
SERIES_SALT_BUCKETS = 16

_DENSITY_SLICES_SCHEMA = """
    metric_namespace string, metric_name string, dim_name string, dim_value string,
    slice_start timestamp, datapoints bigint
"""
OBJECT_COUNTERS_SCHEMA = """
    bucket_name string, storage_class string, file_count bigint, total_bytes bigint,
    oldest timestamp, newest timestamp
"""


def track_metric_density(
    points: DataFrame,
    catalog: DataFrame,
    folder: str,
    every: str | None = None,
    late_limit: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count datapoints per catalog series and 24-minute slice, for :func:`read_metric_density`.

    The state is the set of distinct second offsets per series and slice. Each set is partially
    aggregated before the shuffle and holds at most 1,440 entries. Each batch appends the sizes of
    the sets it updated.
    """
    salts = explode(sequence(lit(0), lit(SERIES_SALT_BUCKETS - 1)))
    matched_df = points.withColumn(
        "salt", pmod(F.hash("ts"), SERIES_SALT_BUCKETS)
    ).join(
        get_catalog_series(catalog).withColumn("salt", salts),
        [*SERIES_KEY, "salt"],
        "left_semi",
    )
    offset_s = pmod(unix_seconds("ts"), SLICE_S).cast("smallint")
    series_counts_df = (
        apply_watermark(matched_df, "ts", late_limit)
        .groupBy(*SERIES_KEY, window("ts", f"{SLICE_S} seconds"))
        .agg(size(collect_set(offset_s)).cast("bigint").alias("datapoints"))
        .withColumn("slice_start", col("window.start"))
    )
    write_batch = _open_density_log(points.sparkSession, folder).absorb
    return start_job(
        series_counts_df, folder, "update", write_batch, every, state_partitions
    )


def read_metric_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current datapoint count per metric and slice."""
    grouped = (
        _open_density_log(spark, folder).read().groupBy(*METRIC_KEY, "slice_start")
    )
    return grouped.agg(F.sum("datapoints").alias("datapoints"))


def track_object_counters(
    objects: DataFrame,
    folder: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain running totals per bucket and storage class from a streamed object listing."""
    totals_df = (
        drop_folder_markers(objects)
        .fillna({"storage_class": ""})
        .groupBy("bucket_name", "storage_class")
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("last_modified").alias("oldest"),
            F.max("last_modified").alias("newest"),
        )
    )

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        write_table(batch_df, f"{folder}/table", "overwrite")

    return start_job(
        totals_df, folder, "complete", overwrite_table, every, state_partitions
    )


def apply_cell_edits(
    edits: DataFrame,
    table: CellTable,
    folder: str,
    every: str | None = None,
    compact_after: int = COMPACT_AFTER,
) -> StreamingQuery:
    """Merge puts and deletes into a cell table as they arrive, in any order.

    The table is compacted whenever ``compact_after`` batches are pending.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df, compact_after)

    return start_job(edits, folder, "append", write_batch, every)


def _open_density_log(spark: SparkSession, folder: str) -> DeltaLog:
    """Open the density log. Counts only increase, so the maximum is also the latest."""

    def get_latest_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*SERIES_KEY, "slice_start").agg(
            F.max("datapoints").alias("datapoints")
        )

    return DeltaLog(spark, f"{folder}/table", _DENSITY_SLICES_SCHEMA, get_latest_counts)
