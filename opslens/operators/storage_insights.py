"""Object store analytics: storage usage, stale and duplicate data, replica checks and growth."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    split,
    struct,
    when,
    year,
)

from opslens.functions.basics import sum_where
from opslens.functions.quantiles import approx_quantiles
from opslens.functions.text import before, through_last
from opslens.functions.times import timestamp_literal, utc_date
from opslens.operators.inventory import drop_folder_markers


def aggregate_by_folder(objects: DataFrame) -> DataFrame:
    """Roll up file count, total bytes and latest modification time for folders at every depth.

    A folder is a key prefix ending in ``/``; the empty string is the bucket root. Files are
    pre-aggregated by parent folder, so only those totals are exploded to ancestor folders.
    """
    parent_totals = (
        drop_folder_markers(objects)
        .groupBy("bucket_name", through_last("object_key", "/").alias("home"))
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.max("last_modified").alias("newest"),
        )
    )
    parent = col("home")
    depth = col("folder_depth")
    depths = sequence(lit(0), F.size(split(parent, "/")) - 1)
    prefix = concat(call_function("substring_index", parent, lit("/"), depth), lit("/"))
    return (
        parent_totals.withColumn("folder_depth", explode(depths))
        .withColumn("folder", when(depth == 0, "").otherwise(prefix))
        .groupBy("bucket_name", "folder", "folder_depth")
        .agg(
            F.sum("files").alias("file_count"),
            sum_where(parent == col("folder"), "files").alias("direct_files"),
            F.sum("bytes").alias("total_bytes"),
            F.max("newest").alias("newest"),
        )
    )


def find_stale_folders(objects: DataFrame, cutoff: datetime) -> DataFrame:
    """Find top-level folders with stale files, flagging fully stale folders as ``abandoned``."""
    is_stale = col("last_modified") < timestamp_literal(cutoff)
    is_standard = col("storage_class") == "STANDARD"
    return (
        drop_folder_markers(objects)
        .groupBy("bucket_name", before("object_key", "/").alias("root_folder"))
        .agg(
            count("*").alias("file_count"),
            count_if(is_stale).alias("old_files"),
            sum_where(is_stale, "size_bytes").alias("old_bytes"),
            sum_where(is_stale & is_standard, "size_bytes").alias("old_standard_bytes"),
            F.max("last_modified").alias("newest"),
        )
        .where(col("old_files") > 0)
        .withColumn("abandoned", col("old_files") == col("file_count"))
    )


def compare_replica(
    objects: DataFrame, source_bucket: str, target_bucket: str
) -> DataFrame:
    """Compare a bucket with its replica by key, size and ETag, without reading file contents."""

    def select_files(bucket: str, col_prefix: str) -> DataFrame:
        files = drop_folder_markers(objects.where(col("bucket_name") == bucket))
        return files.select("object_key", "size_bytes", "etag").toDF(
            "object_key", f"{col_prefix}_bytes", f"{col_prefix}_etag"
        )

    etags_match = col("source_etag") == col("target_etag")
    status = (
        when(col("target_bytes").isNull(), "missing")
        .when(col("source_bytes").isNull(), "extra")
        .when(col("source_bytes") != col("target_bytes"), "mismatch")
        .when(etags_match.isNull(), "unverified")
        .when(etags_match, "match")
        .otherwise("mismatch")
    )
    joined = select_files(source_bucket, "source").join(
        select_files(target_bucket, "target"), "object_key", "full"
    )
    return joined.select(
        "object_key", "source_bytes", "target_bytes", status.alias("verdict")
    )


def find_duplicate_content(objects: DataFrame) -> DataFrame:
    """Find duplicate files by ETag and size, reporting the wasted bytes and the earliest copy."""
    files = drop_folder_markers(objects).where(
        col("etag").isNotNull() & (col("size_bytes") > 0)
    )
    earliest_copy = F.min(struct("last_modified", "bucket_name", "object_key"))
    return (
        files.groupBy("etag", "size_bytes")
        .agg(
            count("*").alias("copies"),
            count_distinct("bucket_name").alias("bucket_count"),
            (col("size_bytes") * (count("*") - 1)).alias("wasted_bytes"),
            earliest_copy["bucket_name"].alias("first_bucket"),
            earliest_copy["object_key"].alias("first_key"),
        )
        .where(col("copies") > 1)
    )


def approx_size_quantiles(objects: DataFrame) -> DataFrame:
    """Estimate each bucket's p50, p90 and p99 file sizes. Count and maximum are exact."""
    files = drop_folder_markers(objects)
    return files.groupBy("bucket_name").agg(
        count("*").alias("file_count"),
        *approx_quantiles("size_bytes", (50, 90, 99), "bytes"),
        F.max("size_bytes").alias("max_bytes"),
    )


def fit_growth_trend(
    objects: DataFrame, last_month: date, months: int = 24, horizon: int = 12
) -> DataFrame:
    """Fit a least-squares line to each bucket's month-end sizes and forecast ``horizon`` months.

    Months are numbered 1 to ``months``, ending with ``last_month``. A file counts toward every
    month from its last modification onward, so its contribution to the mean and the slope has a
    closed form. The whole fit therefore takes a single aggregation in exact arithmetic.
    """
    if months < 2:
        raise ValueError("a trend needs at least two months")
    modified = utc_date("last_modified")
    age_months = (
        12 * (last_month.year - year(modified)) + last_month.month - month(modified)
    )
    months_present = col("months_present")
    size = col("size_bytes").cast("decimal(19, 0)")
    sums = (
        drop_folder_markers(objects)
        .withColumn(
            "months_present", greatest(lit(0), least(age_months + 1, lit(months)))
        )
        .groupBy("bucket_name")
        .agg(
            F.sum(when(months_present > 0, col("size_bytes")).otherwise(0)).alias(
                "latest_bytes"
            ),
            F.sum(size * months_present).cast("double").alias("area"),
            F.sum(size * (months_present * (months - months_present)))
            .cast("double")
            .alias("tilt"),
        )
    )
    slope = col("tilt") * 6 / (months**3 - months)
    forecast = col("area") / months + slope * (horizon + (months - 1) / 2)
    return sums.select(
        "bucket_name",
        "latest_bytes",
        slope.alias("bytes_per_month"),
        forecast.alias("forecast_bytes"),
    )
