"""Statistics and early expiry on the record metadata of a key-value store.

A record with a null ``ttl_seconds`` never expires. A null set name is reported as an empty string.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_first,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from opslens.functions.basics import fill_null
from opslens.functions.text import md5_prefix_to_long
from opslens.functions.times import DAY, timestamp_literal, utc_date

SET_KEY = ["kv_namespace", "set_name"]
EXPIRY_THRESHOLD_S = 10 * DAY


def in_set(namespace: str | None, set_name: str | None) -> Column:
    """Return an exact-match predicate on namespace and set. ``None`` matches any value."""
    predicate = lit(True)
    for column, value in zip(SET_KEY, (namespace, set_name), strict=True):
        if value is not None:
            predicate &= col(column).eqNullSafe(value)
    return predicate


def kv_sample_scan(
    records: DataFrame,
    namespace: str | None = None,
    set_name: str | None = None,
    percent: int = 100,
) -> DataFrame:
    """Sample a set deterministically by key hash. Smaller samples are subsets of larger ones."""
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    filtered = records.where(in_set(namespace, set_name))
    return (
        filtered
        if percent == 100
        else filtered.where(md5_prefix_to_long("record_key", 8) % 100 < percent)
    )


def kv_by_generation(records: DataFrame) -> DataFrame:
    """Count records per set and generation (the number of times a record was written)."""
    return _count_per_set(records, col("generation"))


def kv_by_expiry_day(records: DataFrame, as_of: datetime) -> DataFrame:
    """Count records per set and UTC expiry day, which is null for records that never expire."""
    return _count_per_set(records, _expiry_day(as_of).alias("expiry_day"))


def compute_version_histograms(records: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the generation and expiry histograms in a single scan.

    Returns ``report``, ``bin_label`` and ``key_count`` per set.
    """
    bins = {
        "generation": col("generation").cast("string"),
        "expiration": fill_null(_expiry_day(as_of).cast("string"), "never"),
    }
    unpivoted = records.withColumns(bins).unpivot(
        SET_KEY, list(bins), "report", "bin_label"
    )
    return _count_per_set(unpivoted, col("report"), col("bin_label"))


def approx_generation_counts(records: DataFrame, percent: int = 10) -> DataFrame:
    """Estimate each namespace's generation histogram from a sample of its keys."""
    if percent == 0:
        raise ValueError("nothing can be estimated from an empty sample")
    sample = kv_sample_scan(records, percent=percent)
    return sample.groupBy("kv_namespace", "generation").agg(
        count("*").alias("sampled"),
        F.round(count("*") * 100 / percent).cast("bigint").alias("estimate"),
    )


def kv_expiry_counts(
    records: DataFrame, threshold_s: int = EXPIRY_THRESHOLD_S
) -> DataFrame:
    """Count the records scanned per set and those that :func:`kv_expire_soon` would expire."""
    return (
        _fill_null_set_names(records)
        .groupBy(*SET_KEY)
        .agg(
            count("*").alias("scanned"),
            count_if(col("ttl_seconds") < threshold_s).alias("would_expire"),
        )
    )


def kv_expire_soon(
    records: DataFrame,
    namespace: str | None = None,
    set_name: str | None = None,
    threshold_s: int = EXPIRY_THRESHOLD_S,
) -> DataFrame:
    """Flag the set's records with a TTL below ``threshold_s`` and set their TTL to one second."""
    should_expire = fill_null(
        in_set(namespace, set_name) & (col("ttl_seconds") < threshold_s), False
    )
    ttl = when(should_expire, 1).otherwise(col("ttl_seconds"))
    return records.withColumns({"ttl_seconds": ttl, "expired": should_expire})


def keys_remaining_by_day(records: DataFrame, as_of: datetime) -> DataFrame:
    """Count the keys that expire, and those that remain afterwards, per set and expiry day.

    Keys scanned more than once are deduplicated by highest generation, then by longest TTL.
    """
    ttl = col("ttl_seconds")
    latest_ttl = F.max(struct("generation", ttl.isNull(), ttl))["ttl_seconds"]
    deduplicated = (
        _fill_null_set_names(records)
        .groupBy(*SET_KEY, "record_key")
        .agg(latest_ttl.alias("ttl_seconds"))
    )
    expiry_desc_window = Window.partitionBy(*SET_KEY).orderBy(
        desc_nulls_first("expiry_day")
    )
    return (
        kv_by_expiry_day(deduplicated, as_of)
        .withColumnRenamed("key_count", "expiring")
        .withColumn(
            "remaining", F.sum("expiring").over(expiry_desc_window) - col("expiring")
        )
        .where(col("expiry_day").isNotNull())
    )


def _fill_null_set_names(records: DataFrame) -> DataFrame:
    return records.fillna({"set_name": ""})


def _count_per_set(records: DataFrame, *bins: Column) -> DataFrame:
    return (
        _fill_null_set_names(records)
        .groupBy(*SET_KEY, *bins)
        .agg(count("*").alias("key_count"))
    )


def _expiry_day(as_of: datetime) -> Column:
    return utc_date(
        timestamp_seconds(unix_seconds(timestamp_literal(as_of)) + col("ttl_seconds"))
    )
