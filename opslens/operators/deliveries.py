"""Log delivery checks: duplicate files and delivery lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    sha2,
    struct,
    substring,
    unix_micros,
)

from opslens.functions.basics import floor_div
from opslens.functions.times import HOUR, MICROS_PER_SECOND
from opslens.operators.joins import lookup_join
from opslens.operators.traffic import filter_valid_timestamps
from opslens.workspace import materialize

# Sixty bits of a digest fit in a signed 64-bit integer; four such parts are summed separately.
_PART_HEX_DIGITS = 15
_PARTS = 4


def find_redelivered_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file: the same lines and frequencies, in any order.

    Each file is fingerprinted by its line count and by sums over 240 bits of its lines' SHA-256
    digests. The sums are order-independent and partially aggregated in each task, which avoids
    shuffling lines or comparing files pairwise. The earliest delivered copy is the original.
    """
    hashed = lines.withColumn("digest", sha2("line", 256))
    digest_parts = (
        conv(substring("digest", 1 + part * _PART_HEX_DIGITS, _PART_HEX_DIGITS), 16, 10)
        for part in range(_PARTS)
    )
    digest_sums = (
        F.sum(part.cast("bigint").cast("decimal(28, 0)")) for part in digest_parts
    )
    fingerprints = hashed.groupBy("source_file").agg(
        array(*digest_sums).alias("content"),
        count("*").alias("line_count"),
        F.min("delivered_at").alias("delivered_at"),
    )
    fingerprints = materialize(fingerprints)
    originals = (
        fingerprints.groupBy("content", "line_count")
        .agg(
            F.min(struct("delivered_at", "source_file"))["source_file"].alias(
                "original_file"
            ),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return (
        lookup_join(fingerprints, originals, ["content", "line_count"])
        .where(col("source_file") != col("original_file"))
        .select("source_file", "original_file", "line_count")
    )


def delivery_lag_histogram(requests: DataFrame) -> DataFrame:
    """Count lines per load balancer by request-to-delivery lag in whole hours.

    ``arrived_share`` is the cumulative share of lines delivered within that lag. It shows how long
    a daily report should wait, and how much data a streaming job's ``late_limit`` would drop.
    """
    lag_micros = unix_micros("delivered_at") - unix_micros("requested_at")
    balancer_window = Window.partitionBy("balancer")
    cumulative_count = F.sum("line_count").over(balancer_window.orderBy("hours_late"))
    return (
        filter_valid_timestamps(requests)
        .groupBy(
            "balancer",
            floor_div(lag_micros, HOUR * MICROS_PER_SECOND).alias("hours_late"),
        )
        .agg(count("*").alias("line_count"))
        .withColumn(
            "arrived_share",
            cumulative_count / F.sum("line_count").over(balancer_window),
        )
    )
