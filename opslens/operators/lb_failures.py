"""Root cause analysis of server errors: find the broadest segments with elevated failure rates.

A *segment* is the set of requests matching given values for a subset of attributes. A candidate
segment must account for a minimum share of all failures, so the number of candidates per attribute
subset is bounded regardless of log size. That bound makes them safe to broadcast. Values with too
few failures on their own are set to null before grouping, which keeps the long tail of clients and
paths out of the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    lit,
    sequence,
    when,
)

from opslens.functions.times import has_valid_log_time
from opslens.functions.web import is_server_error, short_agent, uri_path
from opslens.operators.traffic import drop_probe_traffic
from opslens.schemas import LOG_DATE_COLUMNS
from opslens.workspace import ScratchSpace, materialize

# Maximum number of segments to broadcast.
MAX_SEGMENTS = 250_000


@dataclass(frozen=True)
class SuspectThresholds:
    """Minimum failure count, share of all failures (``1 / one_in``) and lift to flag a segment."""

    min_failed: int = 3
    one_in: int = 1_000
    min_lift: int = 5


def find_failure_drivers(
    log: DataFrame, thresholds: SuspectThresholds | None = None
) -> DataFrame:
    """Find the broadest suspect segments by hour, domain, path, client and user agent.

    Probe traffic and requests without a valid log time are excluded.
    """
    attributes = {
        "clock_hour": format_string(
            "%04d-%02d-%02d %02d", *LOG_DATE_COLUMNS, "log_hour"
        ),
        "domain_name": col("domain_name"),
        "uri_path": uri_path("uri"),
        "source_ip": col("source_ip"),
        "short_agent": short_agent("user_agent"),
    }
    requests = (
        drop_probe_traffic(log).where(has_valid_log_time()).withColumns(attributes)
    )
    return find_broadest_suspect_segments(
        requests, list(attributes), is_server_error("lb_status"), thresholds
    )


def find_broadest_suspect_segments(
    requests: DataFrame,
    attributes: Sequence[str],
    has_failed: Column,
    thresholds: SuspectThresholds | None = None,
) -> DataFrame:
    """Return ``segment_by``, the attributes and ``requests, failed, lift`` per suspect segment.

    A segment is dropped if a proper subset of its conditions is also suspect. Attributes must be
    non-null strings; those a segment does not filter on are returned as empty strings.
    """
    limits = thresholds or SuspectThresholds()
    num_subsets = 2 ** len(attributes) - 1
    if not 0 < num_subsets * limits.one_in <= MAX_SEGMENTS:
        raise ValueError(
            f"the attributes and the share must allow 1 to {MAX_SEGMENTS} segments"
        )
    total_requests, total_failed = requests.agg(
        count("*"), count_if(has_failed)
    ).first()
    has_min_support = col("failed") >= max(
        limits.min_failed, -(-total_failed // limits.one_in), 1
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("requests", "failed")]

    with ScratchSpace() as scratch:
        failed_values = requests.where(has_failed).unpivot(
            [], list(attributes), "attribute", "value"
        )
        failure_counts = failed_values.groupBy("attribute", "value").agg(
            count("*").alias("failed")
        )
        frequent_values = scratch.store(failure_counts.where(has_min_support))
        for name in attributes:
            lookup = broadcast(
                frequent_values.where(col("attribute") == name).select("value")
            )
            joined = requests.join(lookup, col(name) == col("value"), "left")
            requests = joined.withColumn(name, col("value")).drop("value")
        groups = scratch.store(
            requests.groupBy(array(*attributes).alias("values")).agg(
                count("*").alias("requests"), count_if(has_failed).alias("failed")
            )
        )
        failing_segments = _explode_segments(
            groups.where(col("failed") > 0), len(attributes)
        )
        candidates = (
            failing_segments.groupBy("segment")
            .agg(*sum_exprs)
            .where(has_min_support)
            .select("segment")
        )
        observed = col("failed").cast("decimal(19)") * lit(total_requests).cast(
            "decimal(18)"
        )
        expected = col("requests").cast("decimal(19)") * lit(total_failed).cast(
            "decimal(18)"
        )
        suspects = scratch.store(
            _explode_segments(groups, len(attributes))
            .join(broadcast(candidates), "segment", "left_semi")
            .groupBy(col("segment").alias("values"))
            .agg(*sum_exprs)
            .where(observed >= limits.min_lift * expected)
            .withColumn("lift", observed.cast("double") / expected.cast("double"))
        )
        return materialize(
            _format_segments(
                _drop_subsumed_segments(suspects, len(attributes)), attributes
            )
        )


def _explode_segments(groups: DataFrame, num_attributes: int) -> DataFrame:
    """Explode each row into one ``segment`` per non-empty subset of its non-null ``values``."""
    values = col("values")
    subset_mask = col("choice")
    non_null_mask = sum(
        values[i].isNotNull().cast("int") * 2**i for i in range(num_attributes)
    )
    subset_values = (
        when(subset_mask.bitwiseAND(2**i) > 0, values[i]) for i in range(num_attributes)
    )
    return (
        groups.withColumn(
            "choice", explode(sequence(lit(1), lit(2**num_attributes - 1)))
        )
        .where(subset_mask.bitwiseAND(non_null_mask) == subset_mask)
        .withColumn("segment", array(*subset_values))
    )


def _drop_subsumed_segments(suspects: DataFrame, num_attributes: int) -> DataFrame:
    ancestors = _explode_segments(suspects, num_attributes).where(
        col("segment") != col("values")
    )
    subsumed = ancestors.join(
        suspects.select("values").toDF("segment"), "segment", "left_semi"
    )
    return suspects.join(subsumed.select("values"), "values", "left_anti")


def _format_segments(segments: DataFrame, attributes: Sequence[str]) -> DataFrame:
    values = {name: col("values")[i] for i, name in enumerate(attributes)}
    names = (when(value.isNotNull(), name) for name, value in values.items())
    return segments.select(
        concat_ws(",", *names).alias("segment_by"),
        *(coalesce(value, lit("")).alias(name) for name, value in values.items()),
        "requests",
        "failed",
        "lift",
    )
