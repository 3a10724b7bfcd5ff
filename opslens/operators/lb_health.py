"""Error and latency metrics for load balancers and their backends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, struct

from opslens.functions.basics import fill_null
from opslens.functions.quantiles import approx_quantiles
from opslens.functions.times import (
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from opslens.functions.web import is_server_error
from opslens.operators.fleet import is_live, with_monitored
from opslens.operators.sessions import with_run_id
from opslens.operators.traffic import drop_probe_traffic, filter_valid_timestamps


def lb_error_bursts(
    requests: DataFrame, bucket_s: int = 10 * MINUTE, min_error_rate: float = 0.5
) -> DataFrame:
    """Find each balancer's runs of consecutive time buckets at or above ``min_error_rate``."""
    buckets = (
        filter_valid_timestamps(requests)
        .groupBy("balancer", time_bucket_index("requested_at", bucket_s).alias("slot"))
        .agg(count("*").alias("requests"), _count_failures())
    )
    failing_buckets = buckets.where(col("failed") >= min_error_rate * col("requests"))
    return (
        with_run_id(failing_buckets, ["balancer"], "slot")
        .groupBy("balancer", "run_id")
        .agg(
            time_bucket_start(F.min("slot"), bucket_s).alias("burst_start"),
            time_bucket_start(F.max("slot") + 1, bucket_s).alias("burst_end"),
            F.sum("requests").alias("requests"),
            F.sum("failed").alias("failed"),
        )
        .drop("run_id")
    )


def lb_backend_health(
    requests: DataFrame, instances: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return requests, failures and mean latency per backend, with its host and monitoring status.

    IP addresses get reused, so each one is attributed to the most recently fetched live host.
    """
    backends = (
        requests.where(col("backend_ip").isNotNull())
        .groupBy("backend_ip")
        .agg(
            count("*").alias("requests"),
            _count_failures(),
            avg("backend_seconds").alias("mean_seconds"),
        )
    )
    hosts = (
        instances.where(is_live())
        .groupBy(col("private_ip").alias("backend_ip"))
        .agg(max_by(struct("instance_id", "zone"), "doc_seq").alias("host"))
        .select("backend_ip", "host.*")
    )
    return backends.join(with_monitored(hosts, clients), "backend_ip", "left").select(
        *backends.columns,
        "instance_id",
        fill_null("monitored", False).alias("monitored"),
    )


def approx_lb_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency of served, non-probe requests per balancer and day."""
    served_requests = drop_probe_traffic(requests).where(
        col("backend_seconds").isNotNull()
    )
    return (
        filter_valid_timestamps(served_requests)
        .groupBy("balancer", utc_date("requested_at").alias("log_date"))
        .agg(
            count("*").alias("requests"),
            *approx_quantiles("backend_seconds", (50, 95, 99), "seconds"),
        )
    )


def _count_failures() -> Column:
    return count_if(is_server_error("lb_status")).alias("failed")
