"""Compute phase durations from the timestamps recorded during HTTP requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count

from opslens.functions.basics import fill_null
from opslens.functions.quantiles import approx_quantiles
from opslens.functions.times import millis_between


def http_phase_timings(traces: DataFrame) -> DataFrame:
    """Return the timings of each request in whole milliseconds.

    A skipped DNS, connect or TLS phase has a duration of 0. The other timings are measured from
    the start of the request, and are null on a reused connection, which has no recorded start.
    """

    def get_phase_ms(phase: str) -> Column:
        return fill_null(millis_between(f"{phase}_start", f"{phase}_done"), 0)

    def get_elapsed_ms(end_col: str) -> Column:
        return millis_between(_origin(), end_col)

    dns_ms = get_phase_ms("dns")
    request_sent_ms = get_elapsed_ms("request_sent")
    first_byte_ms = get_elapsed_ms("first_byte")
    return traces.select(
        "request_id",
        dns_ms.alias("dns_ms"),
        "dns_shared",
        dns_ms.alias("namelookup_ms"),
        get_phase_ms("connect").alias("connect_step_ms"),
        get_elapsed_ms("connect_done").alias("connect_ms"),
        get_phase_ms("tls").alias("tls_ms"),
        get_elapsed_ms("headers_sent").alias("headers_sent_ms"),
        request_sent_ms.alias("request_sent_ms"),
        request_sent_ms.alias("pretransfer_ms"),
        first_byte_ms.alias("first_byte_ms"),
        first_byte_ms.alias("starttransfer_ms"),
        get_elapsed_ms("finished").alias("total_ms"),
        "num_connects",
    )


def approx_http_phase_percentiles(traces: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 duration of each phase per URL, excluding skipped phases."""
    phases = {
        "dns": millis_between("dns_start", "dns_done"),
        "connect": millis_between("connect_start", "connect_done"),
        "tls": millis_between("tls_start", "tls_done"),
        "wait": millis_between("request_sent", "first_byte"),
        "total": millis_between(_origin(), "finished"),
    }
    return (
        traces.withColumns(phases)
        .unpivot("target_url", list(phases), "phase", "duration")
        .where(col("duration").isNotNull())
        .groupBy("target_url", "phase")
        .agg(
            count("*").alias("calls"), *approx_quantiles("duration", (50, 95, 99), "ms")
        )
    )


def _origin() -> Column:
    """Return the request start time: DNS start, or connect start if it used an IP address."""
    return coalesce("dns_start", "connect_start")
