"""Flat CSV reports: HTTP timings, metric density and key-value statistics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from opslens.operators import keyvalue, metrics
from opslens.operators.http_timings import http_phase_timings
from opslens.sinks.reports import write_flat_csv
from opslens.workspace import materialize

# CSV header labels for each report's columns, in output order.
TIMING_LABELS = {
    "dns_ms": "DNS step duration",
    "dns_shared": "DNS connection shared",
    "namelookup_ms": "time_namelookup",
    "connect_step_ms": "Connect step duration",
    "connect_ms": "time_connect",
    "tls_ms": "TLS step duration",
    "headers_sent_ms": "Headers sent after",
    "request_sent_ms": "Full request sent after",
    "pretransfer_ms": "time_pretransfer",
    "first_byte_ms": "First byte received after",
    "starttransfer_ms": "time_starttransfer",
    "total_ms": "time_total",
    "num_connects": "num_connects",
}
DENSITY_LABELS = {
    "metric_namespace": "Namespace",
    "metric_name": "Metric",
    "dim_name": "Dimension Name",
    "dim_value": "Dimension Value",
    "datapoints": "Number of datapoints",
}
KV_BIN_LABELS = {"generation": "Generation", "expiration": "Expiration day"}


def write_timing_report(traces: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write the phase durations of HTTP requests, and return them with their ``request_id``."""
    timings = http_phase_timings(traces)
    write_flat_csv(timings, path, TIMING_LABELS, mode)
    return timings


def write_density_report(
    catalog: DataFrame,
    datapoints: DataFrame,
    folder: str,
    as_of: datetime,
    mode: str = "error",
) -> DataFrame:
    """Write datapoint counts for the two hours before ``as_of``, one CSV per aggregation level."""
    density = materialize(
        metrics.union_density_levels(
            metrics.density_by_dimension(catalog, datapoints, as_of)
        )
    )
    for level, keys in metrics.LEVELS.items():
        labels = {name: DENSITY_LABELS[name] for name in (*keys, "datapoints")}
        rows = density.where(col("report_level") == level)
        write_flat_csv(rows, f"{folder}/{level}", labels, mode)
    return density


def write_version_report(
    records: DataFrame,
    folder: str,
    as_of: datetime,
    *,
    namespace: str | None = None,
    set_name: str | None = None,
    percent: int = 100,
    mode: str = "error",
) -> DataFrame:
    """Write key counts by generation and by expiration day. Sampled counts are not extrapolated.

    A null set name is treated as the empty string.
    """
    normalized = records.fillna({"set_name": ""})
    sampled = keyvalue.kv_sample_scan(normalized, namespace, set_name, percent)
    histograms = materialize(keyvalue.compute_version_histograms(sampled, as_of))
    for report, bin_header in KV_BIN_LABELS.items():
        labels = {
            "kv_namespace": "Namespace",
            "set_name": "Set",
            "bin_label": bin_header,
            "key_count": "Number of keys",
        }
        rows = histograms.where(col("report") == report)
        write_flat_csv(rows, f"{folder}/{report}", labels, mode)
    return histograms
