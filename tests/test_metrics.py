"""Tests for metric density, metric statistics and HTTP timings."""

import math
from datetime import timedelta

from opslens.operators import metrics
from opslens.plans import flat_reports
from opslens.schemas import DATASET_SCHEMAS
from tests.support import csv_table, rows, utc

NOW = utc("2024-03-31 12:00")


def ago(seconds):
    return NOW - timedelta(seconds=seconds)


def points(spark, *samples):
    return spark.createDataFrame(
        [
            ("ns", 'a "b", c', "host", host, ago(age), value)
            for host, age, value in samples
        ],
        DATASET_SCHEMAS["metric_points"],
    )


def catalog(spark, *hosts):
    entries = [("ns", 'a "b", c', [("host", host) for host in hosts] + [None])]
    return spark.createDataFrame(
        [*entries, ("ns", "bare", []), ("x", "y", None)],
        DATASET_SCHEMAS["metric_catalog"],
    )


def test_density_counts_distinct_seconds_within_window(spark):
    ages = (7200.5, 7200, 10.2, 10.7, 0)
    points_df = points(
        spark, *(("busy", age, None) for age in ages), ("unlisted", 5, 1.0)
    )
    catalog_df = catalog(spark, "busy", "busy", "silent", None)

    def compute_density(**options):
        return rows(
            metrics.density_by_dimension(catalog_df, points_df, NOW, **options),
            "dim_value",
            "datapoints",
        )

    assert compute_density() == [("busy", 2), ("silent", 0)]
    assert compute_density(count_repeats=True) == [("busy", 4), ("silent", 0)]


def test_density_report_writes_three_aggregation_levels(spark, tmp_path):
    points_df = points(spark, ("a", 5, 1.0), ("", 5, 1.0))
    flat_reports.write_density_report(
        catalog(spark, "a", ""), points_df, str(tmp_path), NOW
    )
    assert csv_table(tmp_path / "namespace") == (
        ["Namespace", "Number of datapoints"],
        [["ns", "2"]],
    )
    assert csv_table(tmp_path / "metric")[1] == [["ns", 'a "b", c', "2"]]
    header, series = csv_table(tmp_path / "dimension")
    assert header[2:4] == ["Dimension Name", "Dimension Value"]
    assert [row[3:] for row in series] == [["", "1"], ["a", "1"]]


def test_high_resolution_series_reports_earliest_longest_run(spark):
    ages_by_host = {"dense": (50, 30, 29, 29, 10, 9), "sparse": (5, 3)}
    points_df = points(
        spark,
        *((host, age, 1.0) for host, ages in ages_by_host.items() for age in ages),
    )
    series_df = metrics.find_high_resolution_series(points_df, catalog(spark), NOW)
    assert [row[3:] for row in rows(series_df)] == [("dense", 5, 2, ago(30), False)]


def test_rollup_excludes_non_finite_values(spark):
    values = [
        (1200, 1.0),
        (1200, 2.0),
        (901, math.inf),
        (300, math.nan),
        (1, None),
        (1, -math.inf),
    ]
    periods_df = metrics.aggregate_by_period(
        points(spark, *(("a", age, value) for age, value in values))
    )
    assert [row[4:] for row in rows(periods_df)] == [
        (ago(1200), None, 3, 3.0, 1.0, 2.0),
        (ago(300), 2, 3, None, None, None),
    ]


def test_anomaly_detection(spark):
    samples = [("flat", 5, 0.1)] * 20 + [
        ("flat", 0, value) for value in (0.1, 0.11, math.nan)
    ]
    samples += [("ramp", 5, float(value)) for value in range(20)] + [
        ("ramp", 0, 35.0),
        ("ramp", 0, 36.0),
    ]
    samples += (
        [("short", 5, 1.0)] * 19
        + [("short", 5, math.inf)]
        + [("unscored", 5, 2.0)] * 21
    )
    assert [
        row[3:] for row in rows(metrics.anomalies(points(spark, *samples), NOW))
    ] == [
        ("flat", 20, 0.1, 0.0, 2, 1),
        ("ramp", 20, 9.5, 5.0, 2, 1),
        ("unscored", 21, 2.0, 0.0, 0, 0),
    ]


def test_timing_report(spark, tmp_path):
    def create_trace(request_id, *offsets_ms):
        timestamps = (
            None if ms is None else NOW + timedelta(milliseconds=ms)
            for ms in offsets_ms
        )
        return (request_id, "http://example.com", *timestamps, False, 1)

    traces = [
        create_trace(1, 0, 27.4, 27.6, 43.1, None, None, 43.3, 43.4, 141.2, 141.6),
        create_trace(2, None, None, 5, 3.5, 6, 9, None, 10, 11, 12),
        create_trace(3, None, None, None, None, None, None, 1, 2, 3, 4),
    ]
    traces_df = spark.createDataFrame(traces, DATASET_SCHEMAS["http_traces"])
    assert rows(flat_reports.write_timing_report(traces_df, f"{tmp_path}/report")) == [
        (1, 27, False, 27, 15, 43, 0, 43, 43, 43, 141, 141, 141, 1),
        (2, 0, False, 0, -1, -1, 3, None, 5, 5, 6, 6, 7, 1),
        (3, 0, False, 0, 0, None, 0, None, None, None, None, None, None, 1),
    ]
    header, csv_rows = csv_table(tmp_path / "report")
    assert len(header) == 13
    assert ",".join(csv_rows[-1]) == "27,false,27,15,43,0,43,43,43,141,141,141,1"
