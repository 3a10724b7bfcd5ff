"""Queries on the metric catalog and its samples."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import metrics
from opslens.plans.flat_reports import write_density_report
from opslens.queries.inputs import SNAPSHOT_SECONDS, SNAPSHOT_TIME, time_bucket_sql
from opslens.sources.datasets import read_dataset
from opslens.workspace import new_scratch_path

_SERIES_KEY = "metric_namespace, metric_name, dim_name, dim_value"
_RECENT_SECONDS = f"""(
    SELECT DISTINCT {_SERIES_KEY}, epoch_us(ts) // 1000000 AS second FROM metric_points
    WHERE second >= {SNAPSHOT_SECONDS} - 7200 AND second < {SNAPSHOT_SECONDS}
)"""


def _read_metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "metric_catalog")


def _read_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "metric_points")


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct series in the catalog with its occurrence count."""
    return metrics.get_catalog_series(_read_metric_catalog(spark, data_dir))


METRIC_SERIES_SQL = f"""
    SELECT {_SERIES_KEY}, count(*) AS listings
    FROM (SELECT *, unnest(dimensions, recursive := true) FROM metric_catalog)
    WHERE dim_name IS NOT NULL AND dim_value IS NOT NULL GROUP BY ALL
"""


def density_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datapoints per catalog series over the last two hours."""
    catalog = _read_metric_catalog(spark, data_dir)
    points = _read_metric_points(spark, data_dir)
    return metrics.density_by_dimension(catalog, points, SNAPSHOT_TIME)


def _density_sql(group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, count(second) AS datapoints
        FROM ({METRIC_SERIES_SQL}) LEFT JOIN {_RECENT_SECONDS} USING ({_SERIES_KEY}) GROUP BY ALL
    """


DENSITY_BY_DIMENSION_SQL = _density_sql(_SERIES_KEY)


def density_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datapoints per metric over the last two hours."""
    return metrics.density_by_metric(density_by_dimension(spark, data_dir))


DENSITY_BY_METRIC_SQL = _density_sql("metric_namespace, metric_name")


def density_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datapoints per namespace over the last two hours."""
    return metrics.density_by_namespace(density_by_dimension(spark, data_dir))


DENSITY_BY_NAMESPACE_SQL = _density_sql("metric_namespace")


def metric_density_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last two hours' datapoint counts at three grains as CSV, and return them."""
    catalog = _read_metric_catalog(spark, data_dir)
    points = _read_metric_points(spark, data_dir)
    return write_density_report(
        catalog, points, new_scratch_path(spark, "density"), SNAPSHOT_TIME
    )


METRIC_DENSITY_REPORT_SQL = f"""
    SELECT 'dimension' AS report_level, * FROM ({DENSITY_BY_DIMENSION_SQL})
    UNION ALL
    SELECT 'metric', metric_namespace, metric_name, '', '', datapoints
    FROM ({DENSITY_BY_METRIC_SQL})
    UNION ALL
    SELECT 'namespace', metric_namespace, '', '', '', datapoints FROM ({DENSITY_BY_NAMESPACE_SQL})
"""


def metric_dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with one-second resolution, including those missing from the catalog."""
    return metrics.find_high_resolution_series(
        _read_metric_points(spark, data_dir),
        _read_metric_catalog(spark, data_dir),
        SNAPSHOT_TIME,
    )


METRIC_DENSE_SERIES_SQL = f"""
    WITH numbered AS (
        SELECT *, second - row_number() OVER (PARTITION BY {_SERIES_KEY} ORDER BY second) AS run
        FROM {_RECENT_SECONDS}
    ), runs AS (
        SELECT {_SERIES_KEY}, run, count(*) AS n, min(second) AS start FROM numbered GROUP BY ALL
    )
    SELECT {_SERIES_KEY}, sum(n)::BIGINT AS datapoints, max(n) AS longest_run,
        make_timestamp(1000000 * first(start ORDER BY n DESC, start)) AS run_start,
        count(listings) > 0 AS listed
    FROM runs LEFT JOIN ({METRIC_SERIES_SQL}) USING ({_SERIES_KEY}) GROUP BY ALL HAVING max(n) > 1
"""


def metric_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series into five-minute periods and report gaps in the data."""
    return metrics.aggregate_by_period(_read_metric_points(spark, data_dir))


METRIC_PERIOD_ROLLUP_SQL = f"""
    SELECT {_SERIES_KEY}, period_start, date_diff(
            'minute', lag(period_start) OVER (PARTITION BY {_SERIES_KEY} ORDER BY period_start),
            period_start
        ) // 5 - 1 AS silent_before,
        count(*) AS samples, sum(v) AS value_sum, min(v) AS value_min, max(v) AS value_max
    FROM (
        SELECT *, {time_bucket_sql("ts", 300)} AS period_start,
            if(isfinite(sample_value), sample_value, NULL) AS v
        FROM metric_points
    )
    GROUP BY {_SERIES_KEY}, period_start
"""


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per series since the last hour began, with earlier samples as the baseline."""
    return metrics.anomalies(
        _read_metric_points(spark, data_dir), SNAPSHOT_TIME - timedelta(hours=1)
    )


METRIC_ANOMALIES_SQL = f"""
    WITH samples AS (
        SELECT {_SERIES_KEY}, sample_value AS v, epoch(ts) < {SNAPSHOT_SECONDS} - 3600 AS trains
        FROM metric_points WHERE isfinite(sample_value)
    ), levels AS (
        SELECT {_SERIES_KEY}, count(*) AS trained, median(v) AS baseline
        FROM samples WHERE trains GROUP BY ALL HAVING count(*) >= 20
    ), models AS (
        SELECT {_SERIES_KEY}, trained, baseline, median(abs(v - baseline)) AS spread
        FROM levels JOIN samples USING ({_SERIES_KEY}) WHERE trains GROUP BY ALL
    )
    SELECT models.*, count(*) FILTER (NOT trains) AS scored,
        count(*) FILTER (NOT trains AND abs(v - baseline) > 3.5 * 1.4826 * spread) AS anomalies
    FROM models JOIN samples USING ({_SERIES_KEY}) GROUP BY ALL
"""
