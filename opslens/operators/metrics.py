"""Metric density reports, per-period statistics and anomaly detection.

A *series* is a metric with one dimension. Samples are pre-aggregated by period or distinct value
before any sort, so a heavily skewed series does not cause a straggler task.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    inline,
    lag,
    min_by,
    struct,
    when,
)

from opslens.functions.basics import fill_null, sum_where
from opslens.functions.times import (
    HOUR,
    MINUTE,
    timestamp_literal,
    time_bucket_index,
    time_bucket_start,
)
from opslens.operators.joins import lookup_join
from opslens.operators.ordering import exact_medians
from opslens.operators.sessions import with_run_id
from opslens.workspace import materialize

METRIC_KEY = ["metric_namespace", "metric_name"]
SERIES_KEY = [*METRIC_KEY, "dim_name", "dim_value"]

# Grouping columns for each level of the density report.
LEVELS = {"dimension": SERIES_KEY, "metric": METRIC_KEY, "namespace": METRIC_KEY[:1]}

LOOKBACK_S = 2 * HOUR

# Scales the median absolute deviation of normally distributed values to their standard deviation.
MAD_TO_SIGMA = 1.4826


def get_catalog_series(catalog: DataFrame) -> DataFrame:
    """Return the distinct series in the catalog, with their entry count in ``listings``."""
    series = catalog.select(*METRIC_KEY, inline("dimensions")).dropna()
    return series.groupBy(*SERIES_KEY).agg(count("*").alias("listings"))


def density_by_dimension(
    catalog: DataFrame,
    points: DataFrame,
    as_of: datetime,
    lookback_s: int = LOOKBACK_S,
    period_s: int = 1,
    count_repeats: bool = False,
) -> DataFrame:
    """Count the periods with samples in the lookback window for each catalog series, 0 if none.

    With ``count_repeats``, the count is multiplied by the series' number of catalog entries.
    """
    period_counts = (
        _periods_with_samples(points, as_of, lookback_s, period_s)
        .groupBy(*SERIES_KEY)
        .count()
    )
    datapoints = fill_null("count", 0) * (col("listings") if count_repeats else 1)
    series = get_catalog_series(catalog).join(period_counts, SERIES_KEY, "left")
    return series.select(*SERIES_KEY, datapoints.alias("datapoints"))


def density_by_metric(series_density: DataFrame) -> DataFrame:
    """Sum the per-series datapoints by metric."""
    return series_density.groupBy(*LEVELS["metric"]).agg(
        F.sum("datapoints").alias("datapoints")
    )


def density_by_namespace(series_density: DataFrame) -> DataFrame:
    """Sum the per-series datapoints by namespace."""
    return series_density.groupBy(*LEVELS["namespace"]).agg(
        F.sum("datapoints").alias("datapoints")
    )


def union_density_levels(series_density: DataFrame) -> DataFrame:
    """Combine all three levels, tagged by ``report_level``. Rolled-up keys are empty strings."""
    level = coalesce(
        *(when(grouping(keys[-1]) == 0, name) for name, keys in LEVELS.items())
    )
    totals = series_density.groupingSets(list(LEVELS.values()), *SERIES_KEY).agg(
        level.alias("report_level"), F.sum("datapoints").alias("datapoints")
    )
    return totals.fillna("").select("report_level", *SERIES_KEY, "datapoints")


def find_high_resolution_series(
    points: DataFrame, catalog: DataFrame, as_of: datetime, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Find series sampled in consecutive seconds, each with its longest run (earliest on ties)."""
    seconds = with_run_id(
        _periods_with_samples(points, as_of, lookback_s, 1), SERIES_KEY, "period"
    )
    runs = seconds.groupBy(*SERIES_KEY, "run_id").agg(
        count("*").alias("length"), F.min("period").alias("start")
    )
    longest_run_start = min_by("start", struct(-col("length"), "start"))
    high_res = (
        runs.groupBy(*SERIES_KEY)
        .agg(
            F.sum("length").alias("datapoints"),
            F.max("length").alias("longest_run"),
            time_bucket_start(longest_run_start, 1).alias("run_start"),
        )
        .where(col("longest_run") > 1)
    )
    is_listed = col("listings").isNotNull().alias("listed")
    return high_res.join(get_catalog_series(catalog), SERIES_KEY, "left").select(
        *high_res.columns, is_listed
    )


def aggregate_by_period(points: DataFrame, period_s: int = 5 * MINUTE) -> DataFrame:
    """Compute statistics per series and period, with the number of empty periods before each."""
    value = _finite_value()
    periods = points.groupBy(
        *SERIES_KEY, time_bucket_index("ts", period_s).alias("period")
    ).agg(
        count("*").alias("samples"),
        F.sum(value).alias("value_sum"),
        F.min(value).alias("value_min"),
        F.max(value).alias("value_max"),
    )
    previous_period = lag("period").over(
        Window.partitionBy(*SERIES_KEY).orderBy("period")
    )
    return periods.select(
        *SERIES_KEY,
        time_bucket_start("period", period_s).alias("period_start"),
        (col("period") - previous_period - 1).alias("silent_before"),
        "samples",
        "value_sum",
        "value_min",
        "value_max",
    )


def anomalies(
    points: DataFrame,
    train_before: datetime,
    min_train_samples: int = 20,
    z_threshold: float = 3.5,
) -> DataFrame:
    """Count each series' outliers from ``train_before`` onward, training on earlier samples.

    The baseline is the exact median and the spread is the exact median absolute deviation (MAD),
    so spikes in the training data do not inflate the threshold.
    """
    value = col("value")
    is_training = col("trains")
    samples = points.withColumns(
        {
            "value": _finite_value(),
            "trains": col("ts") < timestamp_literal(train_before),
        }
    )
    value_counts = materialize(
        samples.dropna(subset="value").groupBy(*SERIES_KEY, is_training, value).count()
    )
    training = value_counts.where(is_training)

    baselines = exact_medians(training, SERIES_KEY, "value", "count").toDF(
        *SERIES_KEY, "baseline", "trained"
    )
    baselines = materialize(baselines.where(col("trained") >= min_train_samples))
    abs_deviation = F.abs(value - col("baseline"))
    deviations = lookup_join(training, baselines, SERIES_KEY).withColumn(
        "value", abs_deviation
    )
    mads = exact_medians(deviations, SERIES_KEY, "value", "count")
    models = baselines.join(
        mads.select(*SERIES_KEY, col("median").alias("spread")), SERIES_KEY
    )

    is_outlier = abs_deviation > z_threshold * MAD_TO_SIGMA * col("spread")
    return (
        lookup_join(value_counts, models, SERIES_KEY)
        .groupBy(*SERIES_KEY, "trained", "baseline", "spread")
        .agg(
            sum_where(~is_training, "count").alias("scored"),
            sum_where(~is_training & is_outlier, "count").alias("anomalies"),
        )
    )


def _periods_with_samples(
    points: DataFrame, as_of: datetime, lookback_s: int, period_s: int
) -> DataFrame:
    ts = col("ts")
    since = as_of - timedelta(seconds=lookback_s)
    recent = points.where(
        (ts >= timestamp_literal(since)) & (ts < timestamp_literal(as_of))
    )
    return recent.select(
        *SERIES_KEY, time_bucket_index(ts, period_s).alias("period")
    ).distinct()


def _finite_value() -> Column:
    # Spark orders NaN above infinity, so a single comparison excludes both.
    return when(F.abs("sample_value") < float("inf"), col("sample_value"))
