"""Seasonal forecasting of hourly request volume."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    unix_date,
    when,
)

from opslens.functions.basics import floor_div, fill_null
from opslens.functions.times import (
    HOUR,
    has_valid_log_time,
    log_date,
    time_bucket_start,
)
from opslens.operators.lb_reports import count_requests
from opslens.operators.traffic import drop_probe_traffic
from opslens.schemas import LOG_DATE_COLUMNS
from opslens.workspace import materialize_measuring

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# Variance above this multiple of the Poisson variance is treated as a real change, not noise.
MAX_DISPERSION = 1.5


def forecast_traffic(
    log: DataFrame, hold_out: bool = True, decay: float = 0.75
) -> DataFrame:
    """Forecast one week of hourly non-probe requests as ``hour_start, actual, predicted``.

    With ``hold_out``, backtest on the log's last seven days, training only on earlier data.
    Otherwise, forecast the week after the log ends. All prior weeks contribute, each weighted
    ``decay`` times as much as the following week. Returns no rows if there is less than a week of
    training data.
    """
    counts = count_requests(
        drop_probe_traffic(log.where(has_valid_log_time())),
        *LOG_DATE_COLUMNS,
        "log_hour"
    )
    epoch_hour = unix_date(log_date()).cast("bigint") * HOURS_PER_DAY + col("log_hour")
    hourly_counts, (min_hour, max_hour) = materialize_measuring(
        counts.select(epoch_hour.alias("hour"), "requests"),
        fill_null(F.min("hour"), 0),
        fill_null(F.max("hour"), 0),
    )
    log_start = min_hour - min_hour % HOURS_PER_DAY
    log_end = max_hour - max_hour % HOURS_PER_DAY + HOURS_PER_DAY
    forecast_start = log_end - HOURS_PER_WEEK if hold_out else log_end
    horizon = HOURS_PER_WEEK if forecast_start - log_start >= HOURS_PER_WEEK else 0
    forecast_hours = log.sparkSession.range(
        forecast_start, forecast_start + horizon, numPartitions=1
    ).toDF("hour")
    history = _densify_active_days(hourly_counts.where(col("hour") < forecast_start))
    stats = forecast_hours.join(
        _build_hour_of_week_stats(history, forecast_start, decay), "hour", "left"
    )

    forecast = _predict(stats.fillna({"latest": 0})).join(hourly_counts, "hour", "left")
    actual = when(col("hour") < log_end, fill_null("requests", 0))
    return forecast.select(
        time_bucket_start("hour", HOUR).alias("hour_start"),
        actual.alias("actual"),
        "predicted",
    )


def _densify_active_days(hourly_counts: DataFrame) -> DataFrame:
    """Zero-fill missing hours on days with traffic. Empty days are skipped as likely log gaps."""
    days = hourly_counts.select(
        floor_div(col("hour"), HOURS_PER_DAY).alias("day")
    ).distinct()
    day_start = col("day") * HOURS_PER_DAY
    hours = days.select(
        explode(sequence(day_start, day_start + HOURS_PER_DAY - 1)).alias("hour")
    )
    return hours.join(hourly_counts, "hour", "left").fillna(0)


def _build_hour_of_week_stats(
    history: DataFrame, forecast_start: int, decay: float
) -> DataFrame:
    """Compute historical hour-of-week statistics for the week starting at ``forecast_start``.

    ``latest`` is the count one week earlier, ``usual`` is the weighted mean of the weeks before
    that, and ``weeks`` is that mean's effective sample size. ``dispersion`` is the
    variance-to-mean ratio of the two most similar consecutive weeks, since a shift in the seasonal
    pattern inflates it for the other pairs.
    """
    age, requests = col("age"), col("requests")
    aligned_history = history.select(
        floor_div(forecast_start - 1 - col("hour"), HOURS_PER_WEEK).alias("age"),
        (pmod(col("hour") - forecast_start, HOURS_PER_WEEK) + forecast_start).alias(
            "hour"
        ),
        requests,
    )
    next_week_requests = lag(requests).over(Window.partitionBy("hour").orderBy(age))
    with_spread = aligned_history.withColumn(
        "spread",
        try_divide((requests - next_week_requests) ** 2, requests + next_week_requests),
    )
    week_window = Window.partitionBy(age)
    has_enough_hours = count("*").over(week_window) > HOURS_PER_WEEK / 2
    weight = when(age > 0, F.pow(decay, age))
    return (
        with_spread.withColumn(
            "spread", when(has_enough_hours, avg("spread").over(week_window))
        )
        .groupBy("hour")
        .agg(
            F.max(when(age == 0, requests)).alias("latest"),
            try_divide(F.sum(weight * requests), F.sum(weight)).alias("usual"),
            try_divide(F.sum(weight) ** 2, F.sum(weight**2)).alias("weeks"),
            F.min("spread").alias("dispersion"),
        )
    )


def _predict(stats: DataFrame) -> DataFrame:
    """Shrink the latest week toward the seasonal baseline, as far as noise explains the deviation.

    The James-Stein shrinkage factor is computed per hour, per day and per hour of day, and the
    smallest is used. The forecast therefore adapts immediately to a shifted peak or a day whose
    traffic stopped. All windows here operate on just the 168 forecast hours.
    """
    week_window = Window.partitionBy()
    hour_of_day_window = Window.partitionBy(pmod("hour", HOURS_PER_DAY))
    latest = col("latest")
    baseline = col("usual")
    effective_weeks = col("weeks")
    day_level = try_divide(
        F.sum(latest).over(_day_window()), F.sum(baseline).over(_day_window())
    )
    pooled_mean = (latest + effective_weeks * baseline) / (effective_weeks + 1)
    with_deviation = (
        stats.withColumn("day_level", day_level)
        .withColumn("usual", baseline * median("day_level").over(week_window))
        .withColumn("surprise", try_divide((latest - baseline) ** 2, pooled_mean))
    )
    noise = least(
        fill_null(F.min("dispersion").over(week_window), 0.0), lit(MAX_DISPERSION)
    )
    max_deviation = greatest(
        col("surprise") / 4,
        *(avg("surprise").over(w) for w in (_day_window(), hour_of_day_window))
    )
    shrinkage = least(
        effective_weeks / (effective_weeks + 1), try_divide(noise, max_deviation)
    )
    predicted = latest + fill_null(shrinkage * (baseline - latest), 0.0)
    return with_deviation.select("hour", F.round(predicted, 3).alias("predicted"))


def _day_window() -> WindowSpec:
    return Window.partitionBy(floor_div(col("hour"), HOURS_PER_DAY))
