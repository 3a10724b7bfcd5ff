"""Validate sketches against exact results and evaluate models on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit, md5, sequence, when

from opslens.functions.times import log_date
from opslens.operators import lb_routes
from opslens.operators.lb_clients import approx_distinct_clients
from opslens.operators.lb_forecast import forecast_traffic
from opslens.operators.lb_scanners import compute_scanner_scores
from opslens.queries import http, keyvalue, lb_lines, lb_table, storage
from opslens.queries.inputs import IS_REAL_TRAFFIC, LB_REQUESTS, read_lb_log
from opslens.schemas import LB_LOG_SCHEMA
from tests.support import lb_row, rows, sql_rows, utc

LATENCIES_SQL = f"""
    SELECT balancer, requested_at::DATE, backend_seconds FROM {LB_REQUESTS}
    WHERE {IS_REAL_TRAFFIC} AND requested_at IS NOT NULL AND backend_seconds IS NOT NULL
"""
DURATIONS_SQL = """
    FROM (
        SELECT target_url, unnest(['dns', 'connect', 'tls', 'wait', 'total']), (
            epoch_us(unnest([dns_done, connect_done, tls_done, first_byte, finished]))
            - epoch_us(unnest([dns_start, connect_start, tls_start, request_sent,
                coalesce(dns_start, connect_start)]))
        ) // 1000 AS duration
        FROM http_traces
    )
    WHERE duration IS NOT NULL
"""
SIZES_SQL = (
    "SELECT bucket_name, size_bytes FROM object_listing WHERE object_key NOT LIKE '%/'"
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large", "hostile"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def area_under_curve(labelled_scores):
    negatives = sorted(score for label, score in labelled_scores if not label)
    doubled_ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for label, s in labelled_scores
        if label
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negatives))


@pytest.mark.parametrize(
    ("query", "sql", "fractions"),
    [
        (lb_lines.approx_lb_latency_percentiles, LATENCIES_SQL, (0.5, 0.95, 0.99)),
        (http.approx_http_phase_percentiles, DURATIONS_SQL, (0.5, 0.95, 0.99)),
        (storage.approx_object_size_quantiles, SIZES_SQL, (0.5, 0.9, 0.99)),
    ],
    ids=["latencies", "durations", "sizes"],
)
def test_quantiles_are_observed_values_within_rank_error(
    spark, any_dir, query, sql, fractions
):
    groups = defaultdict(list)
    for *key, value in sql_rows(any_dir, sql):
        groups[tuple(key)].append(value)
    for row, (key, values) in zip(
        rows(query(spark, any_dir)), groups.items(), strict=True
    ):
        assert row[: len(key) + 1] == (*key, len(values))
        for fraction, estimate in zip(fractions, row[len(key) + 1 :], strict=False):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (fraction + 0.002) * len(values)
            assert upper_rank >= (fraction - 0.002) * len(values)


def test_approx_distinct_clients_are_within_tolerance(spark, any_dir):
    exact = sql_rows(
        any_dir,
        f"""SELECT domain_name, make_date(log_year, log_month, log_day), count(*), list(source_ip)
        FROM lb_log WHERE log_year <> 1 AND {IS_REAL_TRAFFIC} GROUP BY ALL""",
    )
    clients = {(domain, day): set(addresses) for domain, day, _, addresses in exact}
    estimates = rows(lb_table.approx_lb_distinct_clients(spark, any_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for domain, day, _, day_clients, week_clients in estimates:
        week_ips = set().union(
            *(clients.get((domain, day - timedelta(lag)), ()) for lag in range(7))
        )
        assert day_clients == pytest.approx(len(clients[domain, day]), rel=0.03, abs=1)
        assert week_clients == pytest.approx(len(week_ips), rel=0.03, abs=1)


def test_large_distinct_counts_ignore_duplicates_and_order(spark):
    address = explode(sequence(lit(1), lit(60_000)).cast("array<string>"))
    log_df = spark.createDataFrame([lb_row()], LB_LOG_SCHEMA).withColumn(
        "source_ip", address
    )
    [baseline] = rows(approx_distinct_clients(log_df), "day_clients", "week_clients")
    shuffled_df = log_df.union(log_df).repartition(5)
    assert rows(
        approx_distinct_clients(shuffled_df), "day_clients", "week_clients"
    ) == [baseline]
    assert baseline == pytest.approx((60_000, 60_000), rel=0.03)


def test_generation_estimates_are_within_tolerance(spark, large_dir):
    estimates_df = keyvalue.approx_kv_generation_counts(spark, large_dir)
    estimates = {
        (namespace, generation): n for namespace, generation, _, n in rows(estimates_df)
    }
    exact_sql = "SELECT kv_namespace, generation, count(*) FROM kv_records GROUP BY ALL"
    for namespace, generation, count in sql_rows(large_dir, exact_sql):
        assert (
            abs(estimates.get((namespace, generation), 0) - count)
            <= 15 * math.sqrt(count) + 30
        )


def assert_forecast_beats_seasonal_naive(spark, data_dir):
    hourly_sql = f"""
        SELECT make_timestamp(log_year, log_month, log_day, log_hour, 0, 0), count(*)
        FROM lb_log WHERE log_year <> 1 AND {IS_REAL_TRAFFIC} GROUP BY ALL
    """
    counts = defaultdict(int, sql_rows(data_dir, hourly_sql))
    forecast = rows(lb_table.lb_traffic_forecast(spark, data_dir))
    hours, actual, predicted = zip(*forecast, strict=True)
    assert len(hours) == 168 and min(predicted) >= 0
    assert list(actual) == [counts[hour] for hour in hours]
    last_week = [counts[hour - timedelta(7)] for hour in hours]
    assert math.dist(actual, predicted) < math.dist(actual, last_week)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_forecast_on_sparse_and_dense_traffic(spark, data_root, scale):
    assert_forecast_beats_seasonal_naive(spark, str(data_root / scale))


def test_forecast_on_sample_data(spark, sample_dir):
    assert_forecast_beats_seasonal_naive(spark, sample_dir)


def create_hourly_log_df(spark, counts):
    """Build a log DataFrame with the given hourly request counts, starting on 2024-01-01."""
    timestamps = (
        utc("2024-01-01") + timedelta(hours=hour) for hour in range(len(counts))
    )
    hourly_rows = [
        (*lb_row(log_month=ts.month, log_day=ts.day, log_hour=ts.hour), int(count))
        for ts, count in zip(timestamps, counts, strict=True)
    ]
    hourly_df = spark.createDataFrame(hourly_rows, f"{LB_LOG_SCHEMA}, count int")
    return hourly_df.withColumn("count", explode(array_repeat(lit(0), "count")))


# Pattern name -> (number of weeks, request rate as a function of day and hour).
SEASONAL_PATTERNS = {
    "moved peak": (
        4,
        lambda day, hour: 20 + 100 * (0 <= hour - (9 if day < 14 else 18) <= 3),
    ),
    "silent weekday": (4, lambda day, hour: 0 if day >= 14 and day % 7 == 3 else 50),
    "level shift": (4, lambda day, hour: 20 if day < 14 else 45),
    "twelve weeks": (12, lambda day, hour: 5 + hour + day / 10),
}


@pytest.mark.parametrize("rhythm", SEASONAL_PATTERNS)
def test_forecast_adapts_to_traffic_pattern_changes(spark, rhythm):
    weeks, rate = SEASONAL_PATTERNS[rhythm]
    counts = np.random.default_rng(1).poisson(
        [rate(*divmod(n, 24)) for n in range(168 * weeks)]
    )
    _, actual, predicted = zip(
        *rows(forecast_traffic(create_hourly_log_df(spark, counts))), strict=True
    )
    assert math.dist(actual, predicted) <= 1.05 * math.dist(actual, counts[-336:-168])


def test_oldest_week_affects_forecast(spark):
    counts = np.random.default_rng(2).poisson(10, 12 * 168)
    forecast = rows(forecast_traffic(create_hourly_log_df(spark, counts)))
    counts[5] += 10
    assert rows(forecast_traffic(create_hourly_log_df(spark, counts)))[5] != forecast[5]


def test_forecast_ignores_gap_after_early_outlier_date(spark, large_dir):
    log_df = read_lb_log(spark, large_dir)
    outlier_df = spark.createDataFrame([lb_row(log_year=1970)], LB_LOG_SCHEMA)
    assert rows(forecast_traffic(log_df.union(outlier_df))) == rows(
        forecast_traffic(log_df)
    )


def test_held_out_week_does_not_leak_into_forecast(spark, large_dir):
    log_df = read_lb_log(spark, large_dir)
    forecast = rows(forecast_traffic(log_df), "hour_start", "predicted")
    doubled_holdout_df = log_df.union(log_df.where(log_date() >= forecast[0][0].date()))
    assert (
        rows(forecast_traffic(doubled_holdout_df), "hour_start", "predicted")
        == forecast
    )


def test_forecast_requires_one_week_of_training_data(spark):
    def create_constant_log(days):
        return spark.createDataFrame(
            [lb_row(log_day=day + 1) for day in range(days)], LB_LOG_SCHEMA
        )

    assert forecast_traffic(create_constant_log(13)).count() == 0
    assert all(
        actual == predicted
        for _, actual, predicted in rows(forecast_traffic(create_constant_log(14)))
    )
    forecast = rows(forecast_traffic(create_constant_log(7), hold_out=False))
    assert len(forecast) == 168 and forecast[7] == (utc("2024-03-08 07:00"), None, 1.0)


def test_scanner_scores_beat_404_rate_baseline(spark, large_dir):
    rates_404 = dict(
        sql_rows(
            large_dir,
            "SELECT source_ip, avg((lb_status = '404')::INT) FROM lb_log GROUP BY 1",
        )
    )
    scored = rows(lb_table.lb_scanner_classifier(spark, large_dir))
    assert [row[0] for row in scored] == list(rates_404)
    assert all(0 <= score <= 1 for *_, score in scored)
    model_scores = [(label, score) for _, label, held_out, score in scored if held_out]
    baseline_scores = [
        (label, rates_404[ip]) for ip, label, held_out, _ in scored if held_out
    ]
    assert area_under_curve(model_scores) > area_under_curve(baseline_scores)


def test_scanners_with_a_single_404_rank_first(spark):
    def build_requests(client):
        if client % 6 == 0:
            return [("ZmEu", "404")]
        return [
            ("Browser", s) for s in (["404", "200"] * 8 if client % 2 else ["200"] * 6)
        ]

    log_rows = [
        lb_row(
            source_ip=f"c{client}",
            uri=f"/{client}/{n}",
            user_agent=agent,
            lb_status=status,
        )
        for client in range(900)
        for n, (agent, status) in enumerate(build_requests(client))
    ]
    scored_df = compute_scanner_scores(
        spark.createDataFrame(log_rows, LB_LOG_SCHEMA)
    ).where("held_out")
    assert area_under_curve(rows(scored_df, "is_scanner", "score")) == 1


def gain_on_noise(spark, seed, telling_paths=False):
    """Return the AUC gain over the 404-rate baseline on synthetic data with little other signal."""
    rng, log_rows = random.Random(seed), []
    for client in range(400):
        is_scanner = rng.random() < 0.17
        for _ in range(rng.randint(3, 8)):
            values = {
                "source_ip": f"{seed}-{client}",
                "user_agent": "ZmEu" if is_scanner else "Browser",
                "lb_status": "404" if rng.random() < 0.2 + 0.2 * is_scanner else "200",
                "uri": f"/{rng.randrange(30) + 25 * (is_scanner and telling_paths)}",
                "http_method": rng.choice(["GET", "POST"]),
                "log_hour": rng.randrange(24),
            }
            log_rows.append(lb_row(**values))
    is_404_by_ip = defaultdict(list)
    for row in log_rows:
        is_404_by_ip[row[4]].append(row[10] == "404")
    scored_df = compute_scanner_scores(
        spark.createDataFrame(log_rows, LB_LOG_SCHEMA).coalesce(1)
    ).where("held_out")
    held_out = rows(scored_df, "source_ip", "is_scanner", "score")
    baseline_scores = [(label, np.mean(is_404_by_ip[ip])) for ip, label, _ in held_out]
    return area_under_curve([row[1:] for row in held_out]) - area_under_curve(
        baseline_scores
    )


def test_overfit_model_does_not_replace_404_rate_baseline(spark):
    with ThreadPoolExecutor(4) as pool:
        assert min(pool.map(partial(gain_on_noise, spark), range(20))) >= -0.03


def test_model_is_selected_when_it_clearly_beats_baseline(spark):
    assert gain_on_noise(spark, 0, telling_paths=True) > 0.1


def test_held_out_labels_do_not_leak_into_scanner_scores(spark, large_dir):
    log_df = read_lb_log(spark, large_dir)
    agent = when(md5("source_ip") < "4", "ZmEu").otherwise(col("user_agent"))
    relabelled_df = log_df.withColumn("user_agent", agent).repartition(3)
    assert rows(compute_scanner_scores(relabelled_df), "source_ip", "score") == rows(
        compute_scanner_scores(log_df), "source_ip", "score"
    )


def test_scores_are_zero_without_a_known_scanner(spark):
    log_df = spark.createDataFrame(
        [lb_row(source_ip=ip, lb_status="404") for ip in "abcdef"], LB_LOG_SCHEMA
    )
    assert rows(compute_scanner_scores(log_df), "score") == [(0.0,)] * 6


def test_infers_route_templates_from_random_paths(spark):
    routes = [
        "/",
        "/search",
        "/{name}",
        "/api/v1/orders/{id}",
        "/api/v1/users/{id}/photos/{id}.jpg",
        "/shop/{name}/{name}",
        "/static/{name}.css",
        "/static/{name}.js",
    ]
    rng = random.Random(5)

    def render_path(route):
        while "{" in route:
            route = route.replace("{name}", "".join(rng.choices("ghjklmnp", k=6)), 1)
            route = route.replace("{id}", rng.choice(["17", "3f2a-90bc-77"]), 1)
        return route

    log_df = spark.createDataFrame(
        [lb_row(uri=render_path(route) + "?q=1") for route in routes * 40],
        LB_LOG_SCHEMA,
    )
    templates = rows(
        lb_routes.infer_path_templates(log_df), "path_template", "requests"
    )
    assert templates == sorted((route, 40) for route in routes)


def test_templates_cover_all_real_traffic_with_few_routes(spark, data_dir):
    exact_sql = f"SELECT count(*), count(DISTINCT split_part(uri, '?', 1)) FROM lb_log WHERE {IS_REAL_TRAFFIC}"
    templates = rows(lb_table.lb_path_templates(spark, data_dir), "requests", "paths")
    assert [tuple(map(sum, zip(*templates, strict=True)))] == sql_rows(
        data_dir, exact_sql
    )
    assert len(templates) < 100
