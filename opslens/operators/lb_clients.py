"""Load balancer client metrics: sessions, peak request rates, TLS usage and distinct clients."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    make_dt_interval,
    posexplode,
    struct,
    when,
    xxhash64,
)

from opslens.functions.times import (
    MINUTE,
    has_valid_log_time,
    log_date,
    time_bucket_index,
)
from opslens.functions.web import is_server_error
from opslens.operators.sessions import SESSION_GAP_S, span_bounds, with_session_start
from opslens.operators.traffic import drop_probe_traffic, filter_valid_timestamps
from opslens.schemas import LOG_DATE_COLUMNS

# 2^14 registers per sketch give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def lb_client_sessions(requests: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessionize each client's non-probe requests across all load balancers.

    An inactivity gap longer than ``gap_s`` starts a new session. Requests are pre-aggregated to
    one span per client, balancer and time bucket before a client's rows are shuffled to one task.
    """
    spans = (
        filter_valid_timestamps(drop_probe_traffic(requests))
        .groupBy("source_ip", "balancer", time_bucket_index("requested_at", gap_s))
        .agg(
            *span_bounds("requested_at"),
            count("*").alias("requests"),
            count_if(is_server_error("lb_status")).alias("failed"),
        )
    )
    return (
        with_session_start(spans, ["source_ip"], gap_s)
        .groupBy("source_ip", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("requests").alias("requests"),
            count_distinct("balancer").alias("balancers"),
            F.sum("failed").alias("failed"),
        )
    )


def lb_client_peak_rate(requests: DataFrame, window_s: int = MINUTE) -> DataFrame:
    """Return each client's peak request count in a sliding ``window_s`` window, and its time.

    Runs a sweep line over time buckets one window wide. A request enters the count in its own
    bucket and expires one window later, in the next bucket. A bucket's initial count therefore
    equals the number of requests that expire in it, so buckets can be processed independently.
    This spreads a high-volume client over many tasks, and the cost does not depend on the number
    of requests per window.
    """
    requested_at = col("requested_at")
    expires_at = requested_at + make_dt_interval(secs=lit(window_s))
    events = filter_valid_timestamps(requests).select(
        "source_ip",
        posexplode(array(requested_at, expires_at)).alias("leaves", "moment"),
    )
    deltas = events.groupBy("source_ip", "moment").agg(
        F.sum(1 - col("leaves")).alias("entering"), F.sum("leaves").alias("leaving")
    )
    bucket_window = Window.partitionBy("source_ip", "slot").orderBy("moment")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_count = F.sum("leaving").over(full_bucket_window)
    rate = initial_count + F.sum(col("entering") - col("leaving")).over(bucket_window)
    rates = deltas.withColumn("slot", time_bucket_index("moment", window_s)).withColumn(
        "rate", rate
    )
    peak = F.min(struct((-col("rate")).alias("negated_rate"), "moment"))
    return (
        rates.where(col("entering") > 0)
        .groupBy("source_ip")
        .agg(
            F.sum("entering").alias("requests"),
            (-peak["negated_rate"]).alias("peak_requests"),
            peak["moment"].alias("peak_at"),
        )
    )


def tls_usage(requests: DataFrame) -> DataFrame:
    """Count non-probe requests and clients per balancer and TLS version, for deprecation planning.

    ``stuck_clients`` never used a newer version on that balancer and would be locked out.
    """
    version = col("tls_version")
    tls_requests = drop_probe_traffic(requests).where(~version.isin("", "-"))
    max_version = F.max(version).over(Window.partitionBy("balancer", "source_ip"))
    return (
        tls_requests.groupBy("balancer", "source_ip", version)
        .count()
        .withColumn("stuck", version == max_version)
        .groupBy("balancer", version)
        .agg(
            F.sum("count").alias("requests"),
            count("*").alias("clients"),
            count_if("stuck").alias("stuck_clients"),
        )
    )


def approx_distinct_clients(log: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct non-probe clients per domain, daily and over a trailing window.

    The log is aggregated to one HyperLogLog sketch per domain and day. Trailing estimates come
    from merging those sketches, so no IP addresses are shuffled.
    """
    # Hash the addresses first because HLL sketches ignore empty strings.
    daily_sketches = (
        drop_probe_traffic(log.where(has_valid_log_time()))
        .groupBy("domain_name", *LOG_DATE_COLUMNS)
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg(xxhash64("source_ip"), HLL_LG_CONFIG_K).alias("clients"),
        )
    )
    exploded_sketches = daily_sketches.select(
        "domain_name",
        "requests",
        "clients",
        log_date().alias("own_date"),
        explode(lit(list(range(trailing_days)))).alias("age"),
    )
    is_same_day = col("age") == 0

    def estimate_cardinality(sketch: Column) -> Column:
        # Union the sketch with itself so the estimate does not depend on insertion order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return (
        exploded_sketches.groupBy(
            "domain_name", date_add("own_date", "age").alias("log_date")
        )
        .agg(
            F.max(when(is_same_day, col("requests"))).alias("requests"),
            F.max(when(is_same_day, estimate_cardinality(col("clients")))).alias(
                "day_clients"
            ),
            estimate_cardinality(hll_union_agg("clients")).alias("week_clients"),
        )
        .where(col("requests").isNotNull())
    )
