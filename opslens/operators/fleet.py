"""Reconcile instances with the clients registered in the monitoring system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    max_by,
    struct,
    when,
)

from opslens.functions.basics import fill_null
from opslens.functions.lists import last_value_per_key
from opslens.operators.joins import lookup_join

# The states in which a host still exists and should be monitored.
LIVE_STATES = ("pending", "running", "stopping", "stopped")

# Tags used to label a host, in order of precedence.
LABEL_TAGS = ("hostname", "Name", "cluster")


def is_live() -> Column:
    """Return a predicate for instances in a live state. A null state evaluates to false."""
    return fill_null(col("state").isin(*LIVE_STATES), False)


def instance_tags(instances: DataFrame) -> DataFrame:
    """Convert ``tags`` from an array to a map sorted by key, keeping the last value per key."""
    return instances.withColumn("tags", last_value_per_key("tags"))


def with_registered_host(clients: DataFrame) -> DataFrame:
    """Return each client with the zone and host it is registered for."""
    return clients.select(
        col("name").alias("client_name"),
        fill_null("zone", "unknown").alias("zone_name"),
        coalesce("instance_id", "name").alias("host_id"),
        "account_id",
        "doc_seq",
    )


def get_latest_registrations(clients: DataFrame) -> DataFrame:
    """Deduplicate clients by zone and host, keeping the most recently fetched."""
    latest_client = max_by(struct("client_name", "account_id"), "doc_seq").alias(
        "winner"
    )
    deduplicated = (
        with_registered_host(clients).groupBy("zone_name", "host_id").agg(latest_client)
    )
    return deduplicated.select("zone_name", "host_id", "winner.*")


def with_monitored(hosts: DataFrame, clients: DataFrame) -> DataFrame:
    """Add a ``monitored`` flag, true if a client matches the ``zone`` and ``instance_id``."""
    registered = _registered_hosts(clients).withColumn("monitored", lit(True))
    return hosts.join(registered, ["zone", "instance_id"], "left").fillna(
        {"monitored": False}
    )


def find_unmonitored_instances(
    instances: DataFrame, clients: DataFrame, region: str | None = None
) -> DataFrame:
    """Return live instances with no matching client in their zone, each with a display label."""
    live_instances = instances.where(is_live())
    if region is not None:
        live_instances = live_instances.where(col("region") == region)
    unmonitored = live_instances.join(
        _registered_hosts(clients), ["zone", "instance_id"], "left_anti"
    )
    id_suffix = format_string(" (%s)", "instance_id")
    label = coalesce(
        *(concat(lit(f"{key}: "), col("tags")[key], id_suffix) for key in LABEL_TAGS),
        concat(lit("Instance "), "instance_id"),
    )
    return instance_tags(unmonitored).select(
        "instance_id",
        "region",
        col("zone").alias("zone_name"),
        label.alias("host_label"),
    )


def find_stale_monitor_clients(clients: DataFrame, instances: DataFrame) -> DataFrame:
    """Return the clients whose host is unknown, no longer live, or in another zone."""
    hosts = instances.select(
        col("instance_id").alias("host_id"), "zone", is_live().alias("live")
    )
    reason = (
        when(col("live").isNull(), "unknown_host")
        .when(~col("live"), "not_live")
        .when(~col("zone").eqNullSafe(col("zone_name")), "wrong_zone")
    )
    return (
        lookup_join(with_registered_host(clients), hosts, "host_id", "left")
        .select("client_name", "zone_name", "host_id", reason.alias("reason"))
        .where(col("reason").isNotNull())
    )


def _registered_hosts(clients: DataFrame) -> DataFrame:
    host_keys = with_registered_host(clients).select("zone_name", "host_id").distinct()
    return host_keys.toDF("zone", "instance_id")
