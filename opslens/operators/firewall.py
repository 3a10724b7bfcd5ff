"""Security group audits: open rules, internet exposure and unused groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    flatten,
    inline,
    lit,
    posexplode,
    sort_array,
)

from opslens.functions.basics import once, fill_null
from opslens.functions.lists import holds
from opslens.functions.network import ipv4_to_long, network_prefix, prefix_length
from opslens.functions.text import before
from opslens.operators.fleet import is_live, with_monitored
from opslens.operators.graphs import find_nearest_origins
from opslens.operators.joins import lookup_join
from opslens.workspace import materialize, materialize_measuring

ANY_IPV4_CIDR = "0.0.0.0/0"


def open_security_groups(groups: DataFrame, cidr: str = ANY_IPV4_CIDR) -> DataFrame:
    """Return all rules, open or not, of the groups with a rule allowing exactly this IPv4 CIDR."""
    open_groups = groups.where(exists("rules", lambda rule: holds(rule["ipv4"], cidr)))
    return open_groups.select("*", posexplode("rules").alias("place", "rule")).select(
        "group_id",
        (col("place") + 1).alias("rule_no"),
        "group_name",
        "vpc_id",
        "rule.protocol",
        "rule.to_port",
        concat_ws(" ", "rule.ipv4").alias("ipv4_ranges"),
        concat_ws(" ", "rule.ipv6").alias("ipv6_ranges"),
    )


def find_exposed_instances(
    instances: DataFrame, groups: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return live instances reachable from the internet, with their open groups and ports."""
    port = concat_ws(
        "/",
        fill_null("protocol", "all"),
        fill_null(col("to_port").cast("string"), "all"),
    )
    open_groups = (
        _open_rules(groups).groupBy("group_id").agg(collect_set(port).alias("ports"))
    )
    memberships = instances.where(is_live()).select(
        "instance_id", "zone", explode("groups").alias("group_id")
    )
    exposed = (
        lookup_join(memberships, open_groups, "group_id")
        .groupBy("instance_id", "zone")
        .agg(
            sort_array(collect_set("group_id")).alias("open_groups"),
            sort_array(array_distinct(flatten(collect_list("ports")))).alias(
                "open_ports"
            ),
        )
    )
    return with_monitored(exposed, clients).drop("zone")


def compute_group_reachability(groups: DataFrame) -> DataFrame:
    """Return each group's nearest internet-facing group and the number of hops from it.

    A hop goes from a group to any group whose rules allow traffic from its members.
    """
    groups = materialize(groups.select("group_id", "rules"))
    entry_groups = _open_rules(groups).select(col("group_id").alias("node"))
    reachable = find_nearest_origins(_steps(groups), entry_groups).toDF(
        "group_id", "hops", "entry_group"
    )
    all_groups = groups.select("group_id").join(reachable, "group_id", "left")
    return all_groups.withColumn("hops", col("hops").cast("int"))


def aggregate_traffic_by_cidr(groups: DataFrame, access_log: DataFrame) -> DataFrame:
    """Count logged requests and source IPs for each IPv4 CIDR referenced by a rule.

    A range join would compare every source IP with every CIDR. Instead, source IPs are aggregated
    by network prefix at each prefix length in use (at most 33), and the CIDRs are matched to those
    networks with an equi-join.
    """
    rule_cidrs = (
        _explode_rules(groups)
        .select("group_id", explode("ipv4").alias("ip_range"))
        .groupBy("ip_range")
        .agg(count_distinct("group_id").alias("group_count"))
        .withColumn("bits", prefix_length("ip_range"))
        .where(col("bits").isNotNull())
        .withColumn(
            "network", network_prefix(ipv4_to_long(before("ip_range", "/")), "bits")
        )
    )
    cidrs, (prefix_lengths,) = materialize_measuring(rule_cidrs, collect_set("bits"))
    network_traffic = (
        access_log.groupBy("source_ip")
        .count()
        .withColumn("address", once(ipv4_to_long("source_ip")))
        .where(col("address").isNotNull())
        .withColumn("bits", explode(lit(prefix_lengths).cast("array<int>")))
        .groupBy("bits", network_prefix("address", "bits").alias("network"))
        .agg(F.sum("count").alias("requests"), count("*").alias("source_ips"))
    )
    cidr_traffic = lookup_join(
        cidrs, network_traffic, ["bits", "network"], "left"
    ).fillna(0)
    return cidr_traffic.select("ip_range", "group_count", "requests", "source_ips")


def find_unused_groups(groups: DataFrame, instances: DataFrame) -> DataFrame:
    """Return groups with no live instances, and the number of other groups that reference each.

    A group whose ``admitted_by`` is 0 can be deleted outright.
    """
    in_use = (
        instances.where(is_live())
        .select(explode("groups").alias("group_id"))
        .distinct()
    )
    reference_counts = (
        _steps(groups)
        .where(col("source") != col("target"))
        .groupBy(col("source").alias("group_id"))
        .agg(count_distinct("target").alias("admitted_by"))
    )
    unused = groups.select("group_id", "group_name", "vpc_id").join(
        in_use, "group_id", "left_anti"
    )
    return unused.join(reference_counts, "group_id", "left").fillna(0)


def _steps(groups: DataFrame) -> DataFrame:
    """Return an edge from each allowed source group to the group whose rule allows it."""
    return (
        _explode_rules(groups)
        .select(explode("groups"), "group_id")
        .toDF("source", "target")
    )


def _explode_rules(groups: DataFrame) -> DataFrame:
    return groups.select("group_id", inline("rules"))


def _open_rules(groups: DataFrame) -> DataFrame:
    return _explode_rules(groups).where(holds("ipv4", ANY_IPV4_CIDR))
