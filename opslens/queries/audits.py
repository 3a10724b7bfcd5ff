"""Audits of hosts, security groups and access keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import map_keys, map_values

from opslens.operators import access_keys, firewall, fleet
from opslens.operators.finding_history import finding_ages, finding_trend
from opslens.operators.findings import AuditPolicy
from opslens.operators.snapshots import (
    KINDS,
    first_snapshot,
    detect_item_changes,
    snapshot_as_of,
)
from opslens.plans.audit_register import AuditRegister
from opslens.plans.snapshot_load import load_snapshot
from opslens.queries import repositories
from opslens.queries.inputs import (
    LIVE_HOSTS,
    items,
    read_items,
    read_lb_log,
    valid_documents_sql,
)
from opslens.sources.datasets import read_dataset, read_raw_text
from opslens.workspace import new_scratch_path

POLICY = AuditPolicy(
    repositories.ORG, repositories.REQUIRED_TEAM, repositories.ADMIN_TEAM
)
REPLAYED_RUNS = 4

_RULES_SQL = f"""(
    SELECT group_id, group_name, vpc_id, generate_subscripts(rules, 1)::INT AS rule_no,
        unnest(rules, max_depth := 2)
    FROM {items("security_group")}
)"""
_OPEN_RULES_SQL = f"(FROM {_RULES_SQL} WHERE list_contains(ipv4, '0.0.0.0/0'))"
_REGISTRATIONS_SQL = f"""(
    SELECT coalesce(zone, 'unknown') AS zone_name, coalesce(instance_id, name) AS host_id,
        name AS client_name, account_id, doc_seq
    FROM {items("monitor_client")}
)"""


def _read_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_items(spark, data_dir, "instance")


def _read_monitor_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_items(spark, data_dir, "monitor_client")


def _read_security_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_items(spark, data_dir, "security_group")


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_items(spark, data_dir, "access_key")


def api_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API documents into typed tables and return each document's load outcome."""
    return load_snapshot(
        read_raw_text(spark, data_dir, "api_docs"), new_scratch_path(spark, "snapshot")
    )


_VALID_DOCUMENTS_SQL = " UNION ALL ".join(
    f"SELECT doc_seq, current_seq FROM {valid_documents_sql(k)}" for k in KINDS
)

API_SNAPSHOT_LOAD_SQL = f"""
    SELECT doc_seq, doc_kind, CASE
        WHEN current_seq IS NULL THEN 'invalid' WHEN current_seq = doc_seq THEN 'current'
        ELSE 'superseded' END AS outcome, current_seq
    FROM api_docs LEFT JOIN ({_VALID_DOCUMENTS_SQL}) USING (doc_seq)
"""


def api_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that changed between their last two fetches, with the changed fields."""
    return detect_item_changes(read_raw_text(spark, data_dir, "api_docs"))


def _item_changes_sql(kind: str) -> str:
    key_columns = KINDS[kind].identity
    changed_field_exprs = (
        f"if({name} IS DISTINCT FROM lag({name}) OVER fetches, '{name}', NULL)"
        for name in KINDS[kind].members
    )
    return f"""(
        SELECT doc_kind, [{", ".join(f"{name}::VARCHAR" for name in key_columns)}] AS identity,
            lag(doc_seq) OVER fetches AS previous_seq, current_seq,
            [{", ".join(changed_field_exprs)}] AS differing
        FROM {valid_documents_sql(kind)}
        WINDOW fetches AS (PARTITION BY current_seq ORDER BY doc_seq) QUALIFY doc_seq = current_seq
    )"""


API_ITEM_CHANGES_SQL = f"""
    SELECT * EXCLUDE (differing), [m FOR m IN differing IF m IS NOT NULL] AS changed_members
    FROM ({" UNION ALL ".join(map(_item_changes_sql, KINDS))})
    WHERE previous_seq IS NOT NULL AND list_count(differing) > 0
"""


def instance_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's tags, deduplicated by key."""
    return fleet.instance_tags(_read_instances(spark, data_dir)).select(
        "instance_id",
        map_keys("tags").alias("tag_keys"),
        map_values("tags").alias("tag_values"),
    )


_TAG_VALUE = "[t.value FOR t IN tags IF t.key = k AND t.value IS NOT NULL][-1]"

INSTANCE_TAGS_SQL = f"""
    SELECT instance_id, tag_keys, [{_TAG_VALUE} FOR k IN tag_keys] AS tag_values
    FROM (
        SELECT *, list_sort(list_distinct(
            [t.key FOR t IN coalesce(tags, []) IF t.value IS NOT NULL]
        )) AS tag_keys
        FROM {items("instance")}
    )
"""


def monitor_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monitoring client registration per zone and host."""
    return fleet.get_latest_registrations(_read_monitor_clients(spark, data_dir))


MONITOR_REGISTRY_SQL = f"""
    SELECT * EXCLUDE (doc_seq) FROM {_REGISTRATIONS_SQL}
    QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY zone_name, host_id)
"""


def unmonitored_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live hosts that are not registered with the monitoring system."""
    return fleet.find_unmonitored_instances(
        _read_instances(spark, data_dir), _read_monitor_clients(spark, data_dir)
    )


UNMONITORED_INSTANCES_SQL = f"""
    SELECT instance_id, region, zone AS zone_name, coalesce(
        list_any_value([k || ': ' || {_TAG_VALUE} FOR k IN ['hostname', 'Name', 'cluster']])
            || ' (' || instance_id || ')',
        'Instance ' || instance_id
    ) AS host_label
    FROM {LIVE_HOSTS} WHERE NOT monitored
"""


def stale_monitor_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitoring clients that no longer match a live host."""
    return fleet.find_stale_monitor_clients(
        _read_monitor_clients(spark, data_dir), _read_instances(spark, data_dir)
    )


STALE_MONITOR_CLIENTS_SQL = f"""
    SELECT client_name, zone_name, host_id, CASE
        WHEN instance_id IS NULL THEN 'unknown_host'
        WHEN coalesce(state, '') NOT IN ('pending', 'running', 'stopping', 'stopped')
            THEN 'not_live'
        WHEN zone IS DISTINCT FROM zone_name THEN 'wrong_zone' END AS reason
    FROM {_REGISTRATIONS_SQL} LEFT JOIN {items("instance")} ON instance_id = host_id
    WHERE reason IS NOT NULL
"""


def open_security_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rules of each security group that is open to 0.0.0.0/0."""
    return firewall.open_security_groups(_read_security_groups(spark, data_dir))


OPEN_SECURITY_GROUPS_SQL = f"""
    SELECT group_id, rule_no, group_name, vpc_id, protocol, to_port,
        coalesce(array_to_string(ipv4, ' '), '') AS ipv4_ranges,
        coalesce(array_to_string(ipv6, ' '), '') AS ipv6_ranges
    FROM {_RULES_SQL} WHERE group_id IN (SELECT group_id FROM {_OPEN_RULES_SQL})
"""


def exposed_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live hosts exposed to the internet, with their open ports and monitoring status."""
    return firewall.find_exposed_instances(
        _read_instances(spark, data_dir),
        _read_security_groups(spark, data_dir),
        _read_monitor_clients(spark, data_dir),
    )


EXPOSED_INSTANCES_SQL = f"""
    SELECT instance_id, list_sort(list(DISTINCT group_id)) AS open_groups, list_sort(list(
        DISTINCT coalesce(protocol, 'all') || '/' || coalesce(to_port::VARCHAR, 'all')
    )) AS open_ports, monitored
    FROM (SELECT instance_id, monitored, unnest(groups) AS group_id FROM {LIVE_HOSTS})
    JOIN {_OPEN_RULES_SQL} USING (group_id) GROUP BY ALL
"""


def security_group_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count from the internet to each security group."""
    return firewall.compute_group_reachability(_read_security_groups(spark, data_dir))


SECURITY_GROUP_REACH_SQL = f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT unnest(groups) AS source, group_id AS target FROM {_RULES_SQL}
    ), reached (group_id, hops, entry_group) USING KEY (group_id) AS (
        SELECT DISTINCT group_id, 0, group_id FROM {_OPEN_RULES_SQL}
        UNION ALL
        SELECT target, min(hops) + 1, min(entry_group) FROM reached JOIN steps ON source = group_id
        WHERE target NOT IN (SELECT group_id FROM recurring.reached) GROUP BY target
    )
    SELECT group_id, hops, entry_group
    FROM {items("security_group")} LEFT JOIN reached USING (group_id)
"""


def unused_security_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find security groups that are not attached to any live host."""
    return firewall.find_unused_groups(
        _read_security_groups(spark, data_dir), _read_instances(spark, data_dir)
    )


UNUSED_SECURITY_GROUPS_SQL = f"""
    SELECT group_id, group_name, vpc_id, count(DISTINCT nullif(admitter, group_id)) AS admitted_by
    FROM {items("security_group")}
    ANTI JOIN (SELECT unnest(groups) AS group_id FROM {LIVE_HOSTS}) USING (group_id)
    LEFT JOIN (SELECT group_id AS admitter, unnest(groups) AS admitted FROM {_RULES_SQL})
        ON admitted = group_id
    GROUP BY ALL
"""


def firewall_range_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged traffic for each CIDR range allowed by a firewall rule."""
    return firewall.aggregate_traffic_by_cidr(
        _read_security_groups(spark, data_dir), read_lb_log(spark, data_dir)
    )


def _ipv4_to_int_sql(ip_expr: str) -> str:
    octets = f"try_cast(string_split({ip_expr}, '.') AS BIGINT[])"
    return rf"""CASE
        WHEN regexp_full_match({ip_expr}, '(\d{{1,3}}\.){{3}}\d{{1,3}}') AND list_max({octets}) < 256
        THEN list_reduce({octets}, lambda a, b: 256 * a + b) END"""


FIREWALL_RANGE_USAGE_SQL = rf"""
    WITH ranges AS (
        SELECT ip_range, count(DISTINCT group_id) AS group_count,
            {_ipv4_to_int_sql("split_part(ip_range, '/', 1)")} AS base,
            try_cast(regexp_extract(ip_range, '^[^/]*/(\d+)$', 1) AS BIGINT) AS bits
        FROM (SELECT group_id, unnest(ipv4) AS ip_range FROM {_RULES_SQL}) GROUP BY ip_range
    ), bounded AS (
        SELECT *, (2 ** (32 - bits))::BIGINT AS size, base - base % size AS low
        FROM ranges WHERE base IS NOT NULL AND bits <= 32
    ), clients AS (
        SELECT source_ip, {_ipv4_to_int_sql("source_ip")} AS address, count(*) AS n
        FROM lb_log GROUP BY source_ip
    )
    SELECT ip_range, group_count, coalesce(sum(n), 0)::BIGINT AS requests, count(n) AS source_ips
    FROM bounded LEFT JOIN clients ON address >= low AND address < low + size GROUP BY ALL
"""


def access_key_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each access key to the user who owns it."""
    return access_keys.access_key_owners(
        read_items(spark, data_dir, "user"), _keys(spark, data_dir)
    )


ACCESS_KEY_OWNERS_SQL = f"""
    SELECT access_key_id, user_name
    FROM {items("access_key")} JOIN {items("user")} USING (user_name)
"""


def access_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each access key's owner and usage in signed URLs, including unused and unknown keys."""
    return access_keys.access_key_usage(
        _keys(spark, data_dir), read_lb_log(spark, data_dir)
    )


ACCESS_KEY_USAGE_SQL = f"""
    WITH uses AS (
        SELECT *, [p[7:] FOR p IN string_split(uri[strpos(uri, '?') + 1:], '&')
            IF starts_with(p, 'KeyId=')][1] AS access_key_id
        FROM lb_log WHERE contains(uri, '?')
    )
    SELECT access_key_id, user_name, count(uri) AS requests,
        count(DISTINCT source_ip) AS source_ips,
        max(make_date(log_year, log_month, log_day)) FILTER (log_year <> 1) AS last_used,
        CASE WHEN count(doc_seq) = 0 THEN 'unknown' WHEN count(uri) = 0 THEN 'unused' ELSE 'used'
        END AS verdict
    FROM (FROM uses WHERE access_key_id <> '') FULL JOIN {items("access_key")} USING (access_key_id)
    GROUP BY ALL
"""


def audit_findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the first and current snapshots and return each finding's status."""
    docs = read_dataset(spark, data_dir, "api_docs")
    register = AuditRegister(spark, new_scratch_path(spark, "findings"))
    register.audit(first_snapshot(docs), POLICY, "first")
    findings = register.audit(snapshot_as_of(docs), POLICY, "current")
    return findings.select("audit_name", "subject", "finding_status")


_GRANT_KEY = "concat_ws('/', org, repo, team_id)"
_FINDINGS = f"""
    SELECT 'open_group' AS audit_name, group_id AS subject FROM {_OPEN_RULES_SQL}
    UNION SELECT 'unmonitored', instance_id FROM {LIVE_HOSTS} WHERE NOT monitored
    UNION SELECT 'missing_grant', {_GRANT_KEY} FROM ({repositories.MISSING_TEAM_GRANTS_SQL})
        WHERE team_id IS NOT NULL
    UNION SELECT 'excess_admin', {_GRANT_KEY} FROM ({repositories.ADMIN_DOWNGRADES_SQL})
"""

# Negating doc_seq reverses the fetch order, so each item's first document is treated as current.
_DOCS_REVERSED_SEQ = "(SELECT * REPLACE (-doc_seq AS doc_seq) FROM api_docs)"

AUDIT_FINDINGS_REPORT_SQL = f"""
    SELECT audit_name, subject, CASE
        WHEN earlier.subject IS NULL THEN 'new' WHEN later.subject IS NULL THEN 'resolved'
        ELSE 'open' END AS finding_status
    FROM ({_FINDINGS.replace("FROM api_docs", f"FROM {_DOCS_REVERSED_SEQ}")}) earlier
    FULL JOIN ({_FINDINGS}) later USING (audit_name, subject)
"""


def _replay_audit_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Replay audits at evenly spaced doc_seq cutoffs and return finding intervals and run IDs."""
    docs = read_dataset(spark, data_dir, "api_docs")
    register = AuditRegister(spark, new_scratch_path(spark, "findings"))
    min_seq, max_seq = docs.agg(F.min("doc_seq"), F.max("doc_seq")).first()
    if min_seq is not None:
        run_numbers = range(1, REPLAYED_RUNS + 1)
        run_cutoffs = {
            f"run-{n}": min_seq + (max_seq - min_seq) * n // REPLAYED_RUNS
            for n in run_numbers
        }
        register.replay(docs, POLICY, run_cutoffs)
    return register.spells(), register.runs()


def _run_findings_sql(run_no: int) -> str:
    docs_as_of_run_sql = f"""(
        FROM api_docs WHERE doc_seq <= (
            SELECT low + (high - low) * {run_no} // {REPLAYED_RUNS}
            FROM (SELECT min(doc_seq)::HUGEINT AS low, max(doc_seq) AS high FROM api_docs)
        )
    )"""
    findings_sql = _FINDINGS.replace("FROM api_docs", f"FROM {docs_as_of_run_sql}")
    return f"SELECT *, {run_no}::BIGINT AS run_no FROM ({findings_sql})"


_FINDINGS_BY_RUN = " UNION ALL ".join(
    map(_run_findings_sql, range(1, REPLAYED_RUNS + 1))
)


def audit_finding_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each finding stayed open and how often it recurred over four audit runs."""
    return finding_ages(*_replay_audit_history(spark, data_dir))


AUDIT_FINDING_AGES_SQL = f"""
    WITH numbered AS (
        SELECT *,
            run_no - row_number() OVER (PARTITION BY audit_name, subject ORDER BY run_no) AS spell
        FROM ({_FINDINGS_BY_RUN})
    ), spells AS (
        SELECT audit_name, subject, min(run_no) AS low, max(run_no) AS high, count(*) AS runs
        FROM numbered GROUP BY audit_name, subject, spell
    )
    SELECT audit_name, subject, 'run-' || min(low) AS first_run, count(*) AS times_opened,
        sum(runs)::BIGINT AS runs_open, max(runs) AS longest_spell,
        max(if(high = {REPLAYED_RUNS}, runs, 0)) AS current_age
    FROM spells GROUP BY audit_name, subject
"""


def audit_finding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, reopened, resolved and open findings per audit and run."""
    return finding_trend(*_replay_audit_history(spark, data_dir))


AUDIT_FINDING_TREND_SQL = f"""
    WITH histories AS (
        SELECT audit_name, list(run_no) AS seen FROM ({_FINDINGS_BY_RUN}) GROUP BY audit_name, subject
    ), states AS (
        SELECT *, list_contains(seen, run_no) AS is_open, list_min(seen) AS first_no,
            list_contains(seen, run_no - 1) AS was_open
        FROM histories, generate_series(1, {REPLAYED_RUNS}) AS runs(run_no)
    )
    SELECT audit_name, run_no, 'run-' || run_no AS run_id,
        count(*) FILTER (run_no = first_no) AS first_seen,
        count(*) FILTER (is_open AND NOT was_open AND run_no > first_no) AS returned,
        count(*) FILTER (was_open AND NOT is_open) AS resolved,
        count(*) FILTER (is_open) AS backlog
    FROM states GROUP BY audit_name, run_no
"""
