"""Queries on DNS record sets."""

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import dns
from opslens.operators.dns import CONFIG_BLOCK_TEMPLATE, RESOURCE_TYPE
from opslens.plans.dns_export import export_zones
from opslens.queries.inputs import items, read_items, read_lb_log
from opslens.workspace import new_scratch_path

_RRSET_KEY = ("zone", "owner_name", "rrtype")


def _read_rrsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_items(spark, data_dir, "rrset")


def _normalise_name_sql(name_expr: str) -> str:
    lowercase_expr = f"translate({name_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_replace({lowercase_expr}, '[.]$', '')"


def dns_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record set with its normalized record type and resource name."""
    return dns.normalize_dns_records(_read_rrsets(spark, data_dir).drop("doc_seq"))


DNS_RECORDS_SQL = f"""
    SELECT zone, owner_name, rrtype, ttl, rdata, split_part(rrtype, ' ', 1) AS record_type,
        regexp_replace(owner_name || zone, '[.*]', '_', 'g') || record_type AS resource_name
    FROM {items("rrset")}
"""

_EXPORTED_RECORDS = rf"""(
    SELECT *, count(*) OVER (PARTITION BY resource_name) > 1 AS name_clash,
        printf('{CONFIG_BLOCK_TEMPLATE}', '{RESOURCE_TYPE}', resource_name, zone, owner_name,
            coalesce(array_to_string([replace(v, '"', '\"') FOR v IN rdata], '", "'), ''),
            record_type, ttl) AS config_block,
        json_object('{RESOURCE_TYPE}.' || resource_name, {{
            'depends_on': []::VARCHAR[],
            'primary': {{'id': resource_name, 'attributes': {{
                'zone': zone, 'id': resource_name, 'ttl': ttl::VARCHAR, 'type': record_type,
                'name': owner_name
            }}}}
        }})::VARCHAR AS state_entry
    FROM ({DNS_RECORDS_SQL}) WHERE ttl IS NOT NULL AND rdata IS NOT NULL
)"""


def dns_config_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the configuration block for each complete record set."""
    records = dns_records(spark, data_dir).where(dns.is_exportable())
    return dns.dns_config_export(records).select(*_RRSET_KEY, "config_block")


DNS_CONFIG_EXPORT_SQL = (
    f"SELECT zone, owner_name, rrtype, config_block FROM {_EXPORTED_RECORDS}"
)


def dns_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the state entry for each complete record set."""
    records = dns_records(spark, data_dir).where(dns.is_exportable())
    return dns.dns_state_export(records).select(*_RRSET_KEY, "state_entry")


DNS_STATE_EXPORT_SQL = (
    f"SELECT zone, owner_name, rrtype, state_entry FROM {_EXPORTED_RECORDS}"
)


def dns_zone_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all record sets as configuration text and state entries, and return both."""
    return export_zones(
        _read_rrsets(spark, data_dir), new_scratch_path(spark, "dns-export")
    )


DNS_ZONE_EXPORT_SQL = f"""
    SELECT zone AS zone_name, owner_name, rrtype, resource_name, name_clash, config_block,
        state_entry
    FROM {_EXPORTED_RECORDS}
"""

_NORMALISED_RECORDS = f"""(
    SELECT {_normalise_name_sql("zone")} AS zone, {_normalise_name_sql("owner_name")} AS name,
        split_part(rrtype, ' ', 1) AS type, {_normalise_name_sql("rdata[1]")} AS target, doc_seq
    FROM {items("rrset")}
)"""


def dns_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each CNAME chain and classify it as address, dangling, external or loop."""
    return dns.resolve_aliases(_read_rrsets(spark, data_dir))


DNS_ALIAS_RESOLUTION_SQL = f"""
    WITH RECURSIVE records AS MATERIALIZED {_NORMALISED_RECORDS}, links AS MATERIALIZED (
        SELECT name AS alias_name, arg_max(target, doc_seq) AS target
        FROM records WHERE type = 'CNAME' AND target IS NOT NULL GROUP BY ALL
    ), ended AS (
        SELECT alias_name, target AS final_name, 1 AS hops
        FROM links WHERE target NOT IN (SELECT alias_name FROM links)
        UNION ALL
        SELECT links.alias_name, final_name, hops + 1
        FROM ended JOIN links ON links.target = ended.alias_name
    )
    SELECT alias_name, final_name, hops, CASE
        WHEN final_name IS NULL THEN 'loop'
        WHEN final_name IN (SELECT name FROM records WHERE type IN ('A', 'AAAA')) THEN 'address'
        WHEN EXISTS (FROM records WHERE ends_with('.' || final_name, '.' || zone)) THEN 'dangling'
        ELSE 'external' END AS outcome
    FROM links LEFT JOIN ended USING (alias_name)
"""


def dns_name_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per DNS name, including unused records and names with no matching record."""
    return dns.count_requests_by_dns_name(
        _read_rrsets(spark, data_dir), read_lb_log(spark, data_dir)
    )


DNS_NAME_TRAFFIC_SQL = f"""
    WITH recorded AS (
        SELECT DISTINCT name FROM {_NORMALISED_RECORDS} WHERE type IN ('A', 'AAAA', 'CNAME')
    ), names AS (
        SELECT dns_name, sum(n)::BIGINT AS requests
        FROM (
            SELECT {_normalise_name_sql("domain_name")} AS dns_name, 1 AS n FROM lb_log WHERE dns_name <> ''
            UNION ALL
            SELECT name, 0 FROM recorded WHERE NOT starts_with(name, '*.')
        )
        GROUP BY ALL
    ), matched AS (
        SELECT *, (
            SELECT first(name ORDER BY name = dns_name DESC, length(name) DESC) FROM recorded
            WHERE name = dns_name OR (starts_with(name, '*.') AND ends_with(dns_name, name[2:]))
        ) AS matched_name
        FROM names
    )
    SELECT *, CASE
        WHEN matched_name IS NULL THEN 'none' WHEN matched_name = dns_name THEN 'exact'
        ELSE 'wildcard' END AS match_kind
    FROM matched
"""
