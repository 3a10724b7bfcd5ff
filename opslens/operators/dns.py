"""Export DNS record sets to Terraform, resolve alias chains and count traffic per name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    col,
    concat,
    count,
    create_map,
    explode,
    format_string,
    get,
    length,
    lit,
    max_by,
    replace,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from opslens.functions.basics import once
from opslens.functions.network import dns_name, domain_suffixes
from opslens.functions.text import before
from opslens.operators.graphs import resolve_chains
from opslens.operators.joins import lookup_join
from opslens.workspace import materialize

ADDRESS_TYPES = ("A", "AAAA")

# The Terraform resource type and configuration block template for a record set.
RESOURCE_TYPE = "ultradns_record"
CONFIG_BLOCK_TEMPLATE = (
    'resource "%s" "%s" {\n'
    '\tzone = "%s"\n'
    '\tname = "%s"\n'
    '\trdata = ["%s"]\n'
    '\ttype = "%s"\n'
    "\tttl = %d\n"
    "}\n"
)


def normalize_dns_records(rrsets: DataFrame) -> DataFrame:
    """Add a normalized ``record_type`` and a ``resource_name`` free of dots and asterisks."""
    sanitized_name = translate(concat("owner_name", "zone"), ".*", "__")
    return rrsets.withColumns(
        {
            "record_type": _record_type(),
            "resource_name": concat(sanitized_name, _record_type()),
        }
    )


def is_exportable() -> Column:
    """Return true for record sets with non-null ``ttl`` and ``rdata``."""
    return col("ttl").isNotNull() & col("rdata").isNotNull()


def flag_name_collisions(records: DataFrame) -> DataFrame:
    """Flag records that share a resource name with another record."""
    name_flags = records.groupBy("resource_name").agg(
        (count("*") > 1).alias("name_clash")
    )
    flagged = lookup_join(
        records, name_flags.where("name_clash"), "resource_name", "left"
    )
    return flagged.fillna({"name_clash": False})


def dns_config_export(
    records: DataFrame, resource_type: str = RESOURCE_TYPE
) -> DataFrame:
    """Add each record's ``config_block``. Only double quotes within values are escaped."""
    escaped = transform("rdata", lambda value: replace(value, lit('"'), lit('\\"')))
    block = format_string(
        CONFIG_BLOCK_TEMPLATE,
        lit(resource_type),
        "resource_name",
        "zone",
        "owner_name",
        array_join(escaped, '", "'),
        "record_type",
        "ttl",
    )
    return records.withColumn("config_block", block)


def dns_state_export(
    records: DataFrame, resource_type: str = RESOURCE_TYPE
) -> DataFrame:
    """Add each record's ``state_entry``: Terraform state JSON marking its resource as existing."""
    resource_id = col("resource_name").alias("id")
    attributes = struct(
        "zone",
        resource_id,
        col("ttl").cast("string").alias("ttl"),
        col("record_type").alias("type"),
        col("owner_name").alias("name"),
    )
    resource = struct(
        array().cast("array<string>").alias("depends_on"),
        struct(resource_id, attributes.alias("attributes")).alias("primary"),
    )
    resource_address = concat(lit(f"{resource_type}."), "resource_name")
    return records.withColumn(
        "state_entry", to_json(create_map(resource_address, resource))
    )


def resolve_aliases(rrsets: DataFrame) -> DataFrame:
    """Resolve each CNAME chain to its final name.

    The ``outcome`` is ``address`` if the final name has an A or AAAA record, ``dangling`` if it is
    in a known zone but has neither, ``external`` if it is outside all known zones, or ``loop``.
    """
    records = materialize(
        rrsets.select(
            dns_name("zone").alias("zone"),
            dns_name("owner_name").alias("name"),
            _record_type().alias("record_type"),
            dns_name(get("rdata", 0)).alias("first_value"),
            "doc_seq",
        )
    )
    cname_edges = (
        records.where((col("record_type") == "CNAME") & col("first_value").isNotNull())
        .groupBy(col("name").alias("node"))
        .agg(max_by("first_value", "doc_seq").alias("target"))
    )
    chains = resolve_chains(cname_edges).toDF("alias_name", "name", "hops")

    suffixes = (
        chains.select("name")
        .distinct()
        .withColumn("zone", explode(domain_suffixes("name")))
    )
    in_zone_names = lookup_join(suffixes, records.select("zone").distinct(), "zone")
    address_records = records.where(col("record_type").isin(*ADDRESS_TYPES))
    known_names = (
        in_zone_names.select("name", lit(False).alias("has_address"))
        .unionByName(address_records.select("name", lit(True).alias("has_address")))
        .groupBy("name")
        .agg(bool_or("has_address").alias("has_address"))
    )
    outcome = (
        when(col("name").isNull(), "loop")
        .when(col("has_address"), "address")
        .when(~col("has_address"), "dangling")
        .otherwise("external")
    )
    return lookup_join(chains, known_names, "name", "left").select(
        "alias_name",
        col("name").alias("final_name"),
        col("hops").cast("int"),
        outcome.alias("outcome"),
    )


def count_requests_by_dns_name(rrsets: DataFrame, log: DataFrame) -> DataFrame:
    """Count requests per DNS name and identify the matching record, if any.

    Names with a record but no traffic are included. Names without an exact match are looked up
    by each of their suffixes, and the longest matching wildcard is used.
    """
    name = col("dns_name")
    record_names = rrsets.where(_record_type().isin(*ADDRESS_TYPES, "CNAME")).select(
        dns_name("owner_name").alias("dns_name"),
        lit(0).alias("count"),
        lit(True).alias("recorded"),
    )
    request_counts = (
        log.groupBy("domain_name")
        .count()
        .select(once(dns_name("domain_name")).alias("dns_name"), "count")
        .where(name != "")
        .withColumn("recorded", lit(False))
    )
    names = materialize(
        record_names.unionByName(request_counts)
        .groupBy("dns_name")
        .agg(F.sum("count").alias("requests"), bool_or("recorded").alias("recorded"))
    )
    has_record = col("recorded")
    is_wildcard = name.startswith("*.")
    candidates = (
        names.where(~has_record)
        .select(
            "dns_name",
            explode(array_remove(domain_suffixes(name), name)).alias("suffix"),
        )
        .withColumn("wildcard", concat(lit("*."), "suffix"))
    )
    wildcards = names.where(has_record & is_wildcard).select(name.alias("wildcard"))
    longest_matches = (
        lookup_join(candidates, wildcards, "wildcard")
        .groupBy("dns_name")
        .agg(max_by("wildcard", length("wildcard")).alias("wildcard"))
    )
    wildcard = col("wildcard")
    match_kind = (
        when(has_record, "exact")
        .when(wildcard.isNotNull(), "wildcard")
        .otherwise("none")
    )
    return (
        names.where((col("requests") > 0) | ~is_wildcard)
        .join(longest_matches, "dns_name", "left")
        .select(
            "dns_name",
            "requests",
            when(has_record, name).otherwise(wildcard).alias("matched_name"),
            match_kind.alias("match_kind"),
        )
    )


def _record_type() -> Column:
    return before("rrtype", " ")
