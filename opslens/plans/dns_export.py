"""Export DNS zones as infrastructure configuration with matching state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rtrim

from opslens.operators import dns
from opslens.sinks.reports import write_text
from opslens.sinks.tables import write_table
from opslens.workspace import cached, materialize


def export_zones(rrsets: DataFrame, folder: str, mode: str = "error") -> DataFrame:
    """Write ``config`` blocks and ``state`` entries, and return both for each record set.

    Record sets missing a TTL or values cannot be exported and go to the ``incomplete`` table.
    """
    with cached(rrsets):
        write_table(rrsets.where(~dns.is_exportable()), f"{folder}/incomplete", mode)
        records = materialize(
            dns.flag_name_collisions(
                dns.normalize_dns_records(rrsets.where(dns.is_exportable()))
            )
        )
    exported = dns.dns_state_export(dns.dns_config_export(records))
    write_text(
        exported.select(rtrim("config_block", lit("\n"))), f"{folder}/config", mode
    )
    write_text(exported.select("state_entry"), f"{folder}/state", mode)
    return exported.select(
        col("zone").alias("zone_name"),
        "owner_name",
        "rrtype",
        "resource_name",
        "name_clash",
        "config_block",
        "state_entry",
    )
