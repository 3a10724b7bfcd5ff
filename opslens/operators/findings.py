"""Run all audits on a snapshot and track the lifecycle of their findings across runs."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when, zeroifnull

from opslens.functions.basics import fill_null
from opslens.operators.firewall import ANY_IPV4_CIDR, open_security_groups
from opslens.operators.fleet import find_unmonitored_instances
from opslens.operators.repositories import (
    GRANT_KEY,
    plan_admin_downgrades,
    missing_team_grants,
)
from opslens.operators.snapshots import Snapshot

logger = logging.getLogger(__name__)

FINDING_KEY = ["audit_name", "subject"]

# A finding and its history. It can be resolved and reopened any number of times.
TRACKED_FINDING_SCHEMA = """
    audit_name string, subject string, finding_status string, first_run string, opened_run string,
    last_seen_run string, resolved_run string, times_opened int
"""


@dataclass(frozen=True)
class AuditPolicy:
    """Rules that a snapshot is audited against. Without ``admin_team``, any team may be admin."""

    org: str
    required_team: str
    admin_team: str | None = None
    open_range: str = ANY_IPV4_CIDR
    region: str | None = None


def run_audits(snapshot: Snapshot, policy: AuditPolicy) -> DataFrame:
    """Run all four read-only audits and return the distinct ``audit_name, subject`` pairs.

    The subject is a security group for ``open_group``, an instance for ``unmonitored``, and a grant
    formatted as ``org/repo/team_id`` for ``missing_grant`` and ``excess_admin``. If the snapshot
    lacks the required team, ``missing_grant`` is skipped and the other audits still run.
    """
    open_groups = open_security_groups(snapshot("security_group"), policy.open_range)
    unmonitored = find_unmonitored_instances(
        snapshot("instance"), snapshot("monitor_client"), policy.region
    )
    grant_args = snapshot("repo"), snapshot("team"), snapshot("grant"), policy.org
    grant_id = concat_ws("/", *GRANT_KEY)
    subjects = {
        "open_group": open_groups.select("group_id"),
        "unmonitored": unmonitored.select("instance_id"),
        "excess_admin": plan_admin_downgrades(*grant_args, policy.admin_team).select(
            grant_id
        ),
    }
    try:
        subjects["missing_grant"] = missing_team_grants(
            *grant_args, policy.required_team
        ).select(grant_id)
    except LookupError as exc:
        logger.warning("no grant can be missing: %s", exc)
    findings = (
        df.select(lit(audit), "*").toDF(*FINDING_KEY) for audit, df in subjects.items()
    )
    return reduce(DataFrame.union, findings).distinct()


def update_tracked_findings(
    tracked_findings: DataFrame, run_findings: DataFrame, run_id: str
) -> DataFrame:
    """Merge the findings of one run into the tracked findings.

    A finding in this run is ``open`` if the previous run also reported it, and ``new`` otherwise.
    A finding absent from this run is retained as ``resolved``, with ``resolved_run`` set to the
    first run that no longer reported it.
    """
    run = lit(run_id)
    is_found = col("is_found").isNotNull()
    was_found = fill_null(col("finding_status") != "resolved", False)
    is_new = is_found & ~was_found
    status = when(is_new, "new").when(is_found, "open").otherwise("resolved")
    found_keys = run_findings.select(
        *FINDING_KEY, lit(True).alias("is_found")
    ).distinct()
    return tracked_findings.join(found_keys, FINDING_KEY, "full").select(
        *FINDING_KEY,
        status.alias("finding_status"),
        coalesce("first_run", run).alias("first_run"),
        when(is_new, run).otherwise(col("opened_run")).alias("opened_run"),
        when(is_found, run).otherwise(col("last_seen_run")).alias("last_seen_run"),
        when(~is_found, coalesce("resolved_run", run)).alias("resolved_run"),
        (zeroifnull("times_opened") + is_new.cast("int")).alias("times_opened"),
    )
