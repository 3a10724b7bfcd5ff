"""Plan and apply changes to team permissions on an organisation's private repositories.

A *plan* has the columns ``org, repo, team_id, old_permission, permission, change_kind``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, lit, when

from opslens.functions.basics import fill_null
from opslens.functions.lists import holds
from opslens.operators.joins import lookup_join

PERMISSIONS = ("pull", "push", "admin")
REPO_KEY = ["org", "repo"]
GRANT_KEY = [*REPO_KEY, "team_id"]


def find_team_id(teams: DataFrame, org: str, team: str) -> int:
    """Look up a team's ID by organisation and name, returning the lowest if several match."""
    if not org or not team:
        raise ValueError("an organisation and a team are required")
    team_id = _filter_teams_by_name(teams, org, team).agg(F.min("team_id")).first()[0]
    if team_id is None:
        raise LookupError(f"the organisation {org!r} has no team named {team!r}")
    return team_id


def missing_team_grants(
    repos: DataFrame, teams: DataFrame, grants: DataFrame, org: str, team: str
) -> DataFrame:
    """Plan a ``push`` grant wherever the team has none. Existing ``pull`` grants are unchanged."""
    team_grants = _join_team_grants(
        repos.where(_in_scope(org)), grants, find_team_id(teams, org, team)
    )
    return _plan_grant_changes(team_grants.where(~col("granted")), "push", lit("added"))


def plan_admin_downgrades(
    repos: DataFrame,
    teams: DataFrame,
    grants: DataFrame,
    org: str,
    admin_team: str | None,
) -> DataFrame:
    """Plan to downgrade admin teams other than ``admin_team`` to ``push``; empty if it is unset."""
    admin_grants = grants.where((col("org") == org) & (col("permission") == "admin"))
    if not admin_team:
        admin_grants = admin_grants.limit(0)
    in_scope = lookup_join(
        admin_grants, repos.where(_in_scope(org)), REPO_KEY, "left_semi"
    )
    to_downgrade = lookup_join(
        in_scope, _filter_teams_by_name(teams, org, admin_team), "team_id", "left_anti"
    )
    return _plan_grant_changes(to_downgrade, "push", lit("downgraded"))


def topic_grants(
    repos: DataFrame,
    teams: DataFrame,
    grants: DataFrame,
    org: str,
    team: str,
    topic: str,
    permission: str,
) -> DataFrame:
    """Plan to set a team's permission on every repository with ``topic``, including downgrades."""
    if permission not in PERMISSIONS:
        raise ValueError(
            f"the permission must be one of {PERMISSIONS}, not {permission!r}"
        )
    team_grants = _join_team_grants(
        repos.where(_has_topic(org, topic)), grants, find_team_id(teams, org, team)
    )
    change_kind = (
        when(~col("granted"), "added")
        .when(col("permission") == permission, "none")
        .otherwise("replaced")
    )
    return _plan_grant_changes(team_grants, permission, change_kind)


def apply_grants(grants: DataFrame, plan: DataFrame) -> DataFrame:
    """Upsert a plan into the grants, using the plan's schema. Unchanged rows are marked ``none``."""
    existing = grants.select(*GRANT_KEY, col("permission").alias("old_permission"))
    return existing.join(plan.drop("old_permission"), GRANT_KEY, "full").select(
        *GRANT_KEY,
        "old_permission",
        coalesce("permission", "old_permission").alias("permission"),
        fill_null("change_kind", "none").alias("change_kind"),
    )


def add_topic(repos: DataFrame, org: str, topic: str, new_topic: str) -> DataFrame:
    """Append ``new_topic``, if missing, to the repositories that :func:`topic_grants` selects."""
    needs_topic = _has_topic(org, topic) & ~holds("topics", new_topic)
    topics = when(needs_topic, array_append("topics", new_topic)).otherwise(
        col("topics")
    )
    return repos.withColumn("topics", topics)


def _in_scope(org: str) -> Column:
    return (col("org") == org) & col("private")


def _has_topic(org: str, topic: str) -> Column:
    if not topic:
        raise ValueError("a topic is required")
    return _in_scope(org) & holds("topics", topic)


def _filter_teams_by_name(teams: DataFrame, org: str, name: str | None) -> DataFrame:
    return teams.where((col("org") == org) & (col("team_name") == name))


def _join_team_grants(repos: DataFrame, grants: DataFrame, team_id: int) -> DataFrame:
    """Return one row per repository with the team's ``permission`` and a ``granted`` flag."""
    team_grants = grants.where(col("team_id") == team_id).select(
        *GRANT_KEY, "permission"
    )
    joined = repos.select(*REPO_KEY).join(team_grants, REPO_KEY, "left")
    return joined.withColumns(
        {"granted": col("team_id").isNotNull(), "team_id": lit(team_id).cast("bigint")}
    )


def _plan_grant_changes(
    grants: DataFrame, permission: str, change_kind: Column
) -> DataFrame:
    return grants.select(
        *GRANT_KEY,
        col("permission").alias("old_permission"),
        lit(permission).alias("permission"),
        change_kind.alias("change_kind"),
    )
