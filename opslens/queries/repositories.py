"""Queries that plan and apply repository permission changes for one organisation."""

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import repositories
from opslens.plans.repository_rights import grant_by_topic, sanitize_permissions
from opslens.queries.inputs import items, read_items
from opslens.workspace import new_scratch_path

ORG = "larkspur"
REQUIRED_TEAM, ADMIN_TEAM = "platform", "owners"
TOPIC = "webserver"
TOPIC_TEAM = "web team"
NEW_TOPIC = "web-owned"

_IN_SCOPE = f"org = '{ORG}' AND private"
_HAS_TOPIC = f"{_IN_SCOPE} AND list_contains(topics, '{TOPIC}')"


def _read_snapshot(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_items(spark, data_dir, kind) for kind in ("repo", "team", "grant")]


def _team_ids_sql(team_name: str) -> str:
    return f"""(SELECT team_id FROM {items("team")} WHERE org = '{ORG}' AND team_name = '{team_name}')"""


def _team_repo_grants_sql(team_name: str, condition: str) -> str:
    return f"""
        (
            SELECT org, repo, (SELECT min(team_id) FROM {_team_ids_sql(team_name)}) AS team_id
            FROM {items("repo")} WHERE {condition}
        ) LEFT JOIN {items("grant")} AS held USING (org, repo, team_id)
    """


def missing_team_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the grants needed to give the required team access to every private repository."""
    return repositories.missing_team_grants(
        *_read_snapshot(spark, data_dir), ORG, REQUIRED_TEAM
    )


MISSING_TEAM_GRANTS_SQL = f"""
    SELECT org, repo, team_id, held.permission AS old_permission, 'push' AS permission,
        'added' AS change_kind
    FROM {_team_repo_grants_sql(REQUIRED_TEAM, _IN_SCOPE)} WHERE doc_seq IS NULL
"""


def admin_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan downgrades from admin to push for every team except the owners."""
    return repositories.plan_admin_downgrades(
        *_read_snapshot(spark, data_dir), ORG, ADMIN_TEAM
    )


ADMIN_DOWNGRADES_SQL = f"""
    SELECT org, repo, team_id, 'admin' AS old_permission, 'push' AS permission,
        'downgraded' AS change_kind
    FROM {items("grant")} AS held JOIN {items("repo")} USING (org, repo)
    WHERE {_IN_SCOPE} AND held.permission = 'admin' AND team_id NOT IN {_team_ids_sql(ADMIN_TEAM)}
"""


def topic_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan push grants for the web team on every private repository with its topic."""
    return repositories.topic_grants(
        *_read_snapshot(spark, data_dir), ORG, TOPIC_TEAM, TOPIC, "push"
    )


TOPIC_GRANTS_SQL = f"""
    SELECT org, repo, team_id, held.permission AS old_permission, 'push' AS permission, CASE
        WHEN doc_seq IS NULL THEN 'added' WHEN held.permission = 'push' THEN 'none' ELSE 'replaced'
    END AS change_kind
    FROM {_team_repo_grants_sql(TOPIC_TEAM, _HAS_TOPIC)}
"""


def apply_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all grants after upserting the web team's planned grants."""
    grants = read_items(spark, data_dir, "grant")
    return repositories.apply_grants(grants, topic_grants(spark, data_dir))


def _apply_plan_sql(plan_sql: str) -> str:
    return f"""
        WITH changes AS ({plan_sql})
        SELECT * FROM changes
        UNION ALL
        SELECT org, repo, team_id, permission, permission, 'none'
        FROM {items("grant")} ANTI JOIN changes USING (org, repo, team_id)
    """


APPLY_GRANTS_SQL = _apply_plan_sql(TOPIC_GRANTS_SQL)


def add_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ownership topic to the web team's repositories and return all repositories."""
    repos = read_items(spark, data_dir, "repo").drop("doc_seq")
    return repositories.add_topic(repos, ORG, TOPIC, NEW_TOPIC)


ADD_TOPIC_SQL = f"""
    SELECT org, repo, private, if(
        {_HAS_TOPIC} AND NOT list_contains(topics, '{NEW_TOPIC}'), topics || ['{NEW_TOPIC}'], topics
    ) AS topics
    FROM {items("repo")}
"""


def repo_permission_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the required team, downgrade non-owner admin grants, and return all resulting grants."""
    return sanitize_permissions(
        *_read_snapshot(spark, data_dir),
        new_scratch_path(spark, "sanitize"),
        org=ORG,
        required_team=REQUIRED_TEAM,
        admin_team=ADMIN_TEAM,
    )


REPO_PERMISSION_SANITIZE_SQL = _apply_plan_sql(
    f"{MISSING_TEAM_GRANTS_SQL} UNION ALL {ADMIN_DOWNGRADES_SQL}"
)


def topic_team_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant the web team push access to repositories with its topic, then tag and return them."""
    return grant_by_topic(
        *_read_snapshot(spark, data_dir),
        new_scratch_path(spark, "topic-grant"),
        org=ORG,
        team=TOPIC_TEAM,
        topic=TOPIC,
        permission="push",
        new_topic=NEW_TOPIC,
    )


TOPIC_TEAM_GRANT_SQL = f"""
    SELECT org, repo, team_id, old_permission, permission, topics
    FROM ({TOPIC_GRANTS_SQL}) JOIN ({ADD_TOPIC_SQL}) USING (org, repo)
"""
