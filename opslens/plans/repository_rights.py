"""Jobs that plan repository permission changes and write the resulting snapshots.

Each writes ``plan`` and ``grants`` to a new directory. Parameters are validated before any write.
"""

from pyspark.sql import DataFrame

from opslens.operators import repositories
from opslens.operators.repositories import GRANT_KEY, REPO_KEY
from opslens.sinks.tables import store
from opslens.workspace import cached


def sanitize_permissions(
    repos: DataFrame,
    teams: DataFrame,
    grants: DataFrame,
    folder: str,
    *,
    org: str,
    required_team: str,
    admin_team: str | None = None,
) -> DataFrame:
    """Grant a team access to every private repository and restrict admin permission to one team.

    Returns all resulting grants, each with its change type.
    """
    with cached(repos), cached(teams), cached(grants):
        missing_grants = repositories.missing_team_grants(
            repos, teams, grants, org, required_team
        )
        downgrades = repositories.plan_admin_downgrades(
            repos, teams, grants, org, admin_team
        )
        plan = store(missing_grants.unionByName(downgrades), f"{folder}/plan")
        return store(repositories.apply_grants(grants, plan), f"{folder}/grants")


def grant_by_topic(
    repos: DataFrame,
    teams: DataFrame,
    grants: DataFrame,
    folder: str,
    *,
    org: str,
    team: str,
    topic: str,
    permission: str,
    new_topic: str | None = None,
) -> DataFrame:
    """Grant a team a permission on private repositories with a topic, and optionally tag them.

    Also writes the next snapshot of ``repos``. Returns the selected repositories after the update.
    """
    with cached(repos), cached(grants):
        plan = repositories.topic_grants(
            repos, teams, grants, org, team, topic, permission
        )
        plan = store(plan, f"{folder}/plan")
        updated_grants = store(
            repositories.apply_grants(grants, plan), f"{folder}/grants"
        )
        tagged_repos = (
            repositories.add_topic(repos, org, topic, new_topic) if new_topic else repos
        )
        updated_repos = store(tagged_repos, f"{folder}/repos")
    selected_grants = updated_grants.join(plan, GRANT_KEY, "left_semi").drop(
        "change_kind"
    )
    return selected_grants.join(updated_repos.select(*REPO_KEY, "topics"), REPO_KEY)
