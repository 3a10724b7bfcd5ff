"""Age and recurrence metrics for audit findings.

An *episode* (``spell`` in column and parameter names) is a sequence of consecutive runs that report
the same finding. It starts at ``opened_run``; ``resolved_run`` is the first run without the finding,
or null while it is open. The history therefore grows with the number of status changes rather than
with findings times runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    when,
)

from opslens.functions.basics import fill_null, sum_where
from opslens.operators.findings import FINDING_KEY

EPISODE_SCHEMA = "audit_name string, subject string, spell_no int, opened_run string, resolved_run string"


def get_latest_episodes(tracked_findings: DataFrame) -> DataFrame:
    """Return the latest episode of each tracked finding."""
    episode_no = col("times_opened").alias("spell_no")
    return tracked_findings.select(
        *FINDING_KEY, episode_no, "opened_run", "resolved_run"
    )


def get_superseded_episodes(
    previous_findings: DataFrame, updated_findings: DataFrame
) -> DataFrame:
    """Return the previous episode of each tracked finding that was reopened in this run."""
    reopened = updated_findings.where(
        (col("finding_status") == "new") & (col("times_opened") > 1)
    )
    return get_latest_episodes(previous_findings).join(
        reopened, FINDING_KEY, "left_semi"
    )


def finding_ages(spells: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Return ``first_run, times_opened, runs_open, longest_spell, current_age`` per finding.

    Ages are measured in runs, and ``runs`` must list every run ID in order. A resolved finding has
    a current age of 0.
    """
    duration = fill_null(_run_no("resolved_run", runs), len(runs) + 1) - _run_no(
        "opened_run", runs
    )
    return spells.groupBy(*FINDING_KEY).agg(
        min_by("opened_run", "spell_no").alias("first_run"),
        count("*").alias("times_opened"),
        F.sum(duration).alias("runs_open"),
        F.max(duration).alias("longest_spell"),
        sum_where(col("resolved_run").isNull(), duration).alias("current_age"),
    )


def finding_trend(spells: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Count first-seen, reopened and resolved findings per audit and run.

    Returns ``audit_name, run_no, run_id, first_seen, returned, resolved, backlog``. Any audit that
    has ever reported a finding gets a row for every run. ``backlog`` is the number of findings open
    in that run.
    """
    change_types = ["first_seen", "returned", "resolved"]
    open_type = when(col("spell_no") == 1, "first_seen").otherwise("returned")
    opened = spells.select("audit_name", "opened_run", open_type)
    resolved = spells.select("audit_name", "resolved_run", lit("resolved")).dropna()
    run_spine = (
        spells.select("audit_name")
        .distinct()
        .select("*", explode(_names(runs)), lit(""))
    )
    cumulative_window = Window.partitionBy("audit_name").orderBy("run_no")
    net_change = col("first_seen") + col("returned") - col("resolved")
    return (
        opened.union(resolved)
        .union(run_spine)
        .toDF("audit_name", "run_id", "change")
        .groupBy("audit_name", "run_id")
        .agg(
            *(
                count_if(col("change") == change).alias(change)
                for change in change_types
            )
        )
        .select(
            "audit_name",
            _run_no("run_id", runs).alias("run_no"),
            "run_id",
            *change_types
        )
        .withColumn("backlog", F.sum(net_change).over(cumulative_window))
    )


def _names(runs: Sequence[str]) -> Column:
    return lit(list(runs)).cast("array<string>")


def _run_no(run_col: str, runs: Sequence[str]) -> Column:
    return array_position(_names(runs), col(run_col))
