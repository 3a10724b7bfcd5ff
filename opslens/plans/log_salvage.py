"""Load the recoverable lines of corrupt gzip logs that cannot be redelivered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from opslens.plans.cdn_analyzer import load_cdn_lines
from opslens.sinks.tables import write_table
from opslens.sources.gzip_members import VERIFICATION_STATUSES, MemberIndex
from opslens.sources.lines import list_log_files
from opslens.sources.tables import Table
from opslens.workspace import ScratchSpace, materialize


def salvage_cdn_logs(
    spark: SparkSession,
    sources: Sequence[str],
    table: Table,
    rejected_path: str,
    allow_truncated: bool = False,
) -> DataFrame:
    """Append the verified lines of gzip files to the usage table and return a per-file report.

    With ``allow_truncated``, complete lines from truncated gzip members are also loaded; a
    truncated single-member file has no other lines. Untrusted lines are written to
    ``rejected_path`` alongside malformed ones, with their verification status as the reason.
    Like other loads, this is not idempotent: rerunning it duplicates the rows.
    """
    accepted_statuses = {"verified", "unverified"} if allow_truncated else {"verified"}
    with ScratchSpace() as scratch:
        index = MemberIndex.of(
            list_log_files(spark, sources, scratch=scratch), scratch=scratch
        )
        load_cdn_lines(
            index.lines(accepted_statuses).drop("proof"), table, rejected_path
        )
        rejected = index.lines(
            set(VERIFICATION_STATUSES) - accepted_statuses
        ).withColumnRenamed("proof", "reason")
        write_table(rejected.hint("rebalance"), rejected_path)
        return materialize(index.account())
