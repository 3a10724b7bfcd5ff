"""A persistent register of audit findings, updated incrementally with each audit run."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opslens.operators.finding_history import (
    EPISODE_SCHEMA,
    get_superseded_episodes,
    get_latest_episodes,
)
from opslens.operators.findings import (
    TRACKED_FINDING_SCHEMA,
    AuditPolicy,
    update_tracked_findings,
    run_audits,
)
from opslens.operators.snapshots import Snapshot, latest_parsed, parse_documents
from opslens.sinks.versions import VersionedDirectory
from opslens.sources.filesystem import exists, read_bytes, write_bytes
from opslens.workspace import ScratchSpace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditRegister:
    """A versioned store of tracked findings, their past episodes and the merged run IDs.

    All three are published atomically, so each run is merged exactly once: merging it again is a
    no-op, and an interrupted merge leaves the register unchanged.
    """

    spark: SparkSession
    folder: str

    def audit(self, snapshot: Snapshot, policy: AuditPolicy, run_id: str) -> DataFrame:
        """Run all audits on a snapshot, merge the results, and return all tracked findings."""
        self.merge(run_audits(snapshot, policy), run_id)
        return self.findings()

    def replay(
        self, docs: DataFrame, policy: AuditPolicy, runs: Mapping[str, int]
    ) -> None:
        """Backfill missed runs in ``doc_seq`` order, auditing each as of its ``doc_seq``.

        The documents are parsed once for all runs. Already merged runs are skipped, so an
        interrupted replay resumes where it left off.
        """
        pending_runs = sorted(
            runs.keys() - self.runs(), key=lambda run_id: (runs[run_id], run_id)
        )
        if not pending_runs:
            return
        with ScratchSpace() as scratch:
            parsed = scratch.store(parse_documents(docs).drop("body"))
            for run_id in pending_runs:
                docs_as_of_run = parsed.where(col("doc_seq") <= runs[run_id])
                self.merge(
                    run_audits(partial(latest_parsed, docs_as_of_run), policy), run_id
                )

    def merge(self, run_findings: DataFrame, run_id: str) -> None:
        """Merge the next run's complete set of findings, given as ``audit_name, subject`` rows."""
        runs = self.runs()
        if run_id in runs:
            logger.info("the run %s is in %s already", run_id, self.folder)
            return
        existing = self.findings()
        past_episodes = self._earlier_spells()
        with self._versions.publishing() as version:
            update_tracked_findings(existing, run_findings, run_id).write.parquet(
                f"{version}/findings"
            )
            updated = self.spark.read.schema(TRACKED_FINDING_SCHEMA).parquet(
                f"{version}/findings"
            )
            past_episodes.unionByName(
                get_superseded_episodes(existing, updated)
            ).write.parquet(f"{version}/spells")
            write_bytes(
                self.spark, f"{version}/runs.json", json.dumps([*runs, run_id]).encode()
            )

    def findings(self) -> DataFrame:
        """Return the findings of all runs, with their latest status and history."""
        return self._versions.read("findings", TRACKED_FINDING_SCHEMA)

    def spells(self) -> DataFrame:
        """Return all episodes: spans of consecutive runs in which a finding was open."""
        return self._earlier_spells().unionByName(get_latest_episodes(self.findings()))

    def runs(self) -> list[str]:
        """Return the merged run IDs in merge order."""
        latest = self._versions.latest()
        return (
            json.loads(read_bytes(self.spark, f"{latest}/runs.json")) if latest else []
        )

    def _earlier_spells(self) -> DataFrame:
        """Read the superseded episodes, or return an empty DataFrame if none were written."""
        latest = self._versions.latest()
        paths = (
            [f"{latest}/spells"]
            if latest and exists(self.spark, f"{latest}/spells")
            else []
        )
        return self.spark.read.schema(EPISODE_SCHEMA).parquet(*paths)

    @property
    def _versions(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.folder)
