"""Cleanup jobs. Each writes a new snapshot of a table without modifying its input."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from opslens.operators import keyvalue, lifecycle
from opslens.operators.cells import PurgeRule, classify_row_keys, purge_rows
from opslens.sinks.reports import require_writable
from opslens.sinks.tables import store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExpiryResult:
    """The records after early expiry, with the scanned and expired counts for the target set."""

    records: DataFrame
    scanned: int
    expired: int


@dataclass(frozen=True)
class PurgeResult:
    """The cells remaining after a purge, the suspect keys, and the deleted row count."""

    cells: DataFrame
    suspects: DataFrame
    deleted_rows: int


@dataclass(frozen=True)
class LifecycleResult:
    """A lifecycle plan, the resulting listing, and file and byte totals per bucket and target."""

    plan: DataFrame
    objects: DataFrame
    totals: DataFrame


def expire_early(
    records: DataFrame,
    path: str,
    namespace: str,
    set_name: str,
    threshold_s: int = keyvalue.EXPIRY_THRESHOLD_S,
) -> ExpiryResult:
    """Free space in a set by immediately expiring records that are close to expiry."""
    snapshot = store(
        keyvalue.kv_expire_soon(records, namespace, set_name, threshold_s), path
    )
    set_records = snapshot.where(keyvalue.in_set(namespace, set_name))
    scanned, expired = set_records.agg(count("*"), count_if("expired")).first()
    logger.info(
        "%d of %d records of %s.%s expired", expired, scanned, namespace, set_name
    )
    return ExpiryResult(snapshot, scanned, expired)


def purge(cells: DataFrame, folder: str, rule: PurgeRule) -> PurgeResult:
    """Write the purged table to ``cells`` and suspect keys to ``suspects`` in a new directory."""
    remaining = store(purge_rows(cells, rule), f"{folder}/cells")
    keys = classify_row_keys(cells, rule)
    suspect_keys = keys.where(col("key_class") == "suspect").select(
        "row_key", "deleted"
    )
    deleted_rows = keys.where("deleted").count()
    logger.info("%d rows deleted", deleted_rows)
    return PurgeResult(
        remaining, store(suspect_keys, f"{folder}/suspects"), deleted_rows
    )


def age_objects(
    objects: DataFrame, rules: DataFrame, folder: str, as_of: datetime
) -> LifecycleResult:
    """Apply lifecycle rules and write ``plan``, ``objects`` and ``totals`` to a new directory."""
    require_writable(objects.sparkSession, folder, "error")
    plan = store(
        lifecycle.build_lifecycle_plan(objects, rules, as_of), f"{folder}/plan"
    )
    updated_objects = store(
        lifecycle.apply_lifecycle(objects, plan), f"{folder}/objects"
    )
    return LifecycleResult(
        plan,
        updated_objects,
        store(lifecycle.summarize_lifecycle_plan(plan), f"{folder}/totals"),
    )
