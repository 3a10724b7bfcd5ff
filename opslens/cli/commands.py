"""CLI subcommands.

Inputs other than log files are tables with the declared schemas, given as a Parquet path, a path
ending in ``.json``, or ``catalog:NAME``.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from opslens.functions.times import as_utc
from opslens.operators import access_keys, firewall, fleet, lb_failures, lifecycle
from opslens.operators.adhoc import adhoc_sql
from opslens.operators.cell_pivot import RowLayout, parse_row_key_hour
from opslens.operators.cell_profile import profile_cells, suggest_columns
from opslens.operators.cells import PurgeRule
from opslens.operators.finding_history import finding_ages, finding_trend
from opslens.operators.findings import AuditPolicy
from opslens.operators.keyvalue import EXPIRY_THRESHOLD_S
from opslens.operators.snapshots import snapshot_as_of
from opslens.plans import (
    cell_export,
    cleanup,
    flat_reports,
    repository_rights,
    tree_copy,
)
from opslens.plans.audit_register import AuditRegister
from opslens.plans.cdn_analyzer import analyze_cdn_logs
from opslens.plans.cell_table import CellTable
from opslens.plans.dns_export import export_zones
from opslens.plans.inbox_audit import FEEDS, Feed, audit_inbox
from opslens.plans.inventory_refresh import StoredInventory
from opslens.plans.inventory_report import write_object_report
from opslens.plans.lb_analyzer import analyze_lb_logs, load_new_lb_logs
from opslens.plans.log_holds import RetentionHold, in_date_range
from opslens.plans.log_retraction import reconcile, retract
from opslens.plans.log_salvage import salvage_cdn_logs
from opslens.plans.replay import build_replay_list
from opslens.plans.sealed_archive import (
    FAILED_VERDICTS,
    SEALED_BLOCK_BYTES,
    SealedArchive,
)
from opslens.plans.snapshot_load import load_snapshot, read_snapshot
from opslens.plans.table_upkeep import SMALL_FILE_BYTES, TieredLog, MaintenancePolicy
from opslens.queries import named_queries
from opslens.schemas import DATASET_SCHEMAS, LB_LOG_SCHEMA, LOG_DATE_COLUMNS
from opslens.sinks.partitions import backfill_partitions
from opslens.sinks.tables import write_table
from opslens.sources import listing
from opslens.sources.datasets import stream_dataset
from opslens.sources.tables import CatalogTable, JdbcTable, Table, read_table
from opslens.sources.walks import Paging
from opslens.streaming import cdn_streams, lb_streams, store_streams
from opslens.workspace import ScratchSpace

PREVIEW_ROWS = 100

COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def lb_logs(
    spark: SparkSession,
    *,
    table: str,
    sources: Sequence[str] = (),
    report_path: str | None = None,
    rejected_path: str | None = None,
    faults_path: str | None = None,
    jdbc_url: str | None = None,
    db_user: str | None = None,
    db_password: str | None = None,
    ignore_case: bool = False,
    overwrite: bool = False,
) -> None:
    """Load load-balancer logs into a table, report on the table, or do both.

    The table is a Parquet directory, "catalog:NAME", or a table in the database at --jdbc-url.
    """
    options = {
        "rejected_path": rejected_path,
        "ignore_case": ignore_case,
        "mode": _get_save_mode(overwrite),
    }
    log_table = _resolve_log_table(table, jdbc_url, db_user, db_password)
    analyze_lb_logs(
        spark, log_table, sources, report_path, faults_path=faults_path, **options
    )


@command
def new_lb_logs(spark: SparkSession, *, inbox: str, output: str) -> None:
    """Incrementally load load-balancer logs, skipping files loaded by earlier runs."""
    load_new_lb_logs(spark, inbox, output)


@command
def cdn_logs(
    spark: SparkSession,
    *,
    table: str,
    sources: Sequence[str] = (),
    report_path: str | None = None,
    rejected_path: str | None = None,
    faults_path: str | None = None,
    jdbc_url: str | None = None,
    db_user: str | None = None,
    db_password: str | None = None,
    ignore_case: bool = False,
    overwrite: bool = False,
) -> None:
    """Load gzip CDN logs into a table, report on the table, or do both.

    The table is specified in the same way as for lb-logs.
    """
    options = {
        "rejected_path": rejected_path,
        "ignore_case": ignore_case,
        "mode": _get_save_mode(overwrite),
    }
    log_table = _resolve_log_table(table, jdbc_url, db_user, db_password)
    analyze_cdn_logs(
        spark, log_table, sources, report_path, faults_path=faults_path, **options
    )


@command
def maintain_logs(
    spark: SparkSession,
    *,
    table: str,
    archive: str,
    retention_days: int,
    small_file_bytes: int = SMALL_FILE_BYTES,
    as_of: datetime | None = None,
    dry_run: bool = False,
) -> None:
    """Archive a log table's old daily partitions and compact small files in both tiers."""
    log = TieredLog(spark, table, archive)
    policy = MaintenancePolicy(
        as_utc(_resolve_as_of(as_of)).date(), retention_days, small_file_bytes
    )
    if dry_run:
        daily_plan = (
            log.plan(policy).groupBy("day", "home", "held_until", "action").count()
        )
        _write_or_show(daily_plan.orderBy("day"), None)
    else:
        log.maintain(policy)


@command
def restore_logs(
    spark: SparkSession,
    *,
    table: str,
    archive: str,
    hold: str,
    start: date,
    end: date,
    until: date,
    small_file_bytes: int = SMALL_FILE_BYTES,
    as_of: datetime | None = None,
) -> None:
    """Restore an archived date range to a log table and place a temporary retention hold on it."""
    log = TieredLog(spark, table, archive)
    today = as_utc(_resolve_as_of(as_of)).date()
    log.restore(RetentionHold(hold, start, end, until), today, small_file_bytes)


@command
def log_holds(
    spark: SparkSession, *, table: str, archive: str, lift: str | None = None
) -> None:
    """List the retention holds on a log table, optionally releasing one first."""
    holds = TieredLog(spark, table, archive).holds
    if lift:
        holds.lift(lift)
    for hold in holds.all():
        print(f"{hold.name}: {hold.start} to {hold.end}, until {hold.until}")


@command
def reconcile_logs(
    spark: SparkSession,
    *,
    feed: str,
    sources: Sequence[str],
    table: str,
    archive: str,
    start: date,
    end: date,
    output: str | None = None,
) -> int:
    """Reconcile a date range of a log table with its source files. Exit with 1 if they differ."""
    with ScratchSpace() as scratch:
        expected = (
            _get_feed(feed)
            .rows(spark, sources, scratch)
            .where(in_date_range(start, end))
        )
        actual = TieredLog(spark, table, archive).read_days(
            expected.schema.toDDL(), start, end
        )
        daily_diff = scratch.store(reconcile(actual, expected))
        _write_or_show(daily_diff.orderBy(*LOG_DATE_COLUMNS), output)
        return 0 if daily_diff.where("missing + surplus > 0").isEmpty() else 1


@command
def retract_logs(
    spark: SparkSession,
    *,
    feed: str,
    sources: Sequence[str],
    table: str,
    archive: str,
    retraction: str,
    allow_absent: bool = False,
) -> None:
    """Roll back one load of the given log files, removing its rows from the table and archive."""
    with ScratchSpace() as scratch:
        source_df = _get_feed(feed).rows(spark, sources, scratch)
        summary = retract(
            TieredLog(spark, table, archive), retraction, source_df, allow_absent
        )
    _write_or_show(summary.orderBy(*LOG_DATE_COLUMNS), None)


@command
def salvage_logs(
    spark: SparkSession,
    *,
    sources: Sequence[str],
    table: str,
    rejected_path: str,
    trust_cut: bool = False,
) -> None:
    """Load recoverable records from corrupt gzip CDN logs and report the outcome per file."""
    _write_or_show(
        salvage_cdn_logs(spark, sources, _table(table), rejected_path, trust_cut), None
    )


@command
def inbox_audit(
    spark: SparkSession, *, feeds: Sequence[str], output: str | None = None
) -> int:
    """Report the status of every log file in an inbox. Exit with 1 if any is unreadable."""
    audit = audit_inbox(spark, dict(feed.split("=", 1) for feed in feeds))
    _write_or_show(audit.files, output)
    return 1 if audit.unreadable else 0


@command
def failure_drivers(
    spark: SparkSession, *, table: str, output: str | None = None
) -> None:
    """Find the broadest request segments with a much higher failure rate than the rest."""
    _write_or_show(
        lb_failures.find_failure_drivers(
            read_table(spark, _table(table), LB_LOG_SCHEMA)
        ),
        output,
    )


@command
def replay_list(
    spark: SparkSession,
    *,
    inbox: str,
    output: str,
    target_host: str,
    days: Sequence[date] = (),
    glob: str | None = None,
    contains: str | None = None,
    headers: Sequence[str] = (),
) -> None:
    """Build a list of GET requests to replay against another host from gzip capture files."""
    filters = {
        "days": days or None,
        "glob": glob,
        "contains": contains,
        "header_allow": headers,
    }
    build_replay_list(spark, inbox, output, target_host, **filters)


@command
def http_timings(
    spark: SparkSession, *, traces: str, report_path: str, overwrite: bool = False
) -> None:
    """Report the phase durations of recorded HTTP calls."""
    flat_reports.write_timing_report(
        _read_dataset(spark, traces, "http_traces"),
        report_path,
        _get_save_mode(overwrite),
    )


@command
def list_objects(
    spark: SparkSession, *, roots: Sequence[str], output: str | None = None
) -> None:
    """Build an object inventory by listing storage roots."""
    _write_or_show(listing.list_objects(spark, roots), output)


@command
def refresh_inventory(
    spark: SparkSession,
    *,
    roots: Sequence[str],
    table: str,
    page_size: int = Paging.page_size,
    output: str | None = None,
) -> None:
    """Refresh the stored inventory from the storage roots and report the changes."""
    stored_inventory = StoredInventory(spark, table)
    stored_inventory.refresh(roots, Paging(page_size))
    _write_or_show(stored_inventory.changes(), output)


@command
def age_objects(
    spark: SparkSession,
    *,
    objects: str,
    rules: str,
    output: str,
    as_of: datetime | None = None,
) -> None:
    """Plan storage class transitions and deletions from lifecycle rules, and print the totals."""
    inputs = _read_dataset(spark, objects, "object_listing"), read_table(
        spark, rules, lifecycle.RULE_SCHEMA
    )
    _write_or_show(
        cleanup.age_objects(*inputs, output, _resolve_as_of(as_of)).totals, None
    )


@command
def inventory(
    spark: SparkSession,
    *,
    objects: str,
    report_path: str,
    kind: str = "full",
    snapshot: str | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    as_of: datetime | None = None,
    overwrite: bool = False,
) -> None:
    """Write the summary, details or full report on an object inventory.

    Buckets come from the API snapshot if one is given, otherwise from the inventory.
    """
    objects_df = buckets_df = _read_dataset(spark, objects, "object_listing")
    if snapshot:
        buckets_df = read_snapshot(spark, snapshot, "bucket").withColumnRenamed(
            "name", "bucket_name"
        )
    options = {
        "include": include,
        "exclude": exclude,
        "mode": _get_save_mode(overwrite),
    }
    write_object_report(
        objects_df, buckets_df, report_path, _resolve_as_of(as_of), kind, **options
    )


@command
def metric_density(
    spark: SparkSession,
    *,
    catalog: str,
    points: str,
    output: str,
    as_of: datetime | None = None,
    overwrite: bool = False,
) -> None:
    """Report the datapoints of the last two hours per dimension, metric and namespace."""
    inputs = _read_dataset(spark, catalog, "metric_catalog"), _read_dataset(
        spark, points, "metric_points"
    )
    flat_reports.write_density_report(
        *inputs, output, _resolve_as_of(as_of), _get_save_mode(overwrite)
    )


@command
def kv_statistics(
    spark: SparkSession,
    *,
    records: str,
    output: str,
    namespace: str | None = None,
    set_name: str | None = None,
    percent: int = 100,
    as_of: datetime | None = None,
    overwrite: bool = False,
) -> None:
    """Report the keys of a key-value store by generation and by expiry date."""
    scan_options = {"namespace": namespace, "set_name": set_name, "percent": percent}
    records_df = _read_dataset(spark, records, "kv_records")
    flat_reports.write_version_report(
        records_df,
        output,
        _resolve_as_of(as_of),
        **scan_options,
        mode=_get_save_mode(overwrite),
    )


@command
def kv_expire(
    spark: SparkSession,
    *,
    records: str,
    output: str,
    namespace: str,
    set_name: str,
    threshold_s: int = EXPIRY_THRESHOLD_S,
) -> None:
    """Immediately expire the records in a set whose remaining TTL is below the threshold."""
    records_df = _read_dataset(spark, records, "kv_records")
    cleanup.expire_early(records_df, output, namespace, set_name, threshold_s)


@command
def purge_rows(
    spark: SparkSession,
    *,
    cells: str,
    output: str,
    delete_pattern: str,
    expected_pattern: str = "",
    delete_suspects: bool = False,
) -> None:
    """Delete the rows of a wide-column table whose key matches a pattern."""
    rule = PurgeRule(delete_pattern, expected_pattern, delete_suspects)
    cleanup.purge(_read_dataset(spark, cells, "wide_cells"), output, rule)


@command
def cell_table(
    spark: SparkSession,
    *,
    table: str,
    cells: str | None = None,
    edits: str | None = None,
    compact: bool = False,
    row_keys: Sequence[str] = (),
    output: str | None = None,
) -> None:
    """Create a stored wide-column table from --cells, merge --edits, --compact it, and read it."""
    wide_table = CellTable(spark, table)
    if cells:
        wide_table = CellTable.create(_read_dataset(spark, cells, "wide_cells"), table)
    if edits:
        wide_table.merge(_read_dataset(spark, edits, "cell_edits"))
    if compact:
        wide_table.compact()
    _write_or_show(wide_table.get(row_keys) if row_keys else wide_table.read(), output)


@command
def export_cells(
    spark: SparkSession,
    *,
    cells: str,
    output: str,
    mapping: str | None = None,
    hour_label: str | None = None,
) -> None:
    """Export a wide-column table as a typed table, writing nonconforming cells separately.

    Without --mapping, the schema is inferred by profiling all cells.
    """
    cells_df = _read_dataset(spark, cells, "wide_cells")
    key_columns = {"key_hour": parse_row_key_hour(hour_label)} if hour_label else {}
    if mapping:
        columns = cell_export.read_mapping(spark, mapping)
    else:
        columns = suggest_columns(profile_cells(cells_df), reserved=key_columns)
    cell_export.export_cells(cells_df, output, RowLayout(columns, key_columns))


@command
def import_cells(
    spark: SparkSession, *, source: str, output: str | None = None
) -> None:
    """Convert an export back into the cells of a wide-column table."""
    _write_or_show(cell_export.import_cells(spark, source).drop("stored_as"), output)


@command
def cell_profile(spark: SparkSession, *, cells: str, output: str | None = None) -> None:
    """Profile the values of a wide-column table by column family and qualifier."""
    _write_or_show(profile_cells(_read_dataset(spark, cells, "wide_cells")), output)


@command
def api_snapshot(spark: SparkSession, *, docs: str, snapshot: str) -> None:
    """Load raw API documents into the typed snapshot that the audits read."""
    load_snapshot(_read_dataset(spark, docs, "api_docs"), snapshot).groupBy(
        "outcome"
    ).count().show()


@command
def audit(
    spark: SparkSession,
    *,
    docs: str,
    table: str,
    run_id: str,
    org: str,
    team: str,
    admin_team: str | None = None,
    up_to_seq: int | None = None,
    output: str | None = None,
) -> None:
    """Run all audits on raw API documents and merge the results into the findings table."""
    snapshot = snapshot_as_of(_read_dataset(spark, docs, "api_docs"), up_to_seq)
    policy = AuditPolicy(org, team, admin_team)
    _write_or_show(AuditRegister(spark, table).audit(snapshot, policy, run_id), output)


@command
def audit_history(
    spark: SparkSession, *, table: str, per_run: bool = False, output: str | None = None
) -> None:
    """Report how long the stored findings stayed open and how often they recurred."""
    register = AuditRegister(spark, table)
    build_report = finding_trend if per_run else finding_ages
    if not (runs := register.runs()):
        raise FileNotFoundError(f"no audit has been merged into {table}")
    _write_or_show(build_report(register.spells(), runs), output)


@command
def open_groups(
    spark: SparkSession,
    *,
    snapshot: str,
    cidr: str = firewall.ANY_IPV4_CIDR,
    output: str | None = None,
) -> None:
    """List the rules of the security groups that are open to the internet."""
    groups = read_snapshot(spark, snapshot, "security_group")
    _write_or_show(firewall.open_security_groups(groups, cidr), output)


@command
def key_owners(
    spark: SparkSession,
    *,
    snapshot: str,
    key_id: str | None = None,
    output: str | None = None,
) -> None:
    """List access keys with their owners, or look up a single key."""
    inputs = _read_snapshot_kinds(spark, snapshot, "user", "access_key")
    _write_or_show(access_keys.access_key_owners(*inputs, key_id), output)


@command
def unmonitored(
    spark: SparkSession,
    *,
    snapshot: str,
    region: str | None = None,
    output: str | None = None,
) -> None:
    """List live hosts that are not registered with the monitoring system."""
    inputs = _read_snapshot_kinds(spark, snapshot, "instance", "monitor_client")
    _write_or_show(fleet.find_unmonitored_instances(*inputs, region), output)


@command
def sanitize_repos(
    spark: SparkSession,
    *,
    snapshot: str,
    output: str,
    org: str,
    team: str,
    admin_team: str | None = None,
) -> None:
    """Grant a team access to all private repositories and restrict admin rights to one team."""
    inputs = _read_snapshot_kinds(spark, snapshot, "repo", "team", "grant")
    repository_rights.sanitize_permissions(
        *inputs, output, org=org, required_team=team, admin_team=admin_team
    )


@command
def grant_topic(
    spark: SparkSession,
    *,
    snapshot: str,
    output: str,
    org: str,
    team: str,
    topic: str,
    permission: str,
    new_topic: str | None = None,
) -> None:
    """Grant a team a permission on the private repositories tagged with a topic."""
    inputs = _read_snapshot_kinds(spark, snapshot, "repo", "team", "grant")
    repository_rights.grant_by_topic(
        *inputs,
        output,
        org=org,
        team=team,
        topic=topic,
        permission=permission,
        new_topic=new_topic,
    )


@command
def export_dns(
    spark: SparkSession, *, snapshot: str, output: str, overwrite: bool = False
) -> None:
    """Export the DNS record sets as configuration text and state entries."""
    export_zones(
        read_snapshot(spark, snapshot, "rrset"), output, _get_save_mode(overwrite)
    )


@command
def backfill(
    spark: SparkSession,
    *,
    source: str,
    table: str,
    day: str,
    partition_col: str,
    start: date,
    end: date,
) -> None:
    """Backfill a range of daily partitions of a table from its source.

    Both are Parquet directories or "catalog:NAME".
    """
    source_df = read_table(spark, _table(source))
    date_parts = day.split(",")
    date_col = (
        date_parts
        if len(date_parts) == 3 and set(date_parts) <= set(source_df.columns)
        else expr(day)
    )
    backfill_partitions(source_df, _table(table), date_col, partition_col, start, end)


@command
def copy_tree(
    spark: SparkSession, *, source: str, target: str, check_only: bool = False
) -> int:
    """Copy a directory tree and compare checksums. Exit with 1 if any file differs."""
    result = (tree_copy.check_tree if check_only else tree_copy.copy_tree)(
        spark, source, target
    )
    if not result.intact:
        _write_or_show(result.verdicts.where(col("verdict") != "match"), None)
    return 0 if result.intact else 1


@command
def sync_tree(
    spark: SparkSession,
    *,
    source: str,
    archive: str,
    dry_run: bool = False,
    output: str | None = None,
) -> None:
    """Copy the files that are missing or corrupt in an archive and verify their checksums."""
    _write_or_show(tree_copy.sync_tree(spark, source, archive, dry_run), output)


@command
def seal_archive(
    spark: SparkSession,
    *,
    archive: str,
    manifest: str,
    block_bytes: int = SEALED_BLOCK_BYTES,
) -> None:
    """Record the digests of an archive's new files so it can be verified without the source."""
    SealedArchive(spark, archive, manifest).seal(block_bytes)


@command
def scrub_archive(
    spark: SparkSession,
    *,
    archive: str,
    manifest: str,
    replicas: Sequence[str] = (),
    output: str | None = None,
) -> int:
    """Verify an archive against its manifest, repair it from any --replicas, and list mismatches.

    Exit with 1 if any file is still missing or corrupt.
    """
    sealed_archive = SealedArchive(spark, archive, manifest)
    report = sealed_archive.repair(replicas) if replicas else sealed_archive.scrub()
    _write_or_show(report.where(col("verdict") != "intact"), output)
    is_failed = (
        col("outcome") == "lost" if replicas else col("verdict").isin(*FAILED_VERDICTS)
    )
    return 0 if report.where(is_failed).isEmpty() else 1


@command
def stream(
    spark: SparkSession,
    *,
    job: str,
    inbox: str,
    output: str,
    every: str | None = None,
    late_limit: str | None = None,
    state_partitions: int | None = None,
    catalog: str | None = None,
    table: str | None = None,
) -> None:
    """Run a streaming job on the files that arrive in a directory.

    The jobs are lb-ingest and cdn-ingest, which read log files, and status-windows, top-clients,
    bitrate-usage, viewer-sessions, capture-queue, metric-density (with --catalog), object-counters
    and cell-edits (with --table), which read Parquet files.
    """
    read_stream = partial(stream_dataset, spark, inbox)
    stateful_args = output, every, late_limit, state_partitions
    match job:
        case "lb-ingest":
            stream_query = lb_streams.ingest_lb_logs(spark, inbox, output, every)
        case "cdn-ingest":
            stream_query = cdn_streams.ingest_cdn_logs(spark, inbox, output, every)
        case "status-windows":
            stream_query = lb_streams.track_status_windows(
                read_stream("lb_lines"), *stateful_args
            )
        case "top-clients":
            stream_query = lb_streams.track_top_clients(
                read_stream("lb_lines"), *stateful_args
            )
        case "bitrate-usage":
            stream_query = cdn_streams.track_bitrate_usage(
                read_stream("cdn_lines"), *stateful_args
            )
        case "viewer-sessions":
            stream_query = cdn_streams.track_viewer_sessions(
                read_stream("cdn_lines"), output, every
            )
        case "capture-queue":
            stream_query = cdn_streams.queue_captures(
                read_stream("capture_lines"), output, every
            )
        case "metric-density" if catalog:
            inputs = read_stream("metric_points"), _read_dataset(
                spark, catalog, "metric_catalog"
            )
            stream_query = store_streams.track_metric_density(*inputs, *stateful_args)
        case "object-counters":
            pages = read_stream("object_listing")
            stream_query = store_streams.track_object_counters(
                pages, output, every, state_partitions
            )
        case "cell-edits" if table:
            inputs = read_stream("cell_edits"), CellTable(spark, table)
            stream_query = store_streams.apply_cell_edits(*inputs, output, every)
        case _:
            raise ValueError(f"the job {job!r} is unknown or lacks an option")
    stream_query.awaitTermination()


@command
def sql(
    spark: SparkSession,
    *,
    statement: str,
    tables: Sequence[str] = (),
    output: str | None = None,
) -> None:
    """Run a SQL statement on stored tables."""
    paths = dict(table.split("=", 1) for table in tables)
    views = {name: read_table(spark, _table(path)) for name, path in paths.items()}
    _write_or_show(adhoc_sql(spark, statement, **views), output)


@command
def query(
    spark: SparkSession, *, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run one of the named queries on a directory of datasets."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[name](spark, data_dir), output)


def _resolve_log_table(
    name: str, jdbc_url: str | None, user: str | None, password: str | None
) -> Table:
    if not jdbc_url:
        return _table(name)
    credentials = {
        key: value for key, value in (("user", user), ("password", password)) if value
    }
    return JdbcTable(jdbc_url, name, credentials, split_by=LOG_DATE_COLUMNS)


def _get_feed(name: str) -> Feed:
    if name not in FEEDS:
        raise ValueError(f"there is no feed {name!r}; choose from {', '.join(FEEDS)}")
    return FEEDS[name]


def _table(name: str) -> str | CatalogTable:
    return (
        CatalogTable(name.removeprefix("catalog:"))
        if name.startswith("catalog:")
        else name
    )


def _read_dataset(spark: SparkSession, name: str, dataset: str) -> DataFrame:
    return read_table(spark, _table(name), DATASET_SCHEMAS[dataset])


def _read_snapshot_kinds(
    spark: SparkSession, snapshot: str, *kinds: str
) -> list[DataFrame]:
    return [read_snapshot(spark, snapshot, kind) for kind in kinds]


def _get_save_mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "error"


def _resolve_as_of(as_of: datetime | None) -> datetime:
    return as_of or datetime.now(UTC)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    """Write all rows to a new table, or print a preview and the row count if no output is given."""
    if output:
        write_table(df, _table(output), "error")
    else:
        df.show(PREVIEW_ROWS, truncate=False)
        print(f"{df.count()} rows in all")
