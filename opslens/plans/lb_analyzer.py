"""Load-balancer analyzer: load log files into a request table and report on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    lit,
    nvl2,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from opslens.operators.lb_parsing import to_table_schema, lb_screen
from opslens.operators.lb_reports import (
    REPORT_KEYS,
    SECTIONS,
    lb_daily_counts,
    aggregate_report_sections,
    report_sort_order,
)
from opslens.operators.traffic import normalize_text_columns
from opslens.schemas import LB_LOG_SCHEMA, LOG_DATE_COLUMNS
from opslens.sinks.ledger import FILES_PER_BATCH, CheckpointedOutput
from opslens.sinks.partitions import merge_partitions
from opslens.sinks.reports import (
    SectionHeading,
    require_writable,
    to_csv_fields,
    write_ranked_sections,
)
from opslens.sinks.tables import write_screened
from opslens.sources.lines import (
    list_log_files,
    read_text_files,
    filter_readable_files,
    filter_non_empty_files,
)
from opslens.sources.tables import Table, read_table
from opslens.workspace import ScratchSpace

# CSV header label for each report column.
COLUMN_LABELS = {
    "log_date": "date",
    "http_method": "method",
    "scheme": "scheme",
    "lb_status": "elbResponseCode",
    "backend_status": "backendResponseCode",
    "source_ip": "sourceIP",
    "user_agent": "userAgent",
    "short_agent": "userAgent",
    "root_uri": "root_uri",
    "short_uri": "short_uri",
    "uri_path": "uri",
    "uri": "uri",
    "domain_name": "domain",
    "requests": "nbrcalls",
}

_DAILY_KEY = ["log_date", "domain_name", "lb_status"]
_DAILY_COUNTS_SCHEMA = """
    log_date date, domain_name string, lb_status string, requests bigint, last_batch string,
    last_change string
"""


def analyze_lb_logs(
    spark: SparkSession,
    table: Table,
    sources: Sequence[str] = (),
    report_path: str | None = None,
    *,
    rejected_path: str | None = None,
    faults_path: str | None = None,
    ignore_case: bool = False,
    mode: str = "error",
) -> DataFrame | None:
    """Append the sources to the table, then report on the full table and return the report rows.

    Loading is skipped if there are no sources, and reporting if there is no ``report_path``.
    """
    if report_path:
        require_writable(spark, report_path, mode)
    if sources:
        load_lb_logs(spark, sources, table, rejected_path, faults_path=faults_path)
    if not report_path:
        return None
    logs = read_table(spark, table, LB_LOG_SCHEMA)
    return lb_report(
        normalize_text_columns(logs) if ignore_case else logs, report_path, mode
    )


def load_lb_logs(
    spark: SparkSession,
    sources: Sequence[str],
    table: Table,
    rejected_path: str | None = None,
    repartition: bool = True,
    faults_path: str | None = None,
) -> None:
    """Append valid lines from files, directories or prefixes to the request table.

    Loading a file twice duplicates its rows; use :func:`load_new_lb_logs` for incremental loads.
    ``repartition`` shuffles rows by day to write fewer files. Disable it for large source files.
    An unreadable file fails the load, unless ``faults_path`` is set to record it.
    """
    columns = StructType.fromDDL(LB_LOG_SCHEMA).names
    with ScratchSpace() as scratch:
        files = list_log_files(spark, sources, scratch=scratch)
        if faults_path:
            files = filter_readable_files(files, read_text_files, faults_path, scratch)
        parsed = to_table_schema(lb_screen(read_text_files(files)))
        write_screened(
            parsed,
            table,
            columns,
            rejected_path,
            "append",
            LOG_DATE_COLUMNS,
            repartition,
        )


def load_new_lb_logs(
    spark: SparkSession, inbox: str, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> CheckpointedOutput:
    """Incrementally load files under ``inbox`` into ``folder``, skipping those already loaded."""

    def parse_batch(batch: DataFrame) -> DataFrame:
        return to_table_schema(lb_screen(read_text_files(batch)))

    output = read_loaded_lb_logs(spark, folder)
    with ScratchSpace() as scratch:
        files = list_log_files(spark, [inbox], root=inbox, scratch=scratch)
        output.run(filter_non_empty_files(files), parse_batch, files_per_batch)
    return output


def read_loaded_lb_logs(spark: SparkSession, folder: str) -> CheckpointedOutput:
    """Return the checkpointed output of incremental loads into ``folder``."""
    return CheckpointedOutput(spark, folder, f"{LB_LOG_SCHEMA}, source_file string")


def lb_report(logs: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write the standard report as a single multi-section CSV and return its rows."""
    key_counts = lit([len(section.keys) for section in SECTIONS])
    keys = F.slice(array(*REPORT_KEYS), 1, element_at(key_counts, col("section_no")))
    fields = concat(keys, to_csv_fields("requests"))
    headings = [
        SectionHeading(
            section.title, [COLUMN_LABELS[name] for name in (*section.keys, "requests")]
        )
        for section in SECTIONS
    ]
    rows = write_ranked_sections(
        aggregate_report_sections(logs),
        headings,
        report_sort_order(),
        fields,
        path,
        mode,
    )
    return rows.drop("day_order")


def merge_daily_counts(logs: DataFrame, summary_path: str, batch_id: str) -> None:
    """Add a batch of requests to the stored counts per day, domain and status.

    Only the batch's date partitions are rewritten. Merging the same batch ID again is a no-op.
    """

    def upsert_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        previous_counts = existing.select(*_DAILY_KEY, col("requests").alias("earlier"))
        upserts = incoming.join(previous_counts, _DAILY_KEY, "left").withColumns(
            {
                "requests": col("requests") + zeroifnull("earlier"),
                "last_change": nvl2("earlier", lit("updated"), "last_change"),
            }
        )
        return existing.join(incoming, _DAILY_KEY, "left_anti").unionByName(
            upserts.drop("earlier")
        )

    counts = lb_daily_counts(logs).withColumns(
        {"last_batch": lit(batch_id), "last_change": lit("inserted")}
    )
    merge_partitions(counts, summary_path, "log_date", batch_id, upsert_counts)


def read_daily_counts(
    spark: SparkSession, summary_path: str, batch_id: str
) -> DataFrame:
    """Read the stored counts, with each row's ``change_kind`` in the latest batch, ``batch_id``."""
    change_kind = when(col("last_batch") == batch_id, col("last_change")).otherwise(
        "none"
    )
    summary = read_table(spark, summary_path, _DAILY_COUNTS_SCHEMA)
    return summary.select(*_DAILY_KEY, "requests", change_kind.alias("change_kind"))
