"""CDN analyzer: load gzip syslog files into a usage table and report on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact
from pyspark.sql.types import StructType

from opslens.operators.cdn_parsing import to_table_schema, cdn_screen
from opslens.operators.cdn_reports import (
    MEASURES,
    SECTIONS,
    aggregate_report_sections,
    report_sort_order,
)
from opslens.operators.traffic import normalize_text_columns
from opslens.schemas import CDN_LOG_SCHEMA, LOG_DATE_COLUMNS
from opslens.sinks.reports import (
    SectionHeading,
    require_writable,
    to_csv_fields,
    write_ranked_sections,
)
from opslens.sinks.tables import write_screened
from opslens.sources.lines import list_log_files, read_gzip_files, filter_readable_files
from opslens.sources.tables import Table, read_table
from opslens.workspace import ScratchSpace

# CSV header label for each report column, in output order.
COLUMN_LABELS = {
    "log_date": "date",
    "user_agent": "userAgent",
    "bitrate": "bitrate",
    "total_bytes": "total_bytes",
    "requests": "nbrcalls",
}


def analyze_cdn_logs(
    spark: SparkSession,
    table: Table,
    sources: Sequence[str] | DataFrame = (),
    report_path: str | None = None,
    *,
    rejected_path: str | None = None,
    faults_path: str | None = None,
    ignore_case: bool = False,
    mode: str = "error",
) -> DataFrame | None:
    """Append the sources to the table, then report on the full table and return the report rows.

    ``sources`` is a list of gzip files, directories or prefixes, or a DataFrame of raw lines.
    Loading is skipped if there are no sources, and reporting if there is no ``report_path``. An
    unreadable file fails the load, unless ``faults_path`` is set to record it.
    """
    if report_path:
        require_writable(spark, report_path, mode)
    if isinstance(sources, DataFrame):
        load_cdn_lines(sources, table, rejected_path)
    elif sources:
        with ScratchSpace() as scratch:
            files = list_log_files(spark, sources, scratch=scratch)
            if faults_path:
                files = filter_readable_files(
                    files, read_gzip_files, faults_path, scratch
                )
            load_cdn_lines(read_gzip_files(files), table, rejected_path)
    if not report_path:
        return None
    logs = read_table(spark, table, CDN_LOG_SCHEMA)
    return cdn_report(
        normalize_text_columns(logs) if ignore_case else logs, report_path, mode
    )


def load_cdn_lines(
    lines: DataFrame,
    table: Table,
    rejected_path: str | None = None,
    repartition: bool = True,
) -> None:
    """Append valid lines to the usage table and malformed lines to ``rejected_path``."""
    columns = StructType.fromDDL(CDN_LOG_SCHEMA).names
    parsed = to_table_schema(cdn_screen(lines))
    write_screened(
        parsed, table, columns, rejected_path, "append", LOG_DATE_COLUMNS, repartition
    )


def cdn_report(logs: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write the usage report as a single multi-section CSV and return its rows."""
    fields = array_compact(to_csv_fields(*COLUMN_LABELS))
    headings = [
        SectionHeading(
            section.title, [COLUMN_LABELS[name] for name in (*section.keys, *MEASURES)]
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
    return rows.drop(*LOG_DATE_COLUMNS)
