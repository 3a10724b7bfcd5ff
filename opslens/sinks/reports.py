"""Writers for CSV and text reports.

A report is a directory of part files, because it can be nearly as large as its input. For an
ordered report, concatenating the parts in name order gives the full document; a small report has
a single part. Writers fail on an existing path unless ``mode="overwrite"`` is given.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, element_at, lit

from opslens.functions.basics import ColumnOrName, as_column
from opslens.functions.text import to_csv_line
from opslens.operators.ordering import number_rows, sort_into_partitions
from opslens.sources.filesystem import exists

# Line types within a section, in output order.
TITLE, HEADER, ROW, BLANK = range(4)

# Spark's defaults would escape with a backslash, trim whitespace and quote empty strings.
_RFC_4180_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class SectionHeading:
    """The title and header row of a report section."""

    title: str
    header: Sequence[str]


@dataclass(frozen=True)
class ReportSection:
    """A report section: a heading followed by all columns of ``rows``, sorted by ``order_by``."""

    heading: SectionHeading
    rows: DataFrame
    order_by: Sequence[ColumnOrName]


def to_csv_fields(*values: ColumnOrName) -> Column:
    """Cast the values to an array of strings, the fields of one CSV record."""
    return array(*(as_column(value).cast("string") for value in values))


def require_writable(spark: SparkSession, path: str, mode: str) -> None:
    """Fail fast, before a job has side effects, if the path exists and may not be overwritten."""
    if mode != "overwrite" and exists(spark, path):
        raise FileExistsError(
            f"{path} exists; choose another path or ask to overwrite it"
        )


def write_flat_csv(
    df: DataFrame, path: str, headers: Mapping[str, str], mode: str = "error"
) -> None:
    """Write one table as CSV. ``headers`` maps the output columns to their header labels."""
    renamed = df.select(*headers).toDF(*headers.values())
    renamed.write.mode(mode).options(header=True, **_RFC_4180_OPTIONS).csv(path)


def write_text(lines: DataFrame, path: str, mode: str = "error") -> None:
    """Write a single text column, with a line feed after each value."""
    lines.write.mode(mode).text(path, lineSep="\n")


def write_sectioned_csv(
    sections: Sequence[ReportSection],
    path: str,
    *,
    skip_empty: bool = False,
    mode: str = "error",
) -> None:
    """Write sections as one ordered CSV, each with a title, header, data rows and a blank line."""
    numbered_sections = (
        number_rows(sort_into_partitions(section.rows, *section.order_by)).select(
            lit(section_no).alias("section_no"),
            "row_no",
            to_csv_fields(*section.rows.columns).alias("fields"),
        )
        for section_no, section in enumerate(sections, start=1)
    )
    rows = reduce(DataFrame.unionByName, numbered_sections)
    framing = build_section_framing(
        rows.sparkSession, [section.heading for section in sections]
    )
    if skip_empty:
        framing = framing.join(
            rows.where(col("row_no") == 1), "section_no", "left_semi"
        )
    write_report(rows, framing, ["section_no"], ["row_no"], col("fields"), path, mode)


def write_ranked_sections(
    rows: DataFrame,
    headings: Sequence[SectionHeading],
    order_by: Sequence[ColumnOrName],
    fields: Column,
    path: str,
    mode: str = "error",
) -> DataFrame:
    """Write rows under the heading given by their 1-based ``section_no``, keeping empty sections.

    Returns the rows with ``section_no, row_no, section_title`` as the leading columns.
    """
    framing = build_section_framing(rows.sparkSession, headings)
    lines = write_report(rows, framing, ["section_no"], order_by, fields, path, mode)
    title = element_at(lit([heading.title for heading in headings]), col("section_no"))
    return number_rows(lines.where(col("line_kind") == ROW), ["section_no"]).select(
        "section_no",
        "row_no",
        title.alias("section_title"),
        *rows.drop("section_no").columns,
    )


def build_section_framing(
    spark: SparkSession, headings: Sequence[SectionHeading]
) -> DataFrame:
    """Build each section's title, header and blank line: ``section_no, line_kind, csv_fields``."""
    lines = [
        {"section_no": section_no, "line_kind": kind, "csv_fields": fields}
        for section_no, heading in enumerate(headings, start=1)
        for kind, fields in (
            (TITLE, [heading.title]),
            (HEADER, heading.header),
            (BLANK, []),
        )
    ]
    schema = "section_no int, line_kind int, csv_fields array<string>"
    return spark.createDataFrame(pa.Table.from_pylist(lines), schema).coalesce(1)


def write_report(
    rows: DataFrame,
    framing: DataFrame,
    section_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    fields: Column,
    path: str,
    mode: str = "error",
) -> DataFrame:
    """Sort data rows and framing lines together and write them, using ``fields`` for data rows.

    Returns all lines in sorted partitions, so they can be numbered without a second sort.
    """
    lines = rows.withColumn("line_kind", lit(ROW)).unionByName(
        framing, allowMissingColumns=True
    )
    ordered = sort_into_partitions(lines, *section_by, "line_kind", *order_by)
    formatted = ordered.withColumn("csv_fields", coalesce("csv_fields", fields))
    write_text(formatted.select(to_csv_line("csv_fields")), path, mode)
    return formatted
