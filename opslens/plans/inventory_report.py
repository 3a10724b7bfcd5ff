"""Inventory report: aggregate an object listing into a single sorted, multi-section CSV.

The *summary* has two sections with one row per bucket. The *details* have four sections per
non-empty bucket. Headings are generated as DataFrame rows, which avoids looping over buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    lit,
    replace,
    sequence,
    transform,
    when,
)

from opslens.functions.bands import AGE_BANDS, SIZE_BANDS
from opslens.operators import inventory
from opslens.operators.inventory import FACETS, BUCKET_FACET
from opslens.operators.ordering import number_sections
from opslens.sinks.reports import (
    BLANK,
    SectionHeading,
    build_section_framing,
    require_writable,
    to_csv_fields,
    write_report,
)
from opslens.workspace import materialize

REPORT_KINDS = ("summary", "details", "full")

# Headings for the six report parts: two for the summary, then one per facet. %s is the bucket name.
_SIZE_LABELS = ("Total number of files", "Total size (GB)", *SIZE_BANDS)
HEADINGS = (
    SectionHeading(
        "Repartition of file sizes by bucket name", ("bucket name", *_SIZE_LABELS)
    ),
    SectionHeading(
        "Repartition of file ages by buckets",
        ("Bucket name", "Total number of files", *AGE_BANDS),
    ),
    SectionHeading(
        "Repartition of file sizes by root folder for bucket %s",
        ("root folder for bucket %s", *_SIZE_LABELS),
    ),
    SectionHeading(
        "Repartition of files for bucket %s by storage class",
        ("Storage class", "Number of files"),
    ),
    SectionHeading(
        "Repartition of files for bucket %s by extension",
        ("Extension", "Number of files"),
    ),
    SectionHeading(
        "Repartition of files for bucket %s by month", ("Month", "Number of files")
    ),
)
_SIZES, _AGES = 1, 2

# Sections are keyed by bucket (owner) and part. Summary sections have a null owner, so they sort first.
_SECTION_KEY = ("owner", "part")


@dataclass(frozen=True)
class InventoryReport:
    """The aggregated totals and sorted output lines of a written report."""

    totals: DataFrame
    lines: DataFrame

    def profiles(self) -> DataFrame:
        """Return the summary metrics, one row per bucket."""
        return self.totals.where(col("facet") == BUCKET_FACET).drop(
            "facet", "facet_value"
        )

    def details(self) -> DataFrame:
        """Return the detail metrics, one row per bucket, facet and value."""
        return self.totals.where(col("facet") != BUCKET_FACET).drop("age_counts")

    def records(self) -> DataFrame:
        """Return ``section_no, row_no, csv_fields`` for every title, header and data row."""
        non_blank = self.lines.where(col("line_kind") != BLANK)
        return number_sections(non_blank, _SECTION_KEY).select(
            "section_no", "row_no", "csv_fields"
        )


def write_object_report(
    objects: DataFrame,
    buckets: DataFrame,
    path: str,
    as_of: datetime,
    kind: str = "full",
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    mode: str = "error",
) -> InventoryReport:
    """Write the ``summary``, ``details`` or ``full`` report for the selected buckets."""
    if kind not in REPORT_KINDS:
        raise ValueError(
            f"the kind of report must be one of {REPORT_KINDS}, not {kind!r}"
        )
    require_writable(objects.sparkSession, path, mode)
    selected_buckets = inventory.select_buckets(buckets, include, exclude)
    facts = inventory.build_object_facts(
        inventory.filter_by_bucket(objects, include, exclude), as_of
    )
    facets = [BUCKET_FACET] if kind == "summary" else [BUCKET_FACET, *FACETS]
    totals = materialize(inventory.aggregate_by_facet(facts, selected_buckets, facets))

    part = col("part")
    part_filter = {
        "summary": part <= _AGES,
        "details": part > _AGES,
        "full": lit(True),
    }[kind]
    rows = _rows(totals).where(part_filter)
    framing = _build_section_templates(totals).where(part_filter)
    lines = write_report(
        rows, framing, _SECTION_KEY, ["facet_value"], _fields(), path, mode
    )
    return InventoryReport(totals, lines)


def _rows(totals: DataFrame) -> DataFrame:
    """Assign totals to report sections. Bucket-level totals appear in both summary sections."""
    is_bucket_total = col("facet") == BUCKET_FACET
    detail_part = _AGES + array_position(lit(list(FACETS)), col("facet"))
    parts = when(is_bucket_total, lit([_SIZES, _AGES])).otherwise(array(detail_part))
    section_bucket = when(~is_bucket_total, col("bucket_name"))
    return totals.select(
        "*", section_bucket.alias("owner"), explode(parts).alias("part")
    )


def _build_section_templates(totals: DataFrame) -> DataFrame:
    templates = build_section_framing(totals.sparkSession, HEADINGS).withColumnRenamed(
        "section_no", "part"
    )
    section_keys = totals.where(
        (col("facet") == BUCKET_FACET) & (col("file_count") > 0)
    ).select(
        col("bucket_name").alias("owner"),
        explode(sequence(lit(_AGES + 1), lit(len(HEADINGS)))).alias("part"),
    )
    rendered_fields = transform(
        "csv_fields", lambda text: replace(text, lit("%s"), "owner")
    )
    details = section_keys.join(broadcast(templates), "part").withColumn(
        "csv_fields", rendered_fields
    )
    return details.unionByName(
        templates.where(col("part") <= _AGES), allowMissingColumns=True
    )


def _fields() -> Column:
    is_age_section = col("part") == _AGES
    size_gb = when(~is_age_section, col("total_gb").cast("decimal(15, 4)"))
    leading_fields = array_compact(to_csv_fields("facet_value", "file_count", size_gb))
    counts = when(is_age_section, col("age_counts")).otherwise(col("size_counts"))
    return coalesce(
        concat(leading_fields, counts.cast("array<string>")), leading_fields
    )
