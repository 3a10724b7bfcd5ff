"""Read gzip logs by member to parallelize single-file reads and recover data from corrupt files.

Files are split into byte ranges. Each task scans its range for gzip headers, validates candidates
by decompressing them and verifying their checksums, and reports *runs* of adjacent members.
Adjacent runs form a contiguous *segment* (the ``stretch`` column), and the bytes between segments
are *gaps*. A run's inner lines are read without a shuffle; only the fragments at its two boundaries
are shuffled and reassembled into lines.

The ``proof`` column holds each line's verification status:

- ``verified``: the line is complete, and checksums cover all its bytes;
- ``unverified``: the line is complete, but overlaps a truncated final member with no checksum;
- ``partial``: the line borders a gap or the truncation point, so its start or end may be missing.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    length,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from opslens.functions.basics import fill_null
from opslens.sources import gzip_tasks
from opslens.sources.lines import (
    GZIP_BYTES_PER_TASK,
    clean_line,
    filter_non_empty_files,
)
from opslens.sources.listing import FileWork
from opslens.workspace import ScratchSpace, materialize

VERIFICATION_STATUSES = ("verified", "unverified", "partial")


@dataclass(frozen=True)
class MemberIndex:
    """Index of readable member runs in gzip files. The files must not change while it is in use."""

    files: DataFrame
    runs: DataFrame
    tasks: int

    @classmethod
    def of(
        cls,
        files: DataFrame,
        range_bytes: int = GZIP_BYTES_PER_TASK,
        scratch: ScratchSpace | None = None,
    ) -> "MemberIndex":
        """Build the index by decompressing and verifying every member once.

        Each member is processed by a single task, regardless of its size.
        """
        if range_bytes < 1:
            raise ValueError("a range has at least one byte")
        materialize_fn = scratch.store if scratch else materialize
        files = materialize_fn(files.dropDuplicates(["path"]))
        workload = FileWork.of(files)
        size = col("size_bytes")
        split_bytes = min(range_bytes, workload.fair_share)
        num_tasks = max(
            workload.tasks(),
            workload.cores,
            math.ceil(workload.total_bytes / GZIP_BYTES_PER_TASK),
        )
        candidate_runs = (
            filter_non_empty_files(files)
            .withColumn("start", explode(sequence(lit(0), size - 1, lit(split_bytes))))
            .select(
                "path", "start", least(col("start") + split_bytes, size).alias("stop")
            )
            .repartition(num_tasks)
            .mapInArrow(
                gzip_tasks.find_runs, from_arrow_schema(gzip_tasks.MEMBER_RUNS_SCHEMA)
            )
        )
        return cls(
            files,
            materialize_fn(
                _assign_contiguous_segments(
                    _drop_false_positive_members(candidate_runs)
                ).join(files, "path")
            ),
            num_tasks,
        )

    def lines(self, statuses: Collection[str] = VERIFICATION_STATUSES) -> DataFrame:
        """Return ``source_file, line, proof`` for lines with the given verification statuses.

        Only runs that contain matching lines are decompressed.
        """
        matches_status = col("proof").isin(*statuses)
        inner_lines = (
            self.runs.where(col("line_ends") > 1)
            .select(
                "source_file", _inner_verification_status(), "path", "start", "stop"
            )
            .where(matches_status)
            .repartition(self.tasks)
            .mapInArrow(
                gzip_tasks.read_inner_lines,
                from_arrow_schema(gzip_tasks.INNER_LINES_SCHEMA),
            )
        )
        lines = inner_lines.unionByName(self._outer_lines().where(matches_status))
        return lines.withColumn("line", clean_line(col("line").cast("string")))

    def gaps(self) -> DataFrame:
        """Return ``source_file, start, stop`` for each unreadable range of compressed bytes."""
        size = col("size_bytes")
        eof_markers = self.files.select(
            "source_file", size.alias("start"), size.alias("stop")
        )
        prev_stop = fill_null(
            lag("stop").over(Window.partitionBy("source_file").orderBy("start")), 0
        )
        return (
            eof_markers.unionByName(self.runs.select(*eof_markers.columns))
            .select("source_file", prev_stop, "start")
            .toDF(*eof_markers.columns)
            .where(col("start") < col("stop"))
        )

    def account(self) -> DataFrame:
        """Summarize recovery results per file without reopening any files.

        Each row has line counts by verification status, ``gaps, lost_bytes, is_cut, size_bytes``
        and ``outcome``. A file with no gaps or truncation is ``intact``, even if it is empty.
        Otherwise it is ``salvaged`` if it has at least one complete line, and ``lost`` if not.
        """
        inner_line_count = greatest(col("line_ends") - 1, lit(0)).alias("lines")
        lost_bytes = (col("stop") - col("start")).alias("lost")
        metrics = self.files.select("source_file", "size_bytes")
        for partial_metrics in (
            self.runs.select(
                "source_file",
                _inner_verification_status(),
                inner_line_count,
                "is_sound",
            ),
            self._outer_lines().select("source_file", "proof", lit(1).alias("lines")),
            self.gaps().select("source_file", lost_bytes),
        ):
            metrics = metrics.unionByName(partial_metrics, allowMissingColumns=True)
        line_counts = {
            status: when(col("proof") == status, col("lines"))
            for status in VERIFICATION_STATUSES
        }
        totals = metrics.groupBy("source_file").agg(
            *(
                fill_null(F.sum(line_counts[status]), 0).alias(f"{status}_lines")
                for status in VERIFICATION_STATUSES
            ),
            count("lost").alias("gaps"),
            fill_null(F.sum("lost"), 0).alias("lost_bytes"),
            (count_if(~col("is_sound")) > 0).alias("is_cut"),
            F.max("size_bytes").alias("size_bytes"),
        )
        outcome = (
            when((col("gaps") == 0) & ~col("is_cut"), "intact")
            .when(col("verified_lines") + col("unverified_lines") > 0, "salvaged")
            .otherwise("lost")
        )
        return totals.withColumn("outcome", outcome)

    def _outer_lines(self) -> DataFrame:
        """Reassemble the lines at run boundaries from their fragments."""
        first_line = col("first_line")
        has_newline = col("line_ends") > 0
        boundaries = stack(
            lit(2),
            first_line,
            "head",
            has_newline,
            first_line + col("line_ends"),
            "tail",
            lit(False),
        )
        fragments = self.runs.select(
            "*", boundaries.alias("line_no", "text", "is_ended")
        )
        is_clean_eof = col("is_sound") & (col("stop") == col("size_bytes"))
        grouped_fragments = fragments.groupBy("source_file", "stretch", "line_no").agg(
            # Deduplicate fragments, since a run with no newline has an identical head and tail.
            sort_array(collect_set(struct("start", "text")))["text"].alias("texts"),
            bool_or("is_ended").alias("is_ended"),
            bool_or(col("is_ended") | is_clean_eof).alias("has_end"),
            bool_and("is_sound").alias("is_sound"),
        )
        line = aggregate("texts", lit(b""), lambda acc, fragment: concat(acc, fragment))
        is_complete = ((col("line_no") > 0) | (col("stretch") == 0)) & col("has_end")
        status = when(is_complete, _inner_verification_status()).otherwise("partial")
        return (
            grouped_fragments.withColumns({"line": line, "proof": status})
            .where(col("is_ended") | (length("line") > 0))
            .select("source_file", "line", "proof")
        )


def _inner_verification_status() -> Column:
    return when(col("is_sound"), "verified").otherwise("unverified").alias("proof")


def _drop_false_positive_members(runs: DataFrame) -> DataFrame:
    """Drop candidates that start inside another member, or are truncated but precede a valid one."""
    # A file has one run per byte range and per corrupt region, which bounds window sizes here.
    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    last_valid_start = F.max(when(col("is_sound"), col("start"))).over(
        Window.partitionBy("path")
    )
    return (
        runs.withColumn("last_sound", fill_null(last_valid_start, -1))
        .where(col("is_sound") | (col("start") > col("last_sound")))
        .withColumn("covered", fill_null(F.max("stop").over(preceding_window), 0))
        .where(col("start") >= col("covered"))
        .drop("last_sound", "covered")
    )


def _assign_contiguous_segments(runs: DataFrame) -> DataFrame:
    """Add each run's segment offset (``stretch``) and zero-based ``first_line`` in that segment."""
    file_window = Window.partitionBy("path").orderBy("start")
    is_segment_start = ~col("start").eqNullSafe(lag("stop").over(file_window))
    cumulative_newlines = F.sum("line_ends").over(
        Window.partitionBy("path", "stretch").orderBy("start")
    )
    return (
        runs.withColumn("stretch", when(is_segment_start, col("start")))
        .withColumn("stretch", F.max("stretch").over(file_window))
        .withColumn("first_line", cumulative_newlines - col("line_ends"))
    )
