"""Audit a log inbox, reporting for each file what would be loaded or why it cannot be."""

import logging
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lit, when

from opslens.functions.basics import once
from opslens.operators.cdn_parsing import cdn_parse, cdn_screen
from opslens.operators.lb_parsing import lb_parse, lb_screen
from opslens.operators.ordering import top_per_group
from opslens.sources.filesystem import is_directory, qualify_path
from opslens.sources.lines import (
    LineReader,
    list_log_files,
    read_gzip_files,
    read_text_files,
)
from opslens.workspace import ScratchSpace, materialize_measuring

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """The reader, line validator and parser used to load one type of log."""

    read: LineReader
    screen: Callable[[DataFrame], DataFrame]
    parse: Callable[[DataFrame], DataFrame]

    def rows(
        self, spark: SparkSession, sources: Sequence[str], scratch: ScratchSpace
    ) -> DataFrame:
        """Return the rows that loading these sources would append to the table."""
        return self.parse(
            self.read(list_log_files(spark, sources, scratch=scratch), False)
        )


FEEDS = {
    "lb": Feed(read_text_files, lb_screen, lb_parse),
    "cdn": Feed(read_gzip_files, cdn_screen, cdn_parse),
}


@dataclass(frozen=True)
class InboxAudit:
    """Audit results: one row per log file, and the number of unreadable files."""

    files: DataFrame
    unreadable: int


def audit_inbox(spark: SparkSession, sources: Mapping[str, str]) -> InboxAudit:
    """Audit each feed's source in a single pass, using its loader's listing, reader and parser.

    A source is a directory tree or a single file with any name. Output columns are ``feed,
    rel_path, line_count, loadable, first_time, last_time, size_bytes, outcome, fault``. The time
    range covers the valid timestamps of loadable lines. ``outcome`` is one of:

    - ``loadable``: at least one line would load;
    - ``rejected``: the file has lines but none would load, e.g. it belongs to another feed;
    - ``empty``: the file has no lines;
    - ``unreadable``: reading failed with the error in ``fault``; counts and timestamps are null.
    """
    if not sources or not sources.keys() <= FEEDS.keys():
        raise ValueError(
            f"name the source of one or more of the feeds {', '.join(FEEDS)}"
        )
    with ScratchSpace() as scratch:
        feed_audits = (
            _audit_feed(spark, FEEDS[name], source, scratch).select(
                lit(name).alias("feed"), "*"
            )
            for name, source in sources.items()
        )
        files, (unreadable,) = materialize_measuring(
            reduce(DataFrame.unionByName, feed_audits), count("fault")
        )
    if unreadable:
        logger.warning(
            "%d files in %s cannot be read", unreadable, ", ".join(sources.values())
        )
    return InboxAudit(files, unreadable)


def _audit_feed(
    spark: SparkSession, feed: Feed, source: str, scratch: ScratchSpace
) -> DataFrame:
    root = (
        source
        if is_directory(spark, source)
        else posixpath.dirname(qualify_path(spark, source))
    )
    files = list_log_files(spark, [source], root=root, scratch=scratch)
    is_loadable = col("reason").isNull()
    line_stats = (
        feed.screen(feed.read(files, True))
        .withColumn("loaded_time", once(when(is_loadable, col("requested_at"))))
        .groupBy("source_file", "fault")
        .agg(
            count("line").alias("line_count"),
            count_if(is_loadable).alias("loadable"),
            F.min("loaded_time").alias("first_time"),
            F.max("loaded_time").alias("last_time"),
        )
    )
    file_stats = top_per_group(
        line_stats, ["source_file"], [asc_nulls_last("fault")], 1
    )
    is_readable = col("fault").isNull()
    outcome = (
        when(~is_readable, "unreadable")
        .when(col("loadable") > 0, "loadable")
        .when(col("line_count") > 0, "rejected")
        .otherwise("empty")
    )
    measures = "line_count", "loadable", "first_time", "last_time"
    return (
        files.join(file_stats, "source_file", "left")
        .fillna({"line_count": 0, "loadable": 0})
        .select(
            col("source_file").alias("rel_path"),
            *(when(is_readable, col(name)).alias(name) for name in measures),
            "size_bytes",
            outcome.alias("outcome"),
            "fault",
        )
    )
