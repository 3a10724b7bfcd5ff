"""Maintenance of a date-partitioned log table: archiving, restoring and small-file compaction.

Work is planned from a file listing alone, so partitions that need no changes are never read. New
files are staged and fully validated. A journal then publishes them, and only afterwards removes the
replaced files from the table. Replaced files are not deleted but moved to ``_upkeep/replaced``,
which readers ignore. Changes are made per file, so loads can keep appending concurrently.
"""

import logging
import math
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    floor,
    format_string,
    greatest,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    row_number,
    when,
)

from opslens.functions.times import has_valid_log_time, log_date
from opslens.operators.file_copy import copy_files
from opslens.operators.joins import lookup_join
from opslens.operators.ordering import iter_batches
from opslens.plans.log_holds import RetentionHold, RetentionHoldStore, in_date_range
from opslens.schemas import LOG_DATE_COLUMNS
from opslens.sinks.journal import MoveJournal
from opslens.sources import filesystem
from opslens.sources.listing import list_files, list_prefixes, listed_path
from opslens.sources.tables import read_table
from opslens.workspace import ScratchSpace

logger = logging.getLogger(__name__)

SMALL_FILE_BYTES = 16 * 2**20

# Minimum input per compacted file, as a multiple of the small-file threshold, provided the
# partition has that much data.
MERGED_SIZE = 8

# Date partitions per commit, which bounds the work lost to an interruption.
DAYS_PER_CHANGE = 64

# Maximum number of small-file paths passed to a single Spark read.
FILES_PER_READ = 10_000

_YEAR_PREFIX = f"{LOG_DATE_COLUMNS[0]}="
_DAY_FOLDER = "/".join(rf"{name}=(\d+)" for name in LOG_DATE_COLUMNS)

# Paths that Spark's reader ignores in a table directory.
_NO_DATA = r"(^|/)[._]|\._COPYING_\z"


@dataclass(frozen=True)
class MaintenancePolicy:
    """Retention and compaction settings.

    Partitions more than ``retention_days`` before ``today`` are archived; undated rows never are.
    """

    today: date
    retention_days: int
    small_file_bytes: int = SMALL_FILE_BYTES

    def __post_init__(self) -> None:
        if self.retention_days < 0 or self.small_file_bytes < 1:
            raise ValueError(
                "the retention must be 0 or more, and the small size 1 or more"
            )

    def has_expired(self) -> Column:
        """Return a predicate matching partitions older than the retention period."""
        return has_valid_log_time() & (
            log_date() < self.today - timedelta(self.retention_days)
        )


@dataclass(frozen=True)
class TieredLog:
    """A Parquet table partitioned by year, month and day, and its archive in the same layout."""

    spark: SparkSession
    live: str
    archive: str

    def __post_init__(self) -> None:
        filesystem.require_disjoint_paths(self.spark, self.live, self.archive)

    def read(self, schema: str) -> DataFrame:
        """Read all rows with a leading ``tier`` column. Raises if a commit is incomplete."""
        self._require_settled()
        return self._rows(schema)

    def read_days(self, schema: str, start: date, end: date) -> DataFrame:
        """Like :meth:`read`, for a date range. Incomplete commits outside the range are ignored."""
        rel_path = regexp_extract("source", rf"{_DAY_FOLDER}/[^/]+\z", 0).alias(
            "rel_path"
        )
        pending_df = (
            self._journal.unfinished_moves()
            .select(rel_path)
            .withColumns(parse_date_partitions())
        )
        if not pending_df.where(in_date_range(start, end)).isEmpty():
            self._require_settled()
        return self._rows(schema).where(in_date_range(start, end))

    @property
    def holds(self) -> RetentionHoldStore:
        """The holds that keep partitions live past retention. Every maintenance run honors them."""
        return RetentionHoldStore(self.spark, f"{self.live}/_holds")

    def data_files(self, scratch: ScratchSpace | None = None) -> DataFrame:
        """List the data files with their ``tier`` and date partition columns."""
        roots = self._roots()
        self._require_by_day(roots)
        prefixes = [(root, _YEAR_PREFIX) for root in roots.values()]
        return (
            list_prefixes(self.spark, prefixes, scratch=scratch)
            .where(col("rel_path").rlike(rf"^{_DAY_FOLDER}/[^/]+\z") & _is_data_file())
            .withColumns(parse_date_partitions())
            .withColumn(
                "tier", when(col("root") == roots["live"], "live").otherwise("archive")
            )
        )

    def plan(
        self, policy: MaintenancePolicy, scratch: ScratchSpace | None = None
    ) -> DataFrame:
        """Return every data file with its ``day``, current ``tier`` and target tier (``home``).

        The ``action`` is ``merge`` for small files in a partition that has several, ``copy`` for
        any other file outside its target tier, and ``keep`` otherwise. An archived partition stays
        archived, and its late-arriving rows are archived too. Only a retention hold, which lasts
        until ``held_until``, moves it back to the live tier.
        """
        files_df = self.data_files(scratch)
        size = col("size_bytes")
        is_small = size < policy.small_file_bytes
        is_archived = col("tier") == "archive"
        is_old = bool_or(is_archived | policy.has_expired()).alias("is_old")
        target_tier = when(
            col("is_old") & col("held_until").isNull(), "archive"
        ).otherwise("live")
        partitions_df = (
            files_df.groupBy(*LOG_DATE_COLUMNS)
            .agg(is_old, count_if(is_small).alias("small"))
            .withColumn("held_until", self.holds.held_until(policy.today))
            .withColumn("home", target_tier)
        )
        action = (
            when(is_small & (col("small") > 1), "merge")
            .when(col("tier") != col("home"), "copy")
            .otherwise("keep")
        )
        return (
            lookup_join(files_df, partitions_df, LOG_DATE_COLUMNS)
            .withColumns(
                {
                    "day": format_string("%04d-%02d-%02d", *LOG_DATE_COLUMNS),
                    "action": action,
                }
            )
            .select(
                "day",
                "tier",
                "home",
                "action",
                "root",
                "rel_path",
                "size_bytes",
                "held_until",
            )
        )

    def maintain(self, policy: MaintenancePolicy) -> Counter[str]:
        """Execute the plan and return the number of files per action, excluding ``keep``.

        Afterwards no partition spans both tiers or has more than one small file. A compacted
        file's size is only known once written, so this replans until no work remains. Without
        concurrent loads, each plan is smaller than the previous one. The run ends after any plan
        that is not, so continuous ingestion cannot keep it going indefinitely. Concurrent
        maintenance runs on the same tables are not supported.
        """
        return self._settle(policy, lit(True))

    def restore(
        self, hold: RetentionHold, today: date, small_file_bytes: int = SMALL_FILE_BYTES
    ) -> Counter[str]:
        """Place a retention hold and move its archived partitions back to the live table.

        Other partitions are untouched. The hold is persisted first, so either this method or
        :meth:`maintain` can complete an interrupted restore. The first maintenance run after the
        hold expires or is released archives the partitions again.
        """
        if hold.until < today:
            raise ValueError(f"the hold {hold.name!r} has lapsed already")
        policy = MaintenancePolicy(today, 0, small_file_bytes)
        self._require_by_day(self._roots())
        self.holds.place(hold)
        return self._settle(policy, col("day").between(str(hold.start), str(hold.end)))

    def leftovers(self) -> list[str]:
        """List directories of replaced files and interrupted runs, which the owner may delete."""
        self._require_settled()
        folders = (f"{root}/_upkeep" for root in (self.live, self.archive))
        return [
            f"{f}/{name}"
            for f in folders
            for name in filesystem.list_child_names(self.spark, f)
        ]

    def recover(self) -> None:
        """Complete an interrupted commit. Must be called before planning a new one."""
        self._journal.recover()

    def replace(
        self,
        files_df: DataFrame,
        staging_dirs: Sequence[str],
        scratch: ScratchSpace,
        records: Mapping[str, str] | None = None,
    ) -> None:
        """Replace the given data files with the files in ``staging_dirs`` in a single commit.

        ``records`` maps additional staged tables to their target directories. They are published
        in the same commit.
        """
        moves = (
            [_plan_publish_moves(list_files(self.spark, staging_dirs, scratch=scratch))]
            if staging_dirs
            else []
        )
        for staging_dir, target_dir in (records or {}).items():
            target = listed_path(lit(filesystem.qualify_path(self.spark, target_dir)))
            staged_df = list_files(self.spark, [staging_dir], scratch=scratch).where(
                _is_data_file()
            )
            moves.append(
                staged_df.select(listed_path().alias("source"), target.alias("target"))
            )
        self._journal.carry_out(
            reduce(DataFrame.union, moves), _plan_retire_moves(files_df)
        )

    def _settle(
        self, policy: MaintenancePolicy, partition_filter: Column
    ) -> Counter[str]:
        """Plan and apply changes to matching partitions until the plan is empty or stops shrinking."""
        self.recover()
        action_counts = Counter()
        previous_count = math.inf
        while True:
            with ScratchSpace() as scratch:
                plan_df = self.plan(policy, scratch).where(
                    partition_filter & (col("action") != "keep")
                )
                pending_df, (days, count) = scratch.store_measuring(
                    plan_df, collect_set("day"), F.count("*")
                )
                for day_batch in batched(sorted(days), DAYS_PER_CHANGE):
                    action_counts += self._change(
                        pending_df.where(col("day").isin(*day_batch)), policy, scratch
                    )
            if not 0 < count < previous_count:
                logger.info(
                    "upkeep of %s handled these files: %s",
                    self.live,
                    dict(action_counts),
                )
                return action_counts
            previous_count = count

    def _rows(self, schema: str) -> DataFrame:
        live_df, archive_df = (
            read_table(self.spark, root, schema).select(lit(tier).alias("tier"), "*")
            for tier, root in self._roots().items()
        )
        return live_df.unionByName(archive_df)

    def _require_by_day(self, roots: dict[str, str]) -> None:
        for root in roots.values():
            names = filesystem.list_child_names(self.spark, root)
            if not all(name.startswith((_YEAR_PREFIX, "_", ".")) for name in names):
                raise ValueError(f"{root} is not a table that is kept by day")

    def _require_settled(self) -> None:
        if self._journal.unfinished():
            raise RuntimeError(
                f"an upkeep of {self.live} is unfinished; wait for it or rerun it"
            )

    def _change(
        self, files_df: DataFrame, policy: MaintenancePolicy, scratch: ScratchSpace
    ) -> Counter[str]:
        """Stage and commit the planned file replacements for a batch of whole partitions."""
        spark = self.spark
        roots = self._roots()
        action_counts = Counter()
        with ExitStack() as stack:
            staging_dirs = []
            for target_tier, action, count in (
                files_df.groupBy("home", "action").count().collect()
            ):
                prefix = f"{roots[target_tier]}/_upkeep/staged"
                staging_dirs.append(
                    stack.enter_context(filesystem.own_folder(spark, prefix))
                )
                group_df = files_df.where(
                    (col("home") == target_tier) & (col("action") == action)
                )
                if action == "copy":
                    copy_files(
                        group_df,
                        roots["archive" if target_tier == "live" else "live"],
                        staging_dirs[-1],
                    )
                else:
                    sort_columns = ["day", "rel_path"]
                    batches = iter_batches(
                        group_df, count, FILES_PER_READ, sort_columns, scratch
                    )
                    for batch_index, batch_df in enumerate(batches):
                        _merge(
                            batch_df,
                            f"{staging_dirs[-1]}/{batch_index}",
                            policy.small_file_bytes,
                        )
                action_counts[action] += count
            self.replace(files_df, staging_dirs, scratch)
        return action_counts

    def _roots(self) -> dict[str, str]:
        tiers = {"live": self.live, "archive": self.archive}
        if not filesystem.exists(self.spark, self.live):
            raise FileNotFoundError(f"there is no table at {self.live}")
        filesystem.make_folder(self.spark, self.archive)
        return {
            tier: filesystem.qualify_path(self.spark, path)
            for tier, path in tiers.items()
        }

    @property
    def _journal(self) -> MoveJournal:
        return MoveJournal(self.spark, f"{self.live}/_upkeep/journal")


def _is_data_file() -> Column:
    return ~col("rel_path").rlike(_NO_DATA)


def parse_date_partitions(path: str = "rel_path") -> dict[str, Column]:
    """Extract the year, month and day partition values from a data file's path."""
    return {
        name: regexp_extract(path, rf"{_DAY_FOLDER}/[^/]+\z", group).try_cast("int")
        for group, name in enumerate(LOG_DATE_COLUMNS, start=1)
    }


def _merge(files_df: DataFrame, staging_dir: str, small_file_bytes: int) -> None:
    """Assign each partition's files round-robin to similar-sized bins and write one file per bin."""
    spark = files_df.sparkSession
    day_window = Window.partitionBy("day")
    num_full_bins = floor(
        F.sum("size_bytes").over(day_window) / (MERGED_SIZE * small_file_bytes)
    )
    num_bins = greatest(num_full_bins, lit(1))
    size_rank = row_number().over(day_window.orderBy(desc("size_bytes"), "merged_path"))
    paths_df = files_df.withColumns(
        {"merged_path": listed_path()} | parse_date_partitions()
    )
    bins_df = paths_df.select(
        "merged_path", *LOG_DATE_COLUMNS, (size_rank % num_bins).alias("merged_bin")
    )

    paths = [
        filesystem.without_glob(path)
        for (path,) in paths_df.select("merged_path").collect()
    ]
    source_df = spark.read.option("mergeSchema", True).parquet(*paths)
    rows_df = source_df.withColumn("merged_path", filesystem.input_file_path())
    partition_columns = ["merged_bin", *LOG_DATE_COLUMNS]
    binned_df = (
        rows_df.join(broadcast(bins_df), "merged_path")
        .drop("merged_path")
        .repartition(*partition_columns)
    )
    binned_df.write.partitionBy(*partition_columns).option(
        "maxRecordsPerFile", 0
    ).parquet(staging_dir)
    if (
        spark.read.schema(source_df.schema).parquet(staging_dir).count()
        != source_df.count()
    ):
        raise OSError(
            f"the files in {staging_dir} do not hold the rows that were merged into them"
        )


def _plan_publish_moves(staged_df: DataFrame) -> DataFrame:
    """Plan the moves of staged files into their date partitions, using collision-free names."""
    root = regexp_replace("root", r"/_upkeep/[^/]+\z", "")
    partition_dir = regexp_extract("rel_path", _DAY_FOLDER, 0)
    target = format_string(
        "%s/%s/part-%s.parquet", root, partition_dir, md5(listed_path())
    )
    return staged_df.where(_is_data_file()).select(
        listed_path().alias("source"), target.alias("target")
    )


def _plan_retire_moves(files_df: DataFrame) -> DataFrame:
    replaced_dir = concat("root", lit(f"/_upkeep/replaced/{uuid.uuid4().hex}"))
    return files_df.select(
        listed_path().alias("source"), listed_path(replaced_dir).alias("target")
    )
