"""Distributed file listing that runs on executors and reads only metadata."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    from_json,
    lit,
    nullif,
    rtrim,
    timestamp_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from opslens.functions.basics import ColumnOrName
from opslens.functions.text import after_last
from opslens.sources.filesystem import qualify_path
from opslens.sources.walks import FILE, PREFIX, LISTING_ENTRY_SCHEMA, Paging, walk
from opslens.workspace import ScratchSpace, materialize_measuring

WALKS_PER_TASK = 16
MOST_TASKS_PER_CORE = 20
FILES_PER_TASK = 20_000
BYTES_PER_TASK = 256 * 2**20
SMALL_FILE_BYTES = 2**20

_WALKED = from_arrow_schema(LISTING_ENTRY_SCHEMA)


def list_files(
    spark: SparkSession,
    roots: Sequence[str],
    paging: Paging | None = None,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """List files under ``roots`` as ``root, rel_path, size_bytes, last_modified, storage_class``.

    Hidden and empty files are included. A root that is a file produces a single entry with an empty
    ``rel_path``. The listing is materialized, in ``scratch`` if given, so it either completes or
    raises an error, and repeated reads return the same result.
    """
    paging = paging or Paging()
    root_prefixes = [(root, "") for root in _distinct_roots(spark, roots, paging)]
    return list_prefixes(spark, root_prefixes, paging, scratch)


def list_prefixes(
    spark: SparkSession,
    starts: Sequence[tuple[str, str]],
    paging: Paging | None = None,
    scratch: ScratchSpace | None = None,
    recursive: bool = True,
) -> DataFrame:
    """List files like :func:`list_files`, starting from ``(qualified root, name prefix)`` pairs.

    Each pass redistributes the work left pending by the previous pass. A small directory tree takes
    one pass, while a large or flat one fans out across the cluster.
    """
    if not starts:
        raise ValueError("at least one root is required")
    paging = paging or Paging()
    cores = spark.sparkContext.defaultParallelism
    materialize_fn = scratch.store_measuring if scratch else materialize_measuring

    def get_task_count(num_walks: int) -> int:
        return min(
            num_walks, cores + num_walks // WALKS_PER_TASK, cores * MOST_TASKS_PER_CORE
        )

    work_items = _create_initial_work(spark, starts, get_task_count(len(starts)))
    results = []
    pending = col("pending")
    while True:
        entries = work_items.mapInArrow(
            partial(walk, paging=paging, recursive=recursive), _WALKED
        )
        materialized, (num_prefixes, num_files) = materialize_fn(
            entries, count_if(pending == PREFIX), count_if(pending == FILE)
        )
        results.append(materialized.where(pending.isNull()))
        if not num_prefixes + num_files:
            break
        num_walks = num_prefixes + math.ceil(num_files / paging.page_size)
        work_items = materialized.where(pending.isNotNull()).repartition(
            get_task_count(num_walks)
        )
    last_modified = timestamp_micros("modified_micros").alias("last_modified")
    listing = reduce(DataFrame.unionByName, results)
    return listing.select(
        "root", "rel_path", "size_bytes", last_modified, "storage_class"
    )


def listed_path(root: ColumnOrName = "root") -> Column:
    """Build a file's full path from ``rel_path`` and ``root``, which defaults to its listed root."""
    return concat_ws("/", rtrim(root, lit("/")), nullif("rel_path", lit("")))


def list_objects(
    spark: SparkSession,
    roots: Sequence[str],
    paging: Paging | None = None,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Build an object inventory, using each root's last path component as the bucket name.

    ``storage_class`` is null for file systems, which do not report one.
    """
    return list_files(spark, roots, paging, scratch).select(
        after_last(rtrim("root", lit("/")), "/").alias("bucket_name"),
        col("rel_path").alias("object_key"),
        "size_bytes",
        "storage_class",
        "last_modified",
    )


def bucket_names(
    spark: SparkSession, roots: Sequence[str], paging: Paging
) -> list[str]:
    """Return the bucket name that :func:`list_objects` uses for each distinct root."""
    return [root.rpartition("/")[2] for root in _distinct_roots(spark, roots, paging)]


@dataclass(frozen=True)
class FileWork:
    """File statistics for sizing tasks, since a listing's own size does not reflect the workload."""

    count: int
    total_bytes: int
    largest_bytes: int
    cores: int

    @classmethod
    def of(cls, files: DataFrame) -> "FileWork":
        """Compute statistics for a listing with a ``size_bytes`` column."""
        stats = files.agg(
            F.count("*"), F.sum("size_bytes"), F.max("size_bytes")
        ).first()
        cores = files.sparkSession.sparkContext.defaultParallelism
        return cls(*(value or 0 for value in stats), cores)

    @property
    def fair_share(self) -> int:
        """Bytes per core, with a minimum of ``SMALL_FILE_BYTES``."""
        return max(self.total_bytes // self.cores + 1, SMALL_FILE_BYTES)

    def tasks(self, bytes_per_task: int = BYTES_PER_TASK) -> int:
        """Return the number of tasks to distribute the files across."""
        required_tasks = math.ceil(
            self.count / FILES_PER_TASK + self.total_bytes / bytes_per_task
        )
        return max(1, min(self.count, max(self.cores, required_tasks)))

    def deal(self, files: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> DataFrame:
        """Repartition files across tasks, adding one partition per large file to reduce skew."""
        num_tasks = self.tasks(bytes_per_task)
        size_threshold = max(self.total_bytes / num_tasks / 4, SMALL_FILE_BYTES)
        if self.largest_bytes <= size_threshold:
            return files.repartition(num_tasks)
        large_files = files.where(col("size_bytes") > size_threshold)
        small_files = files.where(col("size_bytes") <= size_threshold).repartition(
            num_tasks
        )
        return large_files.repartition(max(large_files.count(), 1)).unionByName(
            small_files
        )


def _distinct_roots(
    spark: SparkSession, roots: Sequence[str], paging: Paging
) -> list[str]:
    return sorted(
        {r.rstrip("/") if paging.store_of(r) else qualify_path(spark, r) for r in roots}
    )


def _create_initial_work(
    spark: SparkSession, starts: Sequence[tuple[str, str]], tasks: int
) -> DataFrame:
    rows = [
        {"root": root, "rel_path": prefix, "pending": PREFIX} for root, prefix in starts
    ]
    work_item = from_json(lit(json.dumps(rows)), ArrayType(_WALKED))[
        col("id").cast("int")
    ]
    return (
        spark.range(len(rows), numPartitions=tasks)
        .select(work_item.alias("work"))
        .select("work.*")
    )
