"""Read log files into ``source_file, line`` rows.

A *source* is a file, a directory, a glob, or a path prefix such as ``logs/2024-03-2``.
``source_file`` is the file's full path, or its path relative to ``root`` if one is given.

Executors list each source once, and the listing is then distributed across the read tasks.
Spark's built-in reader is not used because it indexes every file on the driver, skips names that
start with ``_`` or ``.``, and fails on local file names containing a colon. This module reads files
with any name, except for the marker and temporary files left by Hadoop's writers.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    sequence,
    substr,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from opslens.sources import file_tasks
from opslens.sources.filesystem import GLOB_CHARACTER, exists, glob_paths, qualify_path
from opslens.sources.listing import FileWork, list_prefixes, listed_path
from opslens.workspace import ScratchSpace

logger = logging.getLogger(__name__)

# Logs compress about 10:1, so this much gzip data is comparable to a regular file split.
GZIP_BYTES_PER_TASK = 16 * 2**20
TEXT_BYTES_PER_TASK = 128 * 2**20

# Takes a file listing and a tolerant flag, like read_text_files and read_gzip_files.
LineReader = Callable[[DataFrame, bool], DataFrame]

_MARKER = r"/(_SUCCESS\z|_temporary/|_spark_metadata/|\.[^/]*\.crc\z)|\._COPYING_\z"
_COMPRESSED = r"\.(gz|deflate|bz2|zst|lz4|snappy)\z"


def scan_log_lines(
    spark: SparkSession,
    *sources: str,
    recursive: bool = True,
    name_glob: str = "*",
    root: str | None = None,
) -> DataFrame:
    """Read lines from the text files in one or more sources, splitting large files across tasks."""
    files = list_log_files(
        spark, sources, recursive=recursive, name_glob=name_glob, root=root
    )
    return read_text_files(files)


def scan_gzip_lines(
    spark: SparkSession,
    source: str,
    *,
    recursive: bool = True,
    name_glob: str = "*",
    root: str | None = None,
) -> DataFrame:
    """Read lines from a source's gzip files, regardless of file extension."""
    files = list_log_files(
        spark, [source], recursive=recursive, name_glob=name_glob, root=root
    )
    return read_gzip_files(files)


def scan_lines_by_name(
    spark: SparkSession,
    root: str,
    *,
    glob: str | None = None,
    days: Iterable[date] | None = None,
    gzip: bool = False,
) -> DataFrame:
    """Read lines from files whose name matches ``glob`` or contains one of the dates in ``days``.

    The filter is applied to the listing, so other files are never opened.
    """
    scan = scan_gzip_lines if gzip else scan_log_lines
    return scan(spark, root, name_glob=build_name_glob(glob, days), root=root)


def union_log_sources(*sources: DataFrame) -> DataFrame:
    """Union log sources by column name without deduplicating."""
    return reduce(DataFrame.unionByName, sources)


def build_name_glob(glob: str | None = None, days: Iterable[date] | None = None) -> str:
    """Build a glob for names that match ``glob`` or contain any of ``days``, defaulting to ``*``."""
    if glob is None and days is None:
        return "*"
    patterns = [f"*{day.isoformat()}*" for day in days or ()] + ([glob] if glob else [])
    return "{" + ",".join(patterns) + "}"


def list_log_files(
    spark: SparkSession,
    sources: Sequence[str],
    *,
    recursive: bool = True,
    name_glob: str = "*",
    root: str | None = None,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """List the sources' log files, including empty ones, as ``path, source_file, size_bytes``."""
    root_prefixes = [
        pair for source in sources for pair in _resolve_source_prefixes(spark, source)
    ]
    listing = list_prefixes(spark, root_prefixes, None, scratch, recursive)
    path = listed_path()
    for directory, prefix in root_prefixes:
        matches_prefix = (col("root") == directory) & col("rel_path").startswith(prefix)
        if prefix and listing.where(matches_prefix).isEmpty():
            raise FileNotFoundError(f"no file starts with {directory}{prefix}")
    is_marker = concat(lit("/"), "rel_path").rlike(_MARKER)
    matches_glob = substring_index(path, "/", -1).rlike(_glob_to_regex(name_glob))
    return listing.where(matches_glob & ~is_marker).select(
        path.alias("path"),
        _relative_path(spark, path, root).alias("source_file"),
        "size_bytes",
    )


def filter_non_empty_files(files: DataFrame) -> DataFrame:
    """Filter out zero-byte files, which may not have been written to yet."""
    return files.where(col("size_bytes") > 0)


def read_text_files(files: DataFrame, tolerant: bool = False) -> DataFrame:
    """Read lines from the files in a batch or streaming listing.

    Files are split into byte ranges unless their extension suggests they are compressed. An
    unreadable file raises an error. If ``tolerant`` is set, it instead produces a row with a null
    ``line`` and the error message in an additional ``fault`` column.
    """
    split_bytes = TEXT_BYTES_PER_TASK
    num_tasks = _default_parallelism(files)
    if not files.isStreaming:
        workload = FileWork.of(files)
        split_bytes = min(split_bytes, workload.fair_share)
        num_tasks = max(workload.tasks(), workload.total_bytes // split_bytes)
    is_compressed = col("path").rlike(_COMPRESSED)
    size = col("size_bytes")
    offsets = sequence(
        lit(0), when(is_compressed, 0).otherwise(size - 1), lit(split_bytes)
    )
    splits = (
        filter_non_empty_files(files)
        .withColumns(
            {"codec": when(is_compressed, "detect"), "start": explode(offsets)}
        )
        .withColumn("stop", least(col("start") + split_bytes, size))
    )
    return _read_splits(splits.repartition(num_tasks), tolerant)


def read_gzip_files(files: DataFrame, tolerant: bool = False) -> DataFrame:
    """Read lines like :func:`read_text_files`, treating every file as gzip regardless of its name.

    Gzip is not splittable, so each file is decompressed by one task. Lines from files larger than
    one core's share of the input are then rebalanced, as parsing costs far more than decompression.
    """
    split_columns = {"codec": lit("gzip"), "start": lit(0), "stop": col("size_bytes")}
    splits = filter_non_empty_files(files).withColumns(split_columns)
    if files.isStreaming:
        return _read_splits(splits.repartition(_default_parallelism(files)), tolerant)

    def read_matching_files(condition: Column) -> DataFrame:
        return _read_splits(
            workload.deal(splits.where(condition), GZIP_BYTES_PER_TASK), tolerant
        )

    workload = FileWork.of(files)
    is_large = col("size_bytes") > workload.fair_share
    lines = read_matching_files(~is_large)
    if workload.largest_bytes > workload.fair_share:
        lines = lines.unionByName(read_matching_files(is_large).hint("rebalance"))
    return lines


def find_unreadable_files(files: DataFrame, reader: LineReader) -> DataFrame:
    """Return ``source_file, fault`` for each listed file that cannot be read in full."""
    errors = reader(files, True).where(col("fault").isNotNull())
    return errors.groupBy("source_file").agg(F.min("fault").alias("fault"))


def filter_readable_files(
    files: DataFrame, reader: LineReader, faults_path: str, scratch: ScratchSpace
) -> DataFrame:
    """Filter a listing to fully readable files, at the cost of an extra read pass.

    Unreadable files are appended to ``faults_path`` as ``source_file, fault``. None of their lines
    are loaded, so they can be ingested in full once they are redelivered.
    """
    faults = scratch.store(find_unreadable_files(files, reader))
    faults.write.mode("append").parquet(faults_path)
    if count := faults.count():
        logger.warning(
            "%d files cannot be read and are left out; see %s", count, faults_path
        )
    return files.join(faults, "source_file", "left_anti")


def _default_parallelism(files: DataFrame) -> int:
    return files.sparkSession.sparkContext.defaultParallelism


def _read_splits(pieces: DataFrame, tolerant: bool) -> DataFrame:
    lines = pieces.select("path", "source_file", "codec", "start", "stop").mapInArrow(
        partial(file_tasks.read_lines, tolerant=tolerant),
        from_arrow_schema(file_tasks.LINES),
    )
    cleaned = lines.withColumn("line", clean_line(col("line").cast("string")))
    return cleaned if tolerant else cleaned.drop("fault")


def clean_line(raw: Column) -> Column:
    """Repair invalid UTF-8 and drop the carriage return of a CRLF ending."""
    line = make_valid_utf8(raw)
    return when(raw.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _relative_path(spark: SparkSession, path: Column, root: str | None) -> Column:
    if root is None:
        return path
    prefix = qualify_path(spark, root).rstrip("/") + "/"
    return when(path.startswith(prefix), substr(path, lit(len(prefix) + 1))).otherwise(
        path
    )


def _resolve_source_prefixes(spark: SparkSession, source: str) -> list[tuple[str, str]]:
    """Resolve a source to ``(root, name prefix)`` pairs."""
    if exists(spark, source):
        return [(qualify_path(spark, source), "")]
    directory, _, prefix = qualify_path(spark, source).rpartition("/")
    if GLOB_CHARACTER.search(source):
        if matches := glob_paths(spark, source):
            return [(path, "") for path in matches]
    elif exists(spark, f"{directory}/"):
        return [(f"{directory}/", prefix)]
    raise FileNotFoundError(f"no file or folder starts with or matches {source}")


def _glob_to_regex(glob: str) -> str:
    """Convert a Hadoop glob pattern to a regular expression."""
    pattern, depth = "", 0
    for token in re.findall(r"\\.|\[[^]]+\]|.", glob, re.DOTALL):
        replacements = {"*": ".*", "?": ".", "{": "(?:"} | (
            {",": "|", "}": ")"} if depth else {}
        )
        if token in replacements:
            pattern += replacements[token]
            depth += (token == "{") - (token == "}")
        else:
            pattern += (
                token.replace("[!", "[^") if len(token) > 2 else re.escape(token[-1])
            )
    return rf"(?s)\A{pattern}\z"
