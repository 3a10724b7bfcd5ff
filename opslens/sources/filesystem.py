"""Metadata operations on individual paths, using the session's Hadoop file systems.

This module only deletes paths created by the current process.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

_own_paths: set[str] = set()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports it in listings."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted child names of a small metadata directory, or ``[]`` if it is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, glob: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    filesystem, pattern = _resolve_hadoop_path(spark, glob)
    return [
        status.getPath().toString() for status in filesystem.globStatus(pattern) or ()
    ]


def without_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return GLOB_CHARACTER.sub(r"\\\g<0>", path)


def input_file_path() -> Column:
    """Return a column with the fully qualified path of each row's source file."""
    # Spark reports a URI. Escape literal plus signs so they are not decoded as spaces.
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def require_disjoint_paths(spark: SparkSession, tree: str, other: str) -> None:
    """Raise ``ValueError`` if the paths are equal or one contains the other."""
    outer, inner = sorted(
        qualify_path(spark, path).rstrip("/") + "/" for path in (tree, other)
    )
    if inner.startswith(outer):
        raise ValueError(f"the trees {tree} and {other} overlap")


def reads_from(df: DataFrame, folder: str) -> bool:
    """Return whether any of the DataFrame's input files are under ``folder``."""
    spark = df.sparkSession
    _, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, folder))
    prefix = f"{hadoop_path.toUri().getPath()}/"
    return any(
        unquote(urlsplit(uri).path).startswith(prefix) for uri in df.inputFiles()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not filesystem.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def allocate_unique_path(prefix: str, children: Iterable[str] = ()) -> str:
    """Return a ``<prefix>.<uuid>`` path, marking it and ``children`` as owned by this process."""
    path = f"{prefix}.{uuid.uuid4().hex}"
    _own_paths.update([path, *(f"{path}/{name}" for name in children)])
    return path


def claim_path_if_absent(spark: SparkSession, path: str) -> None:
    """Mark a path as owned by this process before creating it, unless it already exists."""
    if not exists(spark, path):
        _own_paths.add(path)


def remove_own(spark: SparkSession, *paths: str) -> None:
    """Recursively delete the given paths that this process owns, ignoring the rest."""
    for path in _own_paths.intersection(paths):
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        filesystem.delete(hadoop_path, True)
        _own_paths.discard(path)


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary directory path ``<prefix>.<uuid>`` and delete it on success.

    The directory is kept on failure because it may be needed for recovery.
    """
    path = allocate_unique_path(prefix)
    yield path
    remove_own(spark, path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
