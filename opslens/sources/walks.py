"""Directory and object store traversal for distributed listing tasks.

A task lists a bounded number of pages per work item. It returns the remaining work as *pending*
rows for other tasks to process:

- subdirectories;
- remaining files in a mounted directory, which can only be scanned from the start, but where the
  ``stat`` calls are the main cost;
- key ranges in an object store, where listing can start at any key.

The module is pickled by value, like :mod:`opslens.sources.file_tasks`.
"""

import os
import sys
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from opslens.sources.file_tasks import (
    RecordBatches,
    rows_to_batches,
    resolve_uri,
    batches_to_rows,
)
from opslens.sources.object_stores import ObjectStore, installed_stores

# Pending work types: list everything with a path prefix, or stat a single file.
PREFIX, FILE = "prefix", "file"

# Maximum number of splits for an unfinished key range.
FAN_OUT = 32

LISTING_ENTRY_SCHEMA = pa.schema(
    {
        "root": pa.string(),
        "rel_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_micros": pa.int64(),
        "storage_class": pa.string(),
        "pending": pa.string(),
        "after": pa.string(),
        "until": pa.string(),
    }
)


class ListingEntry(NamedTuple):
    """A listed file or pending work item. Key ranges exclude ``after`` and include ``until``."""

    rel_path: str
    size_bytes: int | None = None
    modified_micros: int | None = None
    storage_class: str | None = None
    pending: str | None = None
    after: str | None = None
    until: str | None = None


@dataclass(frozen=True)
class Paging:
    """Pagination settings for a listing. ``stores`` maps URI schemes to object store clients."""

    page_size: int = 1_000
    pages_per_walk: int = 20
    stores: dict[str, ObjectStore] = field(default_factory=installed_stores)

    def __post_init__(self) -> None:
        if min(self.page_size, self.pages_per_walk) < 1:
            raise ValueError("a walk takes at least one page of at least one entry")

    def store_of(self, root: str) -> ObjectStore | None:
        """Return the object store registered for the root's URI scheme, if any."""
        scheme, separator, _ = root.partition("://")
        return self.stores.get(scheme) if separator else None


def walk(
    batches: RecordBatches, paging: Paging, recursive: bool = True
) -> RecordBatches:
    """Expand pending :data:`LISTING_ENTRY_SCHEMA` rows into pages of files and new pending rows.

    A root that is a file yields one row with an empty ``rel_path``. A page that cannot be listed
    fails the task.
    """

    def process_pending(root: str, work: ListingEntry) -> Iterator[ListingEntry]:
        if work.pending == FILE:
            return _stat_file(resolve_uri(root)[1], work.rel_path)
        walk_fn = _walk_keys if paging.store_of(root) else _walk_folders
        return walk_fn(root, work, paging, recursive)

    pending = (
        (root, ListingEntry(*fields)) for root, *fields in batches_to_rows(batches)
    )
    rows = (
        (root, *entry)
        for root, work in pending
        for entry in process_pending(root, work)
    )
    return rows_to_batches(rows, LISTING_ENTRY_SCHEMA, paging.page_size)


def estimate_split_keys(
    first_key: str, page_keys: list[str], until: str | None, prefix_len: int
) -> list[str]:
    """Estimate split points for the keys left after listing ``first_key`` through ``page_keys``.

    The remaining keys are unknown, so assume they branch on the same characters as the last page,
    at each position up to where the first and last listed keys differ. A bad estimate costs one
    request, and oversized ranges are split again. All keys share ``prefix_len`` leading characters.
    """
    last_key = page_keys[-1]
    branch_chars = {
        next_key[len(commonprefix([key, next_key]))]
        for key, next_key in pairwise(page_keys)
    }
    positions = range(prefix_len, len(commonprefix([first_key, last_key])) + 1)
    candidates = {last_key[:pos] + char for pos in positions for char in branch_chars}
    split_keys = sorted(
        key for key in candidates if key > last_key and (until is None or key < until)
    )
    return split_keys[:: len(split_keys) // FAN_OUT + 1]


def _walk_keys(
    root: str, work: ListingEntry, paging: Paging, recursive: bool
) -> Iterator[ListingEntry]:
    store = paging.store_of(root)
    prefix = work.rel_path
    until = work.until
    bucket, _, path = root.partition("://")[2].rstrip("/").partition("/")
    if path and not prefix and work.after is None:
        for key, *metadata in store.page(bucket, path, "", 1)[0]:
            if key == path:
                yield ListingEntry("", *metadata)
                return
    base = f"{path}/" if path else ""
    first_key = None
    after = work.after or ""
    for _ in range(paging.pages_per_walk):
        objects, has_more = store.page(bucket, base + prefix, after, paging.page_size)
        for key, *metadata in objects:
            if until is not None and key > until:
                return
            rel_path = key.removeprefix(base)
            if not key.endswith("/") and (
                recursive or rel_path.count("/") <= bool(prefix)
            ):
                yield ListingEntry(rel_path, *metadata)
        if not has_more:
            return
        first_key = first_key or objects[0][0]
        after = objects[-1][0]
    split_keys = estimate_split_keys(
        first_key, [key for key, *_ in objects], until, len(base + prefix)
    )
    for lower_bound, upper_bound in pairwise([after, *split_keys, until]):
        yield ListingEntry(prefix, pending=PREFIX, after=lower_bound, until=upper_bound)


def _walk_folders(
    root: str, work: ListingEntry, paging: Paging, recursive: bool
) -> Iterator[ListingEntry]:
    filesystem, base = resolve_uri(root)
    if not work.rel_path and (info := filesystem.get_file_info(base)).is_file:
        yield ListingEntry("", info.size, info.mtime_ns // 1000)
        return
    queue = deque([work])
    entry_budget = paging.page_size * paging.pages_per_walk
    while queue and entry_budget > 0:
        folder, separator, prefix = queue.popleft().rel_path.rpartition("/")
        for child in _children(filesystem, base, folder + separator, prefix):
            entry_budget -= 1
            if child.pending == PREFIX and not (recursive or prefix):
                continue
            if entry_budget < 0 or not child.pending:
                yield child
            elif child.pending == FILE:
                yield from _stat_file(base, child.rel_path)
            else:
                queue.append(child)
        # Opening a directory costs about as much as listing a tenth of a page.
        entry_budget -= paging.page_size // 10
    yield from queue


def _children(
    filesystem: fs.FileSystem, base: str, folder: str, prefix: str
) -> Iterator[ListingEntry]:
    path = f"{base.rstrip('/')}/{folder}"
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            for entry in (entry for entry in entries if entry.name.startswith(prefix)):
                if entry.is_file():
                    yield ListingEntry(folder + entry.name, pending=FILE)
                elif entry.is_dir():
                    yield ListingEntry(f"{folder}{entry.name}/", pending=PREFIX)
        return
    for info in filesystem.get_file_info(fs.FileSelector(path)):
        if info.base_name.startswith(prefix) and info.is_file:
            yield ListingEntry(
                folder + info.base_name, info.size, info.mtime_ns // 1000
            )
        elif info.base_name.startswith(prefix) and info.type == fs.FileType.Directory:
            yield ListingEntry(f"{folder}{info.base_name}/", pending=PREFIX)


def _stat_file(base: str, rel_path: str) -> Iterator[ListingEntry]:
    """Yield an entry with a mounted file's size and mtime, or nothing if it no longer exists."""
    with suppress(FileNotFoundError):
        file_stat = os.stat(f"{base}/{rel_path}")
        yield ListingEntry(rel_path, file_stat.st_size, file_stat.st_mtime_ns // 1000)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
