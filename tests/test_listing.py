"""Tests for paginated listing of flat directories and buckets, and for inventory refresh."""

import hashlib
import os
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from opslens.plans.inventory_refresh import StoredInventory
from opslens.sources import walks
from opslens.sources.listing import list_files, list_objects, list_prefixes
from opslens.sources.object_stores import S3Store
from opslens.sources.walks import Paging
from tests.fake_store import LAST_MODIFIED, FakeS3Client
from tests.support import rows, utc, write_log

FLAT_KEYS = {
    "numbers": [f"{number}.txt" for number in range(30_000)],
    "digests": [
        f"log-2024-{hashlib.md5(b'%d' % number).hexdigest()}"
        for number in range(30_000)
    ],
}


def bucket(tmp_path, keys, page_size=100, pages_per_walk=10, broken_key=None):
    store = S3Store(
        partial(FakeS3Client, sorted(keys), f"{tmp_path}/calls", broken_key)
    )
    return Paging(page_size, pages_per_walk, {"s3": store})


@pytest.mark.parametrize("keys", FLAT_KEYS.values(), ids=FLAT_KEYS)
def test_flat_prefix_is_listed_in_parallel_with_bounded_pages(spark, tmp_path, keys):
    listing_df = list_objects(spark, ["s3://flat/"], bucket(tmp_path, keys))
    assert rows(listing_df) == [
        ("flat", key, len(key), "GLACIER", LAST_MODIFIED) for key in sorted(keys)
    ]
    calls = (tmp_path / "calls").read_text().splitlines()
    keys_per_task = Counter()
    for task, size in map(str.split, calls):
        assert int(size) <= 100
        keys_per_task[task] += int(size)
    assert len(calls) < 3 * len(keys) / 100
    if spark.sparkContext.defaultParallelism > 3:
        assert max(keys_per_task.values()) < keys_per_task.total() / 3


def test_special_character_keys_at_range_boundaries_are_listed_once(spark, tmp_path):
    chars = ["", "a", "b", "/", "é", "\uffff", "😀"]
    names = {x + y + z for x in chars for y in chars for z in chars}
    paging = bucket(tmp_path, ["in-other", *(f"in/{name}" for name in names)], 9, 1)
    listing_rows = rows(list_files(spark, ["s3://b/in"], paging), "rel_path")
    assert listing_rows == sorted(
        (name,) for name in names if name and not name.endswith("/")
    )


def test_listing_accepts_object_or_prefix_as_root(spark, tmp_path):
    paging = bucket(tmp_path, ["a", "ab/c", "ab/d/e", "b"])
    assert rows(list_files(spark, ["s3://b/a"], paging), "rel_path") == [("",)]
    non_recursive_df = list_prefixes(spark, [("s3://b/", "a")], paging, recursive=False)
    assert rows(non_recursive_df, "rel_path") == [("a",), ("ab/c",)]


def test_flat_directory_is_paginated_and_remaining_entries_are_deferred(
    spark, tmp_path
):
    for number in range(10):
        write_log(tmp_path / str(number), "x" * number)
    paging = Paging(4, 1)
    root_entry = {"root": str(tmp_path), "rel_path": "", "pending": walks.PREFIX}
    pages = list(
        walks.walk(
            [pa.RecordBatch.from_pylist([root_entry], walks.LISTING_ENTRY_SCHEMA)],
            paging,
        )
    )
    assert [(len(page), page["pending"].null_count) for page in pages] == [
        (4, 4),
        (4, 0),
        (2, 0),
    ]
    listing_rows = rows(
        list_files(spark, [str(tmp_path)], paging), "rel_path", "size_bytes"
    )
    assert listing_rows == [(str(number), number + 1) for number in range(10)]


def test_refresh_classifies_changes_and_preserves_other_buckets(spark, tmp_path):
    def create_files(root, files):
        for name, (size, mtime) in files.items():
            write_log(root / name, *[""] * size)
            os.utime(root / name, (0, mtime.timestamp()))
        return str(root)

    old, new = utc("2024-03-01"), utc("2024-03-31")
    before = dict.fromkeys(["gone", "longer", "same", "touched"], (0, old))
    after = {
        "_added": (0, new),
        "longer": (1, old),
        "same": (0, old),
        "touched": (0, new),
    }
    inventory = StoredInventory(spark, f"{tmp_path}/inventory")
    inventory.refresh(
        [
            create_files(tmp_path / "1/b", before),
            create_files(tmp_path / "other", before),
        ]
    )
    diff_rows = rows(inventory.refresh([create_files(tmp_path / "2/b", after)]))
    assert diff_rows == [
        ("b", "_added", None, None, 0, new, "added"),
        ("b", "gone", 0, old, None, None, "removed"),
        ("b", "longer", 0, old, 1, old, "changed"),
        ("b", "same", 0, old, 0, old, "none"),
        ("b", "touched", 0, old, 0, new, "changed"),
    ]
    reopened = StoredInventory(spark, inventory.folder)
    assert rows(reopened.changes()) == [row for row in diff_rows if row[-1] != "none"]
    assert rows(reopened.objects()) == rows(
        list_objects(spark, [f"{tmp_path}/2/b", f"{tmp_path}/other"])
    )
    with pytest.raises(ValueError, match="one name"):
        inventory.refresh([f"{tmp_path}/1/b", f"{tmp_path}/2/b"])


def test_failed_listing_does_not_remove_inventory_objects(spark, tmp_path):
    inventory = StoredInventory(spark, f"{tmp_path}/inventory")
    keys = FLAT_KEYS["numbers"][:1_500]
    inventory.refresh(["s3://b"], bucket(tmp_path, keys))
    with pytest.raises(PythonException, match="does not answer"):
        inventory.refresh(["s3://b"], bucket(tmp_path, keys[1:], broken_key="999.txt"))
    assert inventory.objects().count() == len(keys)
    inventory.refresh(["s3://b"], bucket(tmp_path, keys[1:], page_size=2_000))
    assert rows(inventory.changes(), "object_key", "change_kind") == [
        ("0.txt", "removed")
    ]
