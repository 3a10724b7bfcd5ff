"""Object store clients for paginated listing in key order, starting after any key.

``pyarrow.fs`` cannot paginate a flat prefix, so listing tasks call these stores directly. The
module is pickled by value, like :mod:`opslens.sources.file_tasks`.
"""

import importlib
import importlib.util
import sys
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Any, Protocol

from pyspark import cloudpickle

# (key, size in bytes, last-modified time in microseconds, storage class)
StoredObject = tuple[str, int, int, str | None]


class ObjectStore(Protocol):
    """Interface for paginated listing. Implementations are pickled and sent to the executors."""

    def page(
        self, bucket: str, prefix: str, start_after: str, page_size: int
    ) -> tuple[Sequence[StoredObject], bool]:
        """Return up to ``page_size`` objects with the prefix after a key, and a has-more flag."""


class S3Store:
    """An S3-compatible object store. ``connect`` is a factory for a ``boto3``-style client."""

    def __init__(self, connect: Callable[[], Any]) -> None:
        self._connect = connect

    @cached_property
    def _client(self) -> Any:
        return self._connect()

    def page(
        self, bucket: str, prefix: str, start_after: str, page_size: int
    ) -> tuple[Sequence[StoredObject], bool]:
        """See :class:`ObjectStore`. Skips empty pages caused by deleted object versions."""
        request = {
            "Bucket": bucket,
            "Prefix": prefix,
            "StartAfter": start_after,
            "MaxKeys": page_size,
        }
        response = self._client.list_objects_v2(**request)
        while response["IsTruncated"] and not response.get("Contents"):
            token = response["NextContinuationToken"]
            response = self._client.list_objects_v2(**request, ContinuationToken=token)
        return (
            list(map(_to_stored_object, response.get("Contents", ()))),
            response["IsTruncated"],
        )


def installed_stores() -> dict[str, ObjectStore]:
    """Return the object stores whose client library is installed, keyed by URI scheme."""
    if importlib.util.find_spec("boto3") is None:
        return {}
    store = S3Store(lambda: importlib.import_module("boto3").client("s3"))
    return dict.fromkeys(("s3", "s3a", "s3n"), store)


def _to_stored_object(item: dict) -> StoredObject:
    modified_micros = round(item["LastModified"].timestamp() * 1_000_000)
    return item["Key"], item["Size"], modified_micros, item.get("StorageClass")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
