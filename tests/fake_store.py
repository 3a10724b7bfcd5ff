"""A fake in-memory object store that serves synthetic test objects within each task."""

import sys
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark import TaskContext, cloudpickle

LAST_MODIFIED = datetime(2024, 3, 1, 0, 0, 0, 123_000, tzinfo=UTC)


@dataclass(frozen=True)
class FakeS3Client:
    """Paginates sorted keys and logs each page's task attempt ID and size to the ``calls`` file."""

    keys: list[str]
    calls: str
    broken_key: str | None = None

    def list_objects_v2(self, **request) -> dict:
        prefix = request["Prefix"]
        start_after = request["StartAfter"]
        if start_after.endswith("7.txt") and "ContinuationToken" not in request:
            return {"IsTruncated": True, "NextContinuationToken": "after an empty page"}
        start = max(
            bisect_left(self.keys, prefix), bisect_right(self.keys, start_after)
        )
        stop = bisect_right(self.keys, prefix, key=lambda key: key[: len(prefix)])
        page = self.keys[start : min(stop, start + request["MaxKeys"])]
        if self.broken_key in page:
            raise ConnectionError("the store does not answer")
        with open(self.calls, "a") as call_log:
            call_log.write(f"{TaskContext.get().taskAttemptId()} {len(page)}\n")
        metadata = {"LastModified": LAST_MODIFIED, "StorageClass": "GLACIER"}
        contents = [{"Key": key, "Size": len(key), **metadata} for key in page]
        return {"Contents": contents, "IsTruncated": start + len(page) < stop}


cloudpickle.register_pickle_by_value(sys.modules[__name__])
