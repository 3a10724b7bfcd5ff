"""Stream lines from log files as they arrive in a directory, regardless of file name.

Spark's file source lists a directory on one machine, tracks every file there, and skips hidden
files. Here the executors list the inbox and record newly discovered files in a small *arrivals*
table. Spark streams that table, and the tasks read the files it references.
"""

import math
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from opslens.sources.datasets import create_file_stream_reader
from opslens.sources.filesystem import make_folder, own_folder, rename
from opslens.sources.lines import (
    find_unreadable_files,
    list_log_files,
    read_gzip_files,
    read_text_files,
    filter_non_empty_files,
)
from opslens.workspace import ScratchSpace

_ARRIVAL_SCHEMA = "source_file string, path string, size_bytes bigint, fault string"


@dataclass
class Inbox:
    """Discovers log files under ``root`` and tracks them in an arrivals table in ``folder``.

    Files are identified by relative path and read once, so text files must be written atomically.
    Empty files are treated as not yet arrived. With ``gzip``, all files are treated as gzip and
    validated first. A truncated or corrupt file is recorded with its error and skipped without
    failing the job. It is revalidated whenever its size changes.
    """

    spark: SparkSession
    root: str
    folder: str
    files_per_batch: int | None = None
    gzip: bool = False
    _polling: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )
    _is_open: bool = field(default=True, init=False, repr=False)

    def arrivals(self) -> DataFrame:
        """Return ``source_file, path, size_bytes, fault`` for the files discovered so far."""
        make_folder(self.spark, self._arrivals)
        return self.spark.read.schema(_ARRIVAL_SCHEMA).parquet(
            self._arrivals, recursiveFileLookup=True
        )

    def poll(self) -> None:
        """List the inbox once and record new files. The rest of the listing is discarded."""
        with self._polling, ScratchSpace() as scratch:
            if self._is_open:
                files_df = list_log_files(
                    self.spark, [self.root], root=self.root, scratch=scratch
                )
                self._record(
                    self._tested(
                        self._unseen(filter_non_empty_files(files_df)), scratch
                    )
                )

    def close(self) -> None:
        """Wait for any in-flight poll, then disable polling so another job can take over."""
        with self._polling:
            self._is_open = False

    def lines(self) -> DataFrame:
        """Return a stream of ``source_file, line`` rows from the recorded files."""
        make_folder(self.spark, self._arrivals)
        reader = create_file_stream_reader(self.spark).schema(_ARRIVAL_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", 1)
        read_files = read_gzip_files if self.gzip else read_text_files
        return read_files(reader.parquet(self._arrivals).where(col("fault").isNull()))

    def feed(
        self, start_query: Callable[[DataFrame], StreamingQuery], every: str | None
    ) -> "StreamingQuery | WatchedJob":
        """Poll and start a query on the lines. With ``every``, keep polling at that interval."""
        self.poll()
        query = start_query(self.lines())
        if not every:
            return query
        # The rate source emits a batch on every trigger, even when no files have arrived.
        heartbeat_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        poll_writer = (
            heartbeat_df.writeStream.option(
                "checkpointLocation", f"{self.folder}/ticks"
            )
            .trigger(processingTime=every)
            .foreachBatch(lambda *_: self.poll())
        )
        return WatchedJob(self, query, poll_writer.start())

    def _unseen(self, files_df: DataFrame) -> DataFrame:
        arrivals_df = self.arrivals()
        is_valid_or_unchanged = arrivals_df["fault"].isNull() | (
            arrivals_df["size_bytes"] == files_df["size_bytes"]
        )
        is_same_file = arrivals_df["source_file"] == files_df["source_file"]
        return files_df.join(
            arrivals_df, is_same_file & is_valid_or_unchanged, "left_anti"
        )

    def _tested(self, files_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        if not self.gzip:
            return files_df
        files_df = scratch.store(files_df)
        return files_df.join(
            find_unreadable_files(files_df, read_gzip_files), "source_file", "left"
        )

    def _record(self, files_df: DataFrame) -> None:
        write_options = {"maxRecordsPerFile": self.files_per_batch or 0}
        with own_folder(self.spark, f"{self.folder}/new") as staging_path:
            files_df.hint("rebalance").write.options(**write_options).parquet(
                staging_path
            )
            if (
                not self.spark.read.schema(_ARRIVAL_SCHEMA)
                .parquet(staging_path)
                .isEmpty()
            ):
                rename(self.spark, staging_path, f"{self._arrivals}/{uuid.uuid4().hex}")

    @property
    def _arrivals(self) -> str:
        return f"{self.folder}/arrivals"


@dataclass(frozen=True)
class WatchedJob:
    """Wraps a running job and its inbox polling query as a single streaming query."""

    inbox: Inbox
    job: StreamingQuery
    watcher: StreamingQuery

    def __getattr__(self, name: str) -> object:
        return getattr(self.job, name)

    def processAllAvailable(self) -> None:
        """Block until every file currently in the inbox has been processed."""
        self.inbox.poll()
        self.job.processAllAvailable()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for either query to terminate, then stop the other and raise any query error."""
        deadline = time.monotonic() + (math.inf if timeout is None else timeout)
        while self.job.isActive and self.watcher.isActive:
            if time.monotonic() >= deadline:
                return False
            time.sleep(0.2)
        error = self.job.exception() or self.watcher.exception()
        self.stop()
        if error:
            raise error
        return True

    def stop(self) -> None:
        """Wait for any in-flight poll, then stop both queries."""
        self.inbox.close()
        self.watcher.stop()
        self.job.stop()
