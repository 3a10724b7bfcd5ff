"""Shared utilities for streaming jobs.

Each job owns a directory on shared storage, with its progress in ``checkpoint`` and its output in
``table``. A job restarted on the same directory resumes from its checkpoint. Spark may then replay
the last batch, so all batch writes are idempotent.

``every`` is the trigger interval, such as ``"1 minute"``. Without it, a job processes all available
data and then stops. ``state_partitions`` is the number of state store partitions. It is fixed on
the first run and defaults to ``spark.sql.shuffle.partitions``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opslens.sinks.partitions import MergeFunction, merge_partitions
from opslens.sinks.tables import write_screened
from opslens.sources.filesystem import make_folder
from opslens.sources.tables import read_table
from opslens.workspace import session_settings

BatchWriter = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State can outgrow executor memory, so keep it on disk in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_job(
    stream_df: DataFrame,
    folder: str,
    output_mode: str,
    write_batch: BatchWriter,
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch to ``write_batch`` and checkpoints under ``folder``."""
    spark = stream_df.sparkSession
    make_folder(spark, f"{folder}/table")
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(write_batch)
    )
    defaults = dict(_STATE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Local mode cannot scale out, so use one partition per core instead of Spark's default 200.
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(sc.defaultParallelism)
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    if state_partitions:
        settings[_SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
    with session_settings(spark, settings):
        return writer.start()


def read_result(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the output table of the job in ``folder``, as of its last completed batch."""
    return read_table(spark, f"{folder}/table", schema)


def make_append_writer(folder: str, columns: Sequence[str]) -> BatchWriter:
    """Return a writer that routes lines to ``table`` or ``rejected``, partitioned by batch ID."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table_path, rejected_path = (
            f"{folder}/{name}/batch={batch_id}" for name in ("table", "rejected")
        )
        write_screened(batch_df, table_path, columns, rejected_path, mode="overwrite")

    return write_batch


def make_merge_writer(
    folder: str, partition_col: str, merge_fn: MergeFunction
) -> BatchWriter:
    """Return a writer that idempotently merges each batch into the affected ``table`` partitions."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_partitions(batch_df, f"{folder}/table", partition_col, batch_id, merge_fn)

    return write_batch


def apply_watermark(
    stream_df: DataFrame, time_col: str, late_limit: str | None
) -> DataFrame:
    """Bound the state with a watermark delay of ``late_limit``. If unset, keep all late rows."""
    return stream_df.withWatermark(time_col, late_limit) if late_limit else stream_df
