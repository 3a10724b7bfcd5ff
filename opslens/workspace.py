"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession

from opslens.sources.filesystem import own_folder, write_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shipped_to: set[str] = set()
_ship_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder for as long as Python runs. A
    cluster without it is refused, because a folder on one machine is out of reach for the others.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="opslens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. It also provides accurate size
    statistics, which Spark needs to choose join strategies in iterative jobs.
    """
    return _store(frame, new_scratch_path(frame.sparkSession, "step"))


def materialize_measuring(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also compute aggregates over the materialized rows.

    ``observe`` would avoid this small job, but it hangs if a busy cluster drops its listener event.
    """
    materialized_df = materialize(frame)
    return materialized_df, materialized_df.agg(*aggregates).first()


class ScratchSpace:
    """Context manager that deletes intermediate results on exit, or earlier via :meth:`release`.

    DataFrames used after exit must not depend on them, unless they are retained with :meth:`keep`.
    """

    def __init__(self) -> None:
        self._steps: list[tuple[DataFrame, ExitStack]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*(materialized_df for materialized_df, _ in self._steps))

    def store(self, frame: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but scoped to this context."""
        spark = frame.sparkSession
        with ExitStack() as cleanup:
            path = cleanup.enter_context(
                own_folder(spark, f"{shared_folder(spark)}/scratch")
            )
            materialized_df = _store(frame, path)
            self._steps.append((materialized_df, cleanup.pop_all()))
        return materialized_df

    def store_measuring(
        self, frame: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, Row]:
        """Like :func:`materialize_measuring`, but scoped to this context."""
        materialized_df = self.store(frame)
        return materialized_df, materialized_df.agg(*aggregates).first()

    def keep(self, frame: DataFrame) -> DataFrame:
        """Exclude an intermediate result from cleanup so it outlives this context."""
        for materialized_df, cleanup in self._steps:
            if materialized_df is frame:
                cleanup.pop_all()
        return frame

    def release(self, *frames: DataFrame) -> None:
        """Delete the files of the given intermediate results. Untracked DataFrames are ignored."""
        for materialized_df, cleanup in self._steps:
            if any(materialized_df is frame for frame in frames):
                cleanup.close()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning and row order."""
    sc = frame.sparkSession.sparkContext
    checkpoint_dir = shared_folder(frame.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across several actions, and unpersist it on exit."""
    # Without this setting, AQE cannot coalesce small shuffle partitions in a cached plan.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(frame.sparkSession, coalesce_settings):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python tasks can import it without installing it."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def _store(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
