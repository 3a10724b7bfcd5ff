"""Readers for named datasets stored as ``<name>.parquet`` in a shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from opslens.schemas import DATASET_SCHEMAS


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from ``data_dir`` using its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_raw_text(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text dataset, repartitioning if needed to parallelize parsing."""
    return spread(read_dataset(spark, data_dir, name))


def stream_dataset(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Stream a dataset from the Parquet files that arrive in ``inbox``."""
    return create_file_stream_reader(spark).schema(DATASET_SCHEMAS[name]).parquet(inbox)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age.

    By default, Spark ignores files over a week older than the newest, so it can miss restored files.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan if it would leave most cores idle; otherwise return it unchanged.

    Text compresses so well that a single file split can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
