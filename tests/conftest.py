"""Shared pytest fixtures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.hostile_data import write_adversarial_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # An unusual UTC offset exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the path to realistic data, preferring the variant with extra nulls and duplicates."""
    dirty_data_dir = data_root / "odd"
    return str(dirty_data_dir if dirty_data_dir.exists() else data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("hostile")
    write_adversarial_datasets(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(hostile_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(hostile_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample", "hostile"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
