import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deedmart.sources.warehouse import Warehouse
from tests.datasets import write_edge_case_dataset, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow two attempts per task so that tests can simulate task failures on a cluster.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a time zone with DST, since results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        # The tests run thousands of tiny tasks, so tune the JVM for low memory and fast startup.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Xmn192m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Return a dataset directory, parametrized over standard, edge-case and empty datasets."""
    if request.param == "awkward":
        return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))
    if request.param == "empty":
        return write_dataset(tmp_path_factory.mktemp("empty"))
    return str(data_root / request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse whose directory does not exist yet."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
