"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelflens import settings
from tests.awkward_store import generate_edge_case_tables
from tests.builders import write_store

SMALL_JOB_SPARK_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local Spark session that retries failed tasks once, to mimic a cluster."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .appName("shelflens-tests")
        .config(map=SMALL_JOB_SPARK_CONF)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    """Force large-data code paths: disable small-input shortcuts and broadcast joins, and lower the hot key threshold.

    Also use a session time zone with daylight saving time, since results must not depend on the time zone.
    """
    overrides = {
        settings.SMALL_INPUT_BYTES: "0",
        settings.HOT_KEY_ROWS: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with settings.overridden(spark, overrides):
        yield


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset with about ten thousand reviews."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a realistic dataset large enough to measure the accuracy of models and estimates."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_store(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["realistic", "awkward"])
def store_dir(request) -> str:
    """Run a test on the large realistic dataset, and again on the edge-case dataset using large-data code paths."""
    if request.param == "realistic":
        return request.getfixturevalue("large_sample_dir")
    request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("empty"))
