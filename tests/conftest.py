"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from callfirst.plans.skew import HOT_KEY_ROWS_SETTING
from tests.awkward_data import write_edge_case_tables, write_empty_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("callfirst-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # This time zone has a DST transition within the test dates, which must not affect any result.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_data_plans(spark):
    """Force large-table query plans by disabling broadcast joins and lowering the hot-key threshold."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS_SETTING: 10}
    ):
        yield


@pytest.fixture(params=["small_data_plans", "large_data_plans"])
def either_plan(request):
    """Run a test with both small-table and large-table query plans."""
    if request.param == "large_data_plans":
        request.getfixturevalue("large_data_plans")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the sample dataset, whose 2,000 training leads are enough to fit a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
