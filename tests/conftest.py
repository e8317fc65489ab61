"""Shared fixtures for the Spark session and input tables."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_edge_case_tables

# The tests run many short jobs, so startup time matters more than peak throughput.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseSerialGC",
    "-XX:MetaspaceSize=512m",
)
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone far from UTC to expose accidental dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config(map=_FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty-tables"))
