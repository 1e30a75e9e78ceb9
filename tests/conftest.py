"""Shared Spark session and data store fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fundtally.sources.scratch import SHARED_FOLDER_SETTING
from tests.awkward import generate_edge_case_tables
from tests.builders import write_store


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fundtally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Honolulu")
        .config("spark.driver.memory", "4g")
        # The suite runs many short queries, so the JVM's optimising JIT compiler is not worth its overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_store() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_store() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_store(tmp_path_factory) -> str:
    return write_store(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("empty"))
