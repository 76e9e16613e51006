"""Shared pytest fixtures for Spark sessions and input data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakemart.operators.joins import BROADCAST_BYTES_SETTING
from lakemart.operators.skew import SKEW_THRESHOLD_SETTING
from lakemart.runtime import build_session
from tests.odd_catalog import generate_edge_case_catalog
from tests.support import INPUT_LAYOUTS, write_parquet

TEST_SETTINGS = {
    # Allow each task to fail once, as it would on executor loss.
    "spark.master": "local[*,2]",
    "spark.driver.memory": "6g",
    # The tests run thousands of tiny plans, all too short-lived to benefit from the JVM's optimizing compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}

STRESS_SETTINGS = {
    SKEW_THRESHOLD_SETTING: "3",
    BROADCAST_BYTES_SETTING: "500",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("lakemart-tests", TEST_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a stress-test session with low thresholds: four rows make a hot key and ten exceed the broadcast limit.

    The session uses a non-UTC time zone with a daylight saving transition within the feeds' date range.
    """
    session = spark.newSession()
    for key, value in STRESS_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a sample catalog of about 10,000 titles."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables' folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return the directory of a small edge-case catalog with many invalid records, ties and duplicates."""
    catalog_dir = tmp_path_factory.mktemp("odd")
    for layout, rows in generate_edge_case_catalog():
        write_parquet(catalog_dir / f"{layout.name}.parquet", layout, rows)
    return str(catalog_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return the directory of a catalog whose tables are all empty."""
    catalog_dir = tmp_path_factory.mktemp("empty")
    for layout in INPUT_LAYOUTS:
        write_parquet(catalog_dir / f"{layout.name}.parquet", layout, [])
    return str(catalog_dir)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty catalog directories."""
    return request.getfixturevalue(f"{request.param}_dir")
