"""Shared fixtures: a local Spark session and the test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starsift.sources.lakehouse import MONTHLY_LAYOUT, Lakehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Reduce query planning and codegen overhead, which dominates the runtime of thousands of tiny jobs.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        # Use a zone far from UTC with daylight saving time so that jobs that depend on the session time zone fail.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse.under(spark, str(tmp_path / "lakehouse"), MONTHLY_LAYOUT)


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples):
    """Return the path to a realistic feed of 8,000 records."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(samples):
    """Return the path to a realistic feed of 80,000 records."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write a small snapshot with many nulls, ties, duplicates, boundary values and hot keys."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write a snapshot of empty tables."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))
