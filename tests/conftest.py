"""Shared fixtures: one local Spark application for all tests, and the test datasets."""

import os
from pathlib import Path

import pytest

from tests import tables
from tillcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_out(spark):
    """Return a session that mimics large-scale query plans by disabling partition coalescing and auto-broadcast joins.

    Its time zone skips midnight when daylight saving time starts, which must not affect wall-clock timestamps.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def predictable_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("predictable"), **tables.make_predictable_tables()
    )
