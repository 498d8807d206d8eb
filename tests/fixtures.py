"""Shared fixtures for the Spark session and test data directories."""

import logging
import os

import pytest
from pyspark.sql import SparkSession

from acrewise.operators import lookup
from tests.awkward_tables import write_tables

_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    """Create a session with task retries and a non-UTC time zone to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="acrewise")
    return caplog


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Simulate large inputs by disabling lookup broadcasts and AQE partition coalescing."""
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
