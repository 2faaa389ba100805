"""Shared fixtures: a local Spark session and the data directories for query tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    sc = session.sparkContext
    sc.setLogLevel("ERROR")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
