"""Shared pytest fixtures for the Spark session and input directories."""

import os
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tallygrid.session import get_session
from tallygrid.sources.tables import TableFolder
from tests.awkward import copy_inputs, with_awkward_rows

pytest.register_assert_rewrite("tests.support")

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # On tiny inputs the optimising JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session("local[4]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory of all input tables with edge-case rows appended."""
    return copy_inputs(small_dir, tmp_path_factory.mktemp("awkward"), with_awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory of all input tables with their schemas but no rows."""
    return copy_inputs(
        small_dir, tmp_path_factory.mktemp("empty"), lambda _, table: table[:0]
    )


@pytest.fixture
def folder(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def spark_setting(spark, request) -> Callable[[str, str], None]:
    """Return a function that overrides a Spark config value for the duration of the test."""

    def set_conf(name: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, name, spark.conf.get(name)))
        spark.conf.set(name, value)

    return set_conf


@pytest.fixture
def no_broadcasts(spark_setting) -> None:
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcasts")
