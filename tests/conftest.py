"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tablewright.session import build_session
from tablewright.sources.outputs import Outputs
from tablewright.workspace import create_constant_table
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*, 2]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "3g",
            # The optimizing JIT compiler and call-site capture are not worth their overhead on thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows may be scalars."""
    return lambda schema, *rows: create_constant_table(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that Spark plans joins as it would for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory):
    return awkward_tables.write_edge_case_tables(
        small_data, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory):
    return awkward_tables.write_empty_tables(
        small_data, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(params=["small_data", "awkward_data", "empty_data"])
def data_dir(request):
    """Parametrize a test over the small, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
