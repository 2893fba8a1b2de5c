"""Shared fixtures: a local SparkSession and the data directories under ``TEST_DATA_DIR``."""

import os

import pytest

from sideline.runtime import build_session, session_settings
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # A small page size and few retained executions let the suite run in the default heap.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "20",
            # Test jobs are tiny, so compiling generated code dominates their runtime.
            "spark.sql.codegen.cache.maxEntries": "1000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def nothing_left_behind(spark):
    """Assert that each test unpersists its cached data and restores the session config."""
    original_conf = spark.conf.getAll
    yield
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert spark.conf.getAll == original_conf


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), schema
    )


@pytest.fixture
def many_slices(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr("sideline.operators.joins.BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
