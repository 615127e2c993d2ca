"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from gaugeline import settings
from gaugeline.plans.sql import build_statement
from gaugeline.session import build_session, session_settings
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    NO_COALESCE_CONF,
    NON_DEFAULT_SESSION_CONF,
    query_duckdb,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        settings.STATE_PARTITIONS: "3",
    }
    session = build_session("gaugeline-tests", "local[*]", options=options)
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def plant_dir() -> str:
    """Return the sample data directory for scale factor 0.01."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the sample data directory for scale factor 0.001."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of multi-file tables with nulls, ties, duplicates, hot keys and malformed text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), [])
    )


@pytest.fixture
def expected(awkward_dir):
    """Return a function that runs a named query's reference SQL on the edge-case tables in DuckDB."""
    return lambda query_name: query_duckdb(awkward_dir, build_statement(query_name))


@pytest.fixture(params=["plant_dir", "tiny_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over all test data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def uncoalesced(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture
def large_scale_paths(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def unusual_session(spark):
    with session_settings(spark, NON_DEFAULT_SESSION_CONF):
        yield
