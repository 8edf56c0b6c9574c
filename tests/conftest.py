"""Shared fixtures for the Spark session, sample tables and per-test input tables."""

import os
from pathlib import Path

import pytest

from shelfline.session import build_session
from shelfline.sources.workspace import Workspace
from tests.support.ahead import LARGE_DATA_CONF
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import InputTables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--seed", default=1, type=int, help="the seed of the awkward tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # On small inputs, whole-stage codegen takes longer than the query. test_results.py enables it.
        "spark.sql.codegen.wholeStage": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone far from UTC, with DST, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("shelfline tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override the Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def sample(request):
    """Return the input tables of a typical crawl."""
    return InputTables(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample")
    )


@pytest.fixture(scope="session")
def awkward(request, tmp_path_factory):
    """Generate a small synthetic crawl with a high rate of edge cases."""
    rows = generate_edge_case_tables(request.config.getoption("--seed"))
    return write_tables(tmp_path_factory.mktemp("awkward"), **rows)


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """Parametrize over both crawls. The edge-case crawl also exercises the large-table code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_tables(tmp_path_factory):
    """Write the given rows, keyed by table name, to a new input directory. Other tables are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("input"), **rows)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def workspace(spark, out_dir):
    return Workspace(spark, out_dir)
