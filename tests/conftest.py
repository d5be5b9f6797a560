"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from dimhist.session import local_session
from dimhist.sources.catalog import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.support import HOT_GROUP_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "5000",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = local_session(8, "6g", overrides)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), seed=1, scale=0)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def hot_groups(spark):
    with settings(spark, HOT_GROUP_CONF):
        yield
