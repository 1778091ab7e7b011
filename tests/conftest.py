"""Shared fixtures for the Spark session and sample data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from loanlens.session import configured, get_spark_session
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": tmp_path_factory.mktemp("scratch").as_uri(),
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("catalog").as_uri(),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_spark_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    return write_tables(data_dir, raw_borrowers=[], raw_accounts=[], risk_bands=[])


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a Spark config value for the rest of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(configured(spark, {key: value}))
