"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tabwright.session import build_session
from tests.brute_force import LabelledDataset
from tests.made_up import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Use a time zone far from UTC to expose unintended date shifts.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of tables in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables."""
    tables = {
        name: table.slice(0, 0) for name, table in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Data directory, parametrized over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def labelled(data_dir) -> LabelledDataset:
    return LabelledDataset.of(data_dir)


@pytest.fixture(scope="session")
def awkward_rows(awkward_dir) -> LabelledDataset:
    return LabelledDataset.of(awkward_dir)
