"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from pagewright.session import build_session
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the query tests on this folder of TEST_DATA_DIR, without adding awkward rows",
    )
    parser.addoption("--seed", type=int, default=1, help="draw other awkward rows")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to verify that results do not depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[4]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory) -> Tables:
    """Return the smallest dataset with edge-case rows added, or the one named by ``--tables``."""
    if dataset_name := request.config.getoption("--tables", default=None):
        return Tables(data_root / dataset_name)
    base_tables = Tables(data_root / "sf0.001")
    seed = request.config.getoption("--seed", default=1)
    return write_edge_case_tables(base_tables, tmp_path_factory.mktemp("tables"), seed)
