"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from gridgauge.session import build_session
from gridgauge.sinks.workspace import cleaned_up
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=4,
        settings={
            "spark.driver.memory": "6g",
            # Tests are too short for the optimizing JIT compiler to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use an unusual time zone so that any dependence on the session time zone fails a test.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with cleaned_up(session):
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data sets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("awkward")
    write_tables(folder, generate_edge_case_tables(seed=1))
    return folder


@pytest.fixture
def data_dir(request, data_root, awkward_data) -> Path:
    """Return the directory of the parametrized dataset: `awkward` (edge cases) or a sample dataset."""
    return awkward_data if request.param == "awkward" else data_root / request.param
