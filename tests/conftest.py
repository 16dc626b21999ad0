"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from kerbflow.session import build_session
from tests import odd_city


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Force sorts to spill early, as they would on large data.
            "spark.shuffle.spill.numElementsForceSpillThreshold": "5000",
            # This zone has a DST transition within the data, to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-city")
    odd_city.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def city_dir(data_root) -> str:
    return str(data_root / "sf0.01")
