"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from snapledger.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        8, {"spark.sql.shuffle.partitions": "3", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        made_up.generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables({}, tmp_path_factory.mktemp("empty"))
