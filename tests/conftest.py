"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybook import Store
from tests import awkward
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_recording() -> str:
    """Return the path to a sample dataset of realistic input files."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_recording(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small dataset in which nearly every row and file is an edge case."""
    return awkward.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward.build_tables()
    )


@pytest.fixture(scope="session")
def empty_recording(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset in which every table except ``load_runs`` is empty."""
    tables = {name: table.slice(0, 0) for name, table in awkward.build_tables().items()}
    tables["load_runs"] = awkward.build_tables()["load_runs"]
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), tables)
