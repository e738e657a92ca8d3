"""Shared pytest fixtures."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from queuecast.plans.inputs import Inputs
from queuecast.plans.warehouse import Warehouse
from queuecast.queries import DEFAULT_CLOCK
from tests.small_world import write_test_dataset
from tests.support import data_dir, start_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def world_dir(tmp_path_factory) -> str:
    """Write the synthetic test dataset from :mod:`tests.small_world` and return its directory."""
    return write_test_dataset(tmp_path_factory.mktemp("world"))


@pytest.fixture(scope="session")
def world(spark, world_dir) -> Inputs:
    return Inputs(spark, world_dir, DEFAULT_CLOCK)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return data_dir("sf0.001")
