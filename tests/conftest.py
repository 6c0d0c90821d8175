"""Shared fixtures. `TEST_DATA_DIR` must point to the directory with sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from curbflow.session import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    TASK_ROWS,
    build_session,
    overridden,
)
from tests.events import generate_edge_case_events, write_data_folder
from tests.sites import JobWorkspace


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # Results must be in UTC for any session time zone, even one with a fractional-hour offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("curbflow tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    """Lower the thresholds so small inputs exercise the code paths for large and skewed data."""
    with overridden(spark, {HOT_KEY_ROWS: 25, BROADCAST_ROWS: 0, TASK_ROWS: 150}):
        yield


@pytest.fixture(scope="session")
def week_dir() -> str:
    """A data directory with one week of realistic events."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory with the events from `generate_edge_case_events`."""
    return write_data_folder(
        tmp_path_factory.mktemp("tangled"), *generate_edge_case_events()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory with empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> JobWorkspace:
    """An empty workspace for one streaming job."""
    return JobWorkspace(spark, tmp_path)


@pytest.fixture(params=["tangled_dir", "week_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case dataset and the realistic one-week dataset."""
    return request.getfixturevalue(request.param)
