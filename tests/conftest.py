"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tallyworks.session import build_session
from tallyworks.sources.schemas import SCHEMAS
from tests.dirty_tables import generate_dirty_table
from tests.support import append_parquet_file, settings

# Each example runs a Spark job, so use a small, deterministic set.
hypothesis.settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # This zone has a DST gap in the hour before midnight. No result may depend on the zone.
        "spark.sql.session.timeZone": "America/Nuuk",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast, which selects the plans used at scale."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the plans for small tables and once with those for large ones."""
    if request.param == "large":
        request.getfixturevalue("no_broadcast")


def _sample_folder(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def larger_tables() -> Path:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def dirty_tables(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write small tables with many nulls, ties and duplicates, each split into three files."""
    folder = tmp_path_factory.mktemp("dirty")
    for name in SCHEMAS:
        arrow_table = generate_dirty_table(name)
        rows_per_file = -(-arrow_table.num_rows // 3)
        for part in range(3):
            append_parquet_file(
                folder, name, arrow_table.slice(part * rows_per_file, rows_per_file)
            )
    return folder


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> Path:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_parquet_file(folder, name, generate_dirty_table(name).slice(0, 0))
    return folder
