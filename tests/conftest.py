"""Shared test fixtures."""

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spendlens.session import build_session
from spendlens.sources.workspace import Workspace
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
