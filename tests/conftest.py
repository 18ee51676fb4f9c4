"""Shared fixtures: a small local Spark session, input snapshots and temporary output locations."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from pulselake.session import build_session
from pulselake.storage.lakehouse import Lakehouse
from tests.awkward import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a non-UTC Spark session to catch results that depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def realistic() -> str:
    """Return the path to a snapshot with about 50,000 messages."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small edge-case snapshot with ties, hot keys, nulls and malformed text."""
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_snapshot(snapshot_dir, seed=5)
    return str(snapshot_dir)


@pytest.fixture(scope="session")
def empty(awkward: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a snapshot with empty tables."""
    snapshot_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), snapshot_dir / table_path.name
        )
    return str(snapshot_dir)


@pytest.fixture(params=["realistic", "awkward", "empty"])
def snapshot(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lakehouse(spark: SparkSession) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture
def landing(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tmp_path_factory.mktemp("landing")
