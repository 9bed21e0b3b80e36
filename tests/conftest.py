from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from orderloom import Warehouse, build_session
from orderloom.operators.joins import BROADCAST_SETTING
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a small session with two attempts per task and a time zone far from UTC, which must not affect results."""
    settings = {
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataDirs(dict):
    """Resolves sample data directories lazily so that tests that don't need them can still run."""

    def __missing__(self, scale: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
        return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> DataDirs:
    """Provide input directories: sample data keyed by scale, plus generated ``odd`` (edge case) and ``empty`` data."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    write_empty_tables(empty_dir)
    return DataDirs(odd=str(edge_case_dir), empty=str(empty_dir))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the warehouse"), f"test_{uuid4().hex[:8]}_")


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that every join runs as if both sides were large."""
    settings = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for setting in settings:
        spark.conf.set(setting, "-1")
    yield
    for setting in settings:
        spark.conf.unset(setting)
