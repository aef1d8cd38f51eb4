"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reelforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.reelforge.tables.dir", str(scratch / "tables"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
