"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gitloom-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("gitloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny(spark):
    """Folder of the smallest scale."""
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def small(spark):
    """Folder of the second scale."""
    return scale_dir("sf0.01")
