"""Shared fixtures: one local Spark session and the folder of small test tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from table_rows import tables_dir


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="listkeeper-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("listkeeper-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")
