"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from samples import data_dir, duck_for

from tallyframe.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="tallyframe-tests-")
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def sample(request):
    """(folder, duckdb connection) for each sample data set."""
    folder = data_dir(request.param)
    return folder, duck_for(folder)
