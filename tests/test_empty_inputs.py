"""Every job runs on empty tables (declared schemas, no rows) and returns a result."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from tallyframe.plans import capital, consolidation, growth, hub, reviews, scorecard
from tallyframe.sources.schemas import SCHEMAS

JOBS = {
    name: fn
    for mod in (hub, scorecard, growth, consolidation, capital, reviews)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_")
}


@pytest.fixture(scope="module")
def empty_folder(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_empty_tables(spark, empty_folder, name):
    rows = JOBS[name](spark, empty_folder).collect()
    if name != "bridge_waterfall":
        assert len(rows) <= 1
