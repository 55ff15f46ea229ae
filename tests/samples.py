"""The sample table folders and DuckDB views over them, for tests."""

from __future__ import annotations

import os

import duckdb

TABLES = (
    "hub_weekly", "hub_roster", "entity_gmv", "fx_rates", "quarters", "kpi_metrics", "kpi_values",
    "variance_log", "segment_series", "financials", "projects", "investment_flows",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
