"""Reading and writing planning tables.

Readers always apply the declared schema; ``output_root`` names where jobs publish.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.schemas import SCHEMAS

OUTPUT_DIR_CONF = "tallyframe.output.dir"


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from a folder of ``<name>.parquet`` files with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their tables: ``tallyframe.output.dir`` if set, else the warehouse."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def register_views(spark: SparkSession, root: str, names=None) -> list[str]:
    """Register tables of a folder as temporary views (declared schemas) for ad-hoc Spark SQL."""
    registered = []
    for name in names or SCHEMAS:
        read_table(spark, root, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
