"""Session settings for running the jobs: adaptive execution, UTC time and no web UI."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for; ``conf`` overrides them."""
    builder = SparkSession.builder.appName("tallyframe")
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
