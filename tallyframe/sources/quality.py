"""Generic key checks for any table: duplicate primary keys and orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their row counts (one grouped count, map-side combined)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


def orphan_keys(df: DataFrame, key: Sequence[str], parent: DataFrame, parent_key: Sequence[str] | None = None):
    """Keys of ``df`` with no row in ``parent``, with their row counts (an anti join on distinct keys)."""
    parent_key = list(parent_key or key)
    parents = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_key, key)]).distinct()
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(parents, list(key), "left_anti")
