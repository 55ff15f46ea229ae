"""Version resolution: keep the latest version of each key.

Exports are loaded again and again, so every table holds repeats and restatements.
``latest_per_key`` keeps one row per key by an explicit ordering. It is a ranked window
filtered to rank 1, which Spark plans with a partial per-partition group limit before
the shuffle (map-side reduction of repeats) and a final sort-based pick after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_version_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (for example ``loaded_at`` descending)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)
