"""Reading vector columns for search: usable rows, and Arrow lists as matrices."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


#: Candidates and queries that one task compares.
CANDIDATES, QUERIES = 8192, 4096


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, zeros: bool, *others: str) -> DataFrame:
    """(id, vector) of the rows that can take part in a search, as doubles, and the ``others`` of their columns.

    Left out are null ids and vectors, vectors with null, NaN or infinite components, all-zero ones
    unless ``zeros``, and those whose length is not the most common one (the smallest of equals).
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *others)
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & ~bad)
    if not zeros:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("vector") == (width["width"] if width else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as a two-dimensional array."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in parts]) if parts else np.empty(0)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def by_blocks(candidates: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``search`` to every block of candidates with every block of queries, a bounded number of rows each.

    Rows are dealt by a hash of their column ``id``, so no value of another column makes a block large.
    """
    parts, query_parts = (max(1, math.ceil(df.count() / size)) for df, size in ((candidates, CANDIDATES), (queries, QUERIES)))

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int):
        return rows.select("*", F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)).groupBy("part", "query_part")

    return dealt(candidates, "part", parts, "query_part", query_parts).cogroup(
        dealt(queries, "query_part", query_parts, "part", parts)).applyInArrow(search, schema)
