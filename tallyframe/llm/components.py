"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyframe.sources.publish import ensure_checkpoint_dir


def _relink(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: hang neighbours of a node on the smallest id among the node and its neighbours.

    With ``larger_only`` the neighbours above the node move, otherwise those below it.
    Minima are pre-aggregated, so a node with very many neighbours is never collected.
    """
    both = edges if not larger_only else edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    lowest = lowest.select("node", F.least("node", "least").alias("least"))
    joined = both.join(lowest, both["high"] == lowest["node"])
    if larger_only:
        moved = joined.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            lowest.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (its first two columns, integers).

    The component is its smallest node id. Repeated edges and edges in both directions are
    fine; edges with a null end and loops are ignored, so a node with only a loop has no row.
    Alternating star steps need a number of rounds logarithmic in the number of nodes.
    Every round is written to the shared checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c).cast("long") for c in edges.columns[:2])
    current = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (a != b).alias("real"))
    current = current.where("real").select("high", "low").distinct().checkpoint()
    state = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
        current = _relink(_relink(current, True), False).checkpoint()
    roots = current.select(F.col("low").alias("id")).distinct()
    return current.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))
