"""Both vector searches against brute force, with odd vectors among the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import exact_search, neighbour_tree, vectors as blocks
from tallyframe.llm.vectors import usable_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 8)))]
    rows += [(5000 + i, [0.5] * 8) for i in range(40)]  # ties
    odd = [(9000, None), (9001, [None] * 8), (9002, [float("nan")] * 8), (9003, [1.0]), (9004, []), (9005, [0.0] * 8)]
    return dict(rows), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("extra"))


def _by_query(found):
    return {q: x.sort_values("rank").vec_id.tolist() for q, x in found.toPandas().groupby("query_id")}


def test_exact_search(vectors, monkeypatch):
    monkeypatch.setattr(blocks, "CANDIDATES", 700)
    monkeypatch.setattr(blocks, "QUERIES", 9)
    known, df = vectors
    rows = usable_vectors(df, "vec_id", "embedding", zeros=True).select("id", exact_search.on_grid(F.col("vector")).alias("vector"))
    found = _by_query(exact_search.top_inner_products(rows, rows.where("id % 100 = 0"), 7))
    ids = np.array([*known, 9005])
    grid = np.floor(64 * np.array([*known.values(), [0.0] * 8], np.float32).astype(float))
    for q in ids[ids % 100 == 0]:
        scores = grid @ grid[np.flatnonzero(ids == q)[0]]
        assert found[q] == [ids[i] for i in np.lexsort((ids, -scores)) if ids[i] != q][:7]


@pytest.mark.parametrize("shard", [50, 8192])
def test_tree_search_recall(vectors, monkeypatch, shard):
    monkeypatch.setattr(neighbour_tree, "SHARD", shard)
    known, df = vectors
    rows = usable_vectors(df, "vec_id", "embedding", zeros=False)
    found = _by_query(neighbour_tree.nearest_neighbours(rows, rows.where("id % 50 = 0"), 10))
    ids, data = np.array([*known]), np.array([*known.values()], np.float32).astype(float)
    hits = []
    for q in ids[ids % 50 == 0]:
        away = ((data - data[np.flatnonzero(ids == q)[0]]) ** 2).sum(1)
        hits.append(len(set(found[q]) & {ids[i] for i in np.lexsort((ids, away)) if ids[i] != q} & set(ids[[i for i in np.lexsort((ids, away)) if ids[i] != q][:10]])))
    assert np.mean(hits) >= 9


def test_tree_search_compares_visited_leaves_only(vectors, monkeypatch):
    _, df = vectors
    rows = usable_vectors(df, "vec_id", "embedding", zeros=False)
    monkeypatch.setattr(neighbour_tree, "calibrate", lambda *_: 1)
    few = _by_query(neighbour_tree.nearest_neighbours(rows, rows.where("id % 50 = 0"), 10))
    monkeypatch.undo()
    many = _by_query(neighbour_tree.nearest_neighbours(rows, rows.where("id % 50 = 0"), 10))
    assert few.keys() == many.keys() and all(len(x) == 10 for x in few.values())  # visits go on until there are enough rows
    assert np.mean([len(set(few[q]) & set(many[q])) for q in few]) < 8


def test_searches_of_empty_tables(spark):
    none = usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id", "embedding", zeros=False)
    assert neighbour_tree.nearest_neighbours(none, none, 3).count() == 0
    assert exact_search.top_inner_products(none.select("id", exact_search.on_grid(F.col("vector")).alias("vector")), none, 3).count() == 0
