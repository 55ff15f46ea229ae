"""Hard negatives against a full comparison, with ties, repeated rows and rows that take no part."""

import numpy as np
import pytest

from tallyframe.llm import hard_negatives, vectors
from tallyframe.llm.vectors import usable_vectors


@pytest.mark.parametrize("width, reach", [(1, 1), (9, 300), (64, 150), (8, 2**40)])
def test_scores_are_exact(width, reach):
    rng = np.random.default_rng(width)
    rows = np.vstack([rng.integers(-reach, reach, (40, width)), np.full((1, width), -reach)])
    chosen = np.array([40, 3, 7])
    assert (hard_negatives.BitPlanes(rows).scores(rows, chosen) == rows[chosen] @ rows.T).all()


def test_negatives(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CANDIDATES", 90)
    monkeypatch.setattr(vectors, "QUERIES", 20)
    rng = np.random.default_rng(3)
    data, labels = rng.integers(-3, 4, (400, 5)), rng.choice([1, 1, 1, 2, 3], 400)  # one label holds most rows
    labels[8] = 7  # without another row of its label
    rows = [(i, int(label), v.tolist(), "x") for i, (label, v) in enumerate(zip(labels, data))]
    odd = [rows[16], rows[17], (900, None, [1] * 5, "x"), (904, 2, None, "x"), (908, 2, [None] * 5, "x")]
    df = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>, rank string")
    usable = usable_vectors(df, "id", "vector", True, "label", "rank").selectExpr("id", "label", "rank", "cast(vector as array<long>) vector")
    found = hard_negatives.hard_negatives(usable, usable.id % 8 == 0).collect()
    expected = set()
    for a in range(0, 400, 8):
        scores = data @ data[a]
        order = np.lexsort((np.arange(400), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            expected |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(near, 1)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 300


def test_empty_table(spark):
    none = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(none, none.id % 2 == 0).count() == 0
