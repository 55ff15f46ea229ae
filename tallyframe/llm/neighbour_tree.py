"""Approximate nearest neighbours by a hierarchical k-means tree, searched best bin first."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallyframe.llm.vectors import matrix, usable_vectors
from tallyframe.sources.tables import table_path

#: The tree is fitted on at most so many vectors, with so many branches a node and fitted vectors a leaf.
SAMPLE, BRANCHES, LEAF = 20_000, 8, 60
#: Queries whose true neighbours set the number of leaves to visit, and the recall that these must reach.
TRIALS, RECALL = 200, 0.96
#: Rows that one search task holds.
SHARD = 8192


@dataclass
class Tree:
    """Nodes by number: ``centres[i]`` are the centres of node i's children, whose numbers are ``children[i]``.

    Negative child numbers are leaves: -1 is leaf 0. An empty tree has a single leaf.
    """

    centres: list[np.ndarray]
    children: list[np.ndarray]
    leaves: int

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centre at every level."""
        at = np.zeros(len(vectors), np.int64) if self.centres else np.full(len(vectors), -1)
        while (at >= 0).any():
            for node in np.unique(at[at >= 0]):
                rows = np.flatnonzero(at == node)
                at[rows] = self.children[node][distances(vectors[rows], self.centres[node]).argmin(1)]
        return -1 - at

    def visit(self, query: np.ndarray, count: int) -> list[int]:
        """The first ``count`` leaves for a query: always on with the nearest branch not taken yet."""
        found, queue = [], [(0.0, 0 if self.centres else -1)]
        while queue and len(found) < count:
            _, node = heapq.heappop(queue)
            while node >= 0:
                away = distances(query[None], self.centres[node])[0]
                nearest = int(away.argmin())
                for i, child in enumerate(self.children[node]):
                    if i != nearest:
                        heapq.heappush(queue, (float(away[i]), int(child)))
                node = int(self.children[node][nearest])
            found.append(-1 - node)
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b, up to rounding."""
    return (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * (a @ b.T)


def fit_tree(sample: np.ndarray) -> Tree:
    """Split the sample by k-means until parts are small or can't be split."""
    rng, tree = np.random.default_rng(7), Tree([], [], 0)

    def grow(rows: np.ndarray) -> int:
        distinct = np.unique(rows, axis=0) if len(rows) > LEAF else rows[:1]
        if len(distinct) < 2:
            tree.leaves += 1
            return -tree.leaves
        centres = distinct[rng.permutation(len(distinct))[:BRANCHES]]
        for _ in range(8):
            nearest = distances(rows, centres).argmin(1)
            centres = np.stack([rows[nearest == i].mean(0) for i in np.unique(nearest)])
        nearest = distances(rows, centres).argmin(1)
        if len(np.unique(nearest)) < 2:
            tree.leaves += 1
            return -tree.leaves
        node = len(tree.centres)
        tree.centres.append(centres)
        tree.children.append(np.empty(0))
        tree.children[node] = np.array([grow(rows[nearest == i]) for i in range(len(centres))])
        return node

    if len(sample):
        grow(sample)
    tree.leaves = max(tree.leaves, 1)
    return tree


def first_of_each(query: np.ndarray, away: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k nearest of each query, nearest first, ties to smaller ids."""
    order = np.lexsort((ids, away, query))
    return order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> dict[str, np.ndarray]:
    """The k nearest rows of each query but its own, with exact distances."""
    out = []
    slack = 1e-9 * (1 + (vectors**2).sum(1).max(initial=0))
    for first in range(0, len(queries), 256):
        own = query_ids[first:first + 256]
        rough = distances(queries[first:first + 256], vectors)
        rough[own[:, None] == ids] = np.inf
        limit = np.partition(rough, k - 1)[:, k - 1, None] + slack if len(ids) > k else np.inf
        query, row = np.nonzero((rough <= limit) & np.isfinite(rough))
        exact = np.sqrt(((vectors[row] - queries[first + query]) ** 2).sum(1))
        best = first_of_each(query, exact, ids[row], k)
        out.append((own[query[best]], ids[row[best]], exact[best], row[best]))
    return dict(zip(("query_id", "vec_id", "score", "row"), (np.concatenate(x) for x in zip(*out)) if out else [np.empty(0, int)] * 4))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def calibrate(rows: DataFrame, queries: DataFrame, tree: Tree, k: int) -> int:
    """How many leaves a search must visit: widened until a trial set finds its true neighbours.

    At most ``TRIALS`` queries are compared with all rows.
    """
    trial = queries.orderBy(F.xxhash64("id"), "id").limit(TRIALS).toArrow()
    ids, asked = trial["id"].to_numpy(), matrix(trial["vector"])

    def compare(batches):
        for batch in batches:
            vectors = matrix(batch["vector"])
            best = nearest(batch["id"].to_numpy(), vectors, ids, asked, k)
            leaf = tree.assign(vectors)[best.pop("row")] if len(vectors) else np.empty(0, int)
            yield pa.RecordBatch.from_pydict({"query_id": best["query_id"].astype(np.int64), "vec_id": best["vec_id"].astype(np.int64),
                                              "score": best["score"].astype(float), "leaf": leaf.astype(np.int64)})

    true = _ranked(rows.mapInArrow(compare, "query_id long, vec_id long, score double, leaf long"), k).select("query_id", "leaf").toArrow()
    place = {int(i): {leaf: n for n, leaf in enumerate(tree.visit(q, tree.leaves))} for i, q in zip(ids, asked)}
    depth = np.sort([place[q][leaf] for q, leaf in zip(true["query_id"].to_pylist(), true["leaf"].to_pylist())])
    visits = 1
    while visits < tree.leaves and len(depth) and np.searchsorted(depth, visits) < RECALL * len(depth):
        visits = min(tree.leaves, math.ceil(visits * 1.25))
    return visits


def nearest_neighbours(df: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k nearest rows of each query by Euclidean distance.

    Inputs have columns ``id`` (unique) and ``vector`` (doubles, all of one length); a row is not its own
    neighbour. Fewer rows than k give all. Every row is indexed; only the tree is fitted on a bounded sample. A query
    is compared with the rows of the leaves that it visits, and with no others.
    Large leaves are spread over several tasks, small ones share one.
    """
    sample = df.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    tree = fit_tree(matrix(sample["vector"])) if sample.num_rows else Tree([], [], 1)
    visits = calibrate(df, queries, tree, k)

    @F.arrow_udf("int")
    def leaf_of(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.assign(matrix(vectors)) if len(vectors) else [], pa.int32())

    rows = df.select("id", "vector", leaf_of("vector").alias("leaf"))
    sizes = {x["leaf"]: x["count"] for x in rows.groupBy("leaf").count().collect()}  # a row for each leaf at most
    first, width, shard, room = np.zeros(tree.leaves, int), np.ones(tree.leaves, int), 0, SHARD
    for leaf in range(tree.leaves):
        size = sizes.get(leaf, 0)
        if size > room:
            shard, room = shard + 1, SHARD
        first[leaf], width[leaf] = shard, max(1, math.ceil(size / SHARD))
        shard, room = shard + width[leaf] - 1, room - size if size <= SHARD else 0

    count_of = np.array([sizes.get(leaf, 0) for leaf in range(tree.leaves)])

    def leaves_of(query: np.ndarray) -> list[int]:
        """The leaves to visit, more than calibrated where these hold no more than k rows."""
        count = visits
        while count_of[leaves := tree.visit(query, count)].sum() <= k and count < tree.leaves:
            count *= 2
        return leaves

    @F.arrow_udf("array<array<int>>")
    def shards_of(vectors: pa.Array) -> pa.Array:
        """For each query the shards to visit, each with its leaves to search after the shard's number."""
        out = []
        for query in matrix(vectors) if len(vectors) else []:
            own: dict[int, list[int]] = {}
            for leaf in leaves_of(query):
                for shard in range(first[leaf], first[leaf] + width[leaf]) if count_of[leaf] else ():
                    own.setdefault(shard, [shard]).append(leaf)
            out.append(list(own.values()))
        return pa.array(out, pa.list_(pa.list_(pa.int32())))

    @F.arrow_udf("int")
    def shard_of(leaves: pa.Array, spread: pa.Array) -> pa.Array:
        leaf = leaves.to_numpy()
        return pa.array(first[leaf] + spread.to_numpy() % width[leaf], pa.int32())

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        """The k best of each query among the rows of the leaves that it visits."""
        found = []
        if rows.num_rows and asked.num_rows:
            ids, vectors, leaf = rows["id"].to_numpy(), matrix(rows["vector"]), rows["leaf"].to_numpy()
            query_ids, queries, visited = asked["id"].to_numpy(), matrix(asked["vector"]), asked["visit"].combine_chunks()
            wanted, query = visited.flatten().to_numpy(), pc.list_parent_indices(visited).to_numpy()
            for one in np.unique(leaf):
                here, mine = leaf == one, query[wanted == one]
                best = nearest(ids[here], vectors[here], query_ids[mine], queries[mine], k)
                found.append([best[x] for x in ("query_id", "vec_id", "score")])
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0)] * 3
        order = first_of_each(query_id, score, vec_id, k)
        return pa.table({"query_id": query_id[order].astype(np.int64), "vec_id": vec_id[order].astype(np.int64), "score": score[order].astype(float)})

    filed = rows.select("id", "vector", "leaf", shard_of("leaf", F.pmod(F.xxhash64("id"), F.lit(1 << 30))).alias("shard"))
    asked = queries.select("id", "vector", F.explode(shards_of("vector")).alias("visit"))
    asked = asked.select("id", "vector", F.col("visit")[0].alias("shard"), F.slice("visit", 2, F.size("visit")).alias("visit"))
    found = filed.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(search, "query_id long, vec_id long, score double")
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, found among all others."""
    rows = usable_vectors(spark.read.parquet(table_path(root, "embeddings")), "vec_id", "embedding", zeros=False)
    return nearest_neighbours(rows, rows.where(F.col("id") % 100 == 0), 10)
