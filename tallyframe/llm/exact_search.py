"""Exact search for the largest inner products, by the threshold algorithm over sorted lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallyframe.llm.vectors import by_blocks, matrix, usable_vectors
from tallyframe.sources.tables import table_path

GRID = 64
#: Queries that are scored by one matrix product.
TOGETHER = 512


class SortedLists:
    """A block of integer vectors with one list per dimension, sorted by value and read from both ends.

    Vectors are kept in the order in which some list first shows them.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lists = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, lists, axis=0)
        places = np.empty_like(lists)
        np.put_along_axis(places, lists, np.arange(len(ids))[:, None], axis=0)
        shown = np.minimum(places, len(ids) - 1 - places).min(axis=1)
        order = np.argsort(shown, kind="stable")
        self.ids, self.vectors, self.shown = ids[order], vectors[order], shown[order]

    def top(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query's number, id, score) of the k best of each query but its own row, ties to smaller ids.

        No vector that the lists have not shown yet can score above the sum over the lists of what stands
        at the depth reached, taken from the end that adds most. A query is done once its kth result
        is better than that, or every vector is shown.
        """
        rises, falls = np.maximum(queries, 0), np.minimum(queries, 0)
        asked, found, scores = (np.empty(0, x) for x in (np.int64, np.int64, self.vectors.dtype))
        open_queries, seen, depth = np.arange(len(queries)), 0, 2 * k
        done = []
        while len(open_queries):
            until = int(np.searchsorted(self.shown, depth))
            fresh = queries[open_queries] @ self.vectors[seen:until].T
            last = until - seen - k - 1  # what falls short of the kth best new vector, its own row aside, can't count
            query, row = np.nonzero(fresh >= np.partition(fresh, last)[:, last, None] if last > 0 else np.ones(fresh.shape, bool))
            other = self.ids[seen + row] != own_ids[open_queries[query]]
            query, row = query[other], row[other]
            asked, found, scores = np.r_[asked, open_queries[query]], np.r_[found, self.ids[seen + row]], np.r_[scores, fresh[query, row]]
            order = np.lexsort((found, -scores, asked))
            asked, found, scores = asked[order], found[order], scores[order]
            place = np.arange(len(asked)) - np.searchsorted(asked, asked)
            asked, found, scores = (x[place < k] for x in (asked, found, scores))
            seen = until
            if seen == len(self.ids):
                break
            bound = rises @ self.values[-1 - depth] + falls @ self.values[depth]
            kth = np.flatnonzero(np.arange(len(asked)) - np.searchsorted(asked, asked) == k - 1)
            closed = asked[kth[scores[kth] > bound[asked[kth]]]]
            open_queries = np.setdiff1d(open_queries, closed)
            ended = np.isin(asked, closed)
            done.append((asked[ended], found[ended], scores[ended]))
            asked, found, scores = asked[~ended], found[~ended], scores[~ended]
            depth *= 2
        return tuple(np.concatenate(x) for x in zip(*done, (asked, found, scores)))


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query, ties to smaller ids.

    Both inputs have columns ``id`` (unique) and ``vector`` (long integers without nulls, all of one length). A
    row is no candidate for the query of its own id; with fewer than k candidates, all are returned. Blocks
    of candidates meet blocks of queries, so a task holds a bounded number of both; each gives its
    k best, and the best of these are kept. Scores beyond the range of a long wrap around.
    """

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and asked.num_rows:
            vectors, wanted = matrix(rows["vector"]), matrix(asked["vector"])
            reach = float(np.abs(vectors.astype(float)).max()) * float(np.abs(wanted.astype(float)).max()) * vectors.shape[1]
            kind = np.float64 if reach < 2**53 else np.int64  # both exact; doubles are faster
            block, query_ids = SortedLists(rows["id"].to_numpy(), vectors.astype(kind)), asked["id"].to_numpy()
            for first in range(0, len(wanted), TOGETHER):
                own = query_ids[first:first + TOGETHER]
                query, ids, scores = block.top(wanted[first:first + TOGETHER].astype(kind), own, k)
                out.append((own[query], ids, scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*out)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = by_blocks(candidates, queries, search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def on_grid(vector: Column) -> Column:
    """Components rounded down to multiples of 1/64, as integers."""
    return F.transform(vector, lambda x: F.floor(x * F.lit(float(GRID))))


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, by inner product on the integer grid."""
    rows = usable_vectors(spark.read.parquet(table_path(root, "embeddings")), "vec_id", "embedding", zeros=True)
    rows = rows.select("id", on_grid(F.col("vector")).alias("vector"))
    return top_inner_products(rows, rows.where(F.col("id") % 20 == 0), 20)
