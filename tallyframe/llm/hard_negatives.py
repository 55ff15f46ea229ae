"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are exact integer inner products by the method of the Four Russians. Dimensions are taken eight at
a time: a table holds the sums of every subset of an anchor's eight components, and one byte per bit plane
of a candidate picks the subset. The planes' sums are then shifted and added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyframe.llm.vectors import by_blocks, matrix, usable_vectors
from tallyframe.sources.publish import ensure_checkpoint_dir

GRID = 256
POSITIVES, NEGATIVES = 5, 3
#: Negatives score between these percentages of their positive's score.
LOWEST, HIGHEST = 50, 95
#: Anchors whose tables are built together.
TOGETHER = 256


class BitPlanes:
    """Integer vectors as bytes: ``bytes[p, g]`` holds bit p of the eight components of group g, for each vector."""

    def __init__(self, vectors: np.ndarray):
        top = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)) - 1)
        bits = top.bit_length() + 1  # two's complement: the highest plane counts negatively
        self.bytes = np.stack([np.packbits((vectors >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(bits)])

    def scores(self, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Inner products of the chosen rows (first axis) with all anchors. Those beyond the range of a long wrap around."""
        reach = float(np.abs(anchors.astype(float)).sum(1).max(initial=0))  # of the sum of any subset
        narrow = next(x for x in (np.int16, np.int32, np.int64) if reach <= np.iinfo(x).max or x == np.int64)
        wide = np.int32 if reach * 2.0 ** len(self.bytes) < 2**31 else np.int64
        anchors = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).astype(narrow)
        tables = np.zeros((self.bytes.shape[1], 256, len(anchors)), narrow)
        for i in range(8):
            tables[:, 1 << i:2 << i] = tables[:, :1 << i] + anchors[:, i::8].T[:, None]
        out = np.zeros((len(rows), len(anchors)), wide)
        for first in range(0, len(rows), 256):  # few enough for the processor's cache
            planes, total = self.bytes[:, :, rows[first:first + 256]], out[first:first + 256]
            part = np.empty(total.shape, narrow)
            for plane in range(len(planes) - 1, -1, -1):
                total <<= 1
                own = np.take(tables[0], planes[plane, 0], axis=0)
                for table, subset in zip(tables[1:], planes[plane, 1:]):
                    own += np.take(table, subset, axis=0, out=part, mode="clip")
                total += own
                if plane == len(planes) - 1:
                    np.negative(total, out=total)
        return out


def _by_label(rows: pa.Table, anchors: pa.Table, same: bool):
    """(ids, anchors, scores): for each label, up to ``TOGETHER`` of its anchors and the rows of the same label, or of all others.

    Anchors come as row numbers; ids rise; scores have a line for each anchor.
    """
    if not rows.num_rows or not anchors.num_rows:
        return
    rows = rows.sort_by("id")
    ids, labels, planes = rows["id"].to_numpy(), rows["label"].to_numpy(), BitPlanes(matrix(rows["vector"]))
    anchor_labels, wanted = anchors["label"].to_numpy(), matrix(anchors["vector"])
    for label in np.unique(anchor_labels):
        chosen, mine = np.flatnonzero((labels == label) == same), np.flatnonzero(anchor_labels == label)
        for first in range(0, len(mine) if len(chosen) else 0, TOGETHER):
            some = mine[first:first + TOGETHER]
            yield ids[chosen], some, np.ascontiguousarray(planes.scores(wanted[some], chosen).T)


def _table(found: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0)] * len(names)
    return pa.table({name: x.astype(np.int64) for name, x in zip(names, columns)})


def _best(found: DataFrame, keys: list[str], row_id: str, score: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def positives(rows: DataFrame, anchors: DataFrame, count: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, rank): each anchor's best other rows of its label, ties to smaller ids."""

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found, anchor_ids = [], asked["id"].to_numpy()
        for ids, some, scores in _by_label(rows, asked, same=True):
            for anchor, line in zip(anchor_ids[some], scores):
                enough = np.partition(line, -count - 1)[-count - 1] if len(line) > count else line.min()
                near = np.flatnonzero((line >= enough) & (ids != anchor))
                near = near[np.argsort(-line[near], kind="stable")[:count]]
                found.append((np.full(len(near), anchor), ids[near], line[near]))
        return _table(found, ("anchor_id", "positive_id", "positive_score"))

    return _best(by_blocks(rows, anchors, search, "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], "positive_id", "positive_score", count)


def negatives(rows: DataFrame, anchors: DataFrame, count: int, lowest: int, highest: int) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within the two percentages of the positive's score.

    ``anchors`` has an array column ``positives`` of structs (positive_id, positive_score).
    """

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found, anchor_ids, pairs = [], asked["id"].to_numpy(), asked["positives"].to_pylist()
        for ids, some, scores in _by_label(rows, asked, same=False):
            for at, line in zip(some, scores):
                # 100 * score lies between the limits; whole scores do if they lie between these rounded ones.
                limits = [(-(-lowest * x["positive_score"] // 100), highest * x["positive_score"] // 100) for x in pairs[at]]
                near = np.flatnonzero((line >= min(x for x, _ in limits)) & (line <= max(x for _, x in limits)))
                near = near[np.argsort(-line[near], kind="stable")]
                falling = -line[near].astype(np.int64)
                for pair, (low, high) in zip(pairs[at], limits):
                    first, last = np.searchsorted(falling, -high), np.searchsorted(falling, -low, "right")
                    own = near[first:min(last, first + count)]
                    found.append((*(np.full(len(own), x) for x in (anchor_ids[at], pair["positive_id"], pair["positive_score"])),
                                  ids[own], line[own]))
        return _table(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    found = by_blocks(rows, anchors, search,
                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", count)


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = POSITIVES, n_negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), best negatives first, ties to smaller ids.

    ``rows`` has columns id, label and vector (long integers without nulls, all of one length); other columns are
    ignored. Rows with a null label are left out; rows that share an id count as one, the smallest. Anchors
    without another row of their label, and positives without a negative in range, give no rows.

    Every anchor is compared once with every row: first with those of its label, then, in a second pass, with the others.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.where("label is not null").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", F.col("row.label").cast("long").alias("label"), "row.vector").checkpoint()
    anchors = rows.where(is_anchor)
    found = positives(rows, anchors, n_positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    return negatives(rows, anchors.join(found, "id").checkpoint(), n_negatives, lowest, highest).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth embedding.

    ``embeddings`` has columns vec_id, label and embedding. Components are rounded down to multiples of 1/256;
    rows without a label or with a null or non-finite component are left out.
    """
    rows = usable_vectors(embeddings, "vec_id", "embedding", True, "label")
    on_grid = F.transform("vector", lambda x: F.floor(x * F.lit(float(GRID))))
    return hard_negatives(rows.select("id", "label", on_grid.alias("vector")), F.col("id") % 50 == 0)
