"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

A document's signature is ``CHUNKS * WIDTH`` MinHash values cut to 16 bits. Two signatures
that differ in fewer than ``CHUNKS * (ERRORS + 1)`` places agree, by the pigeonhole principle,
in at least one chunk but for ``ERRORS`` places. So every chunk is filed once per choice of
the places left out, and all such pairs meet under an equal key. Documents that meet, directly or
through others, form a block; links inside a block are confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyframe.llm.components import connected_components
from tallyframe.llm.words import in_parts, mix, shingle_sets
from tallyframe.sources.publish import ensure_checkpoint_dir
from tallyframe.sources.tables import table_path

CHUNKS, WIDTH, ERRORS = 8, 6, 1
SLOTS = CHUNKS * WIDTH
#: Shingles that one comparison task takes from each side (8 bytes each).
SIDE = 2_000_000


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16-bit MinHash values, one row of ``SLOTS`` per non-empty set of hashes."""
    full = np.diff(bounds) > 0
    out = np.zeros((len(full), SLOTS), np.uint64)
    factors = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
    if full.any():
        for slot, factor in enumerate(factors):
            scattered = hashes * factor
            scattered ^= scattered >> np.uint64(32)
            least = np.minimum.reduceat(scattered * factor, bounds[:-1][full])
            out[full, slot] = mix(least) & np.uint64(0xFFFF)
    return out


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """The 64-bit keys under which signatures are filed: each chunk with each choice of ``ERRORS`` places left out."""
    keys = []
    for chunk in range(CHUNKS):
        for kept in combinations(range(WIDTH), WIDTH - ERRORS):
            key = np.full(len(signature), len(keys) + 1, np.uint64)
            for place in kept:
                key = mix(key * np.uint64(0x10001) + signature[:, chunk * WIDTH + place])
            keys.append(key)
    return np.stack(keys, axis=1).astype(np.int64)


def sketch(text: Column, words: int) -> Column:
    """Struct of the shingle count, a fingerprint of the shingle set, and its chunk keys (both null without words)."""

    @F.arrow_udf("struct<n_shingles: long, fingerprint: binary, keys: array<long>>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketches_of(part) for part in in_parts(texts)])

    def sketches_of(texts: pa.Array) -> pa.Array:
        hashes, bounds = shingle_sets(texts, words)
        sizes = np.diff(bounds)
        prints = [hashlib.blake2b(hashes[a:b], digest_size=16).digest() if b > a else None for a, b in zip(bounds, bounds[1:])]
        keys = chunk_keys(signatures(hashes, bounds))[sizes > 0]
        starts = np.cumsum(np.r_[0, (sizes > 0) * (CHUNKS * WIDTH)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.ListArray.from_arrays(pa.array(starts), pa.array(keys.ravel()))],
            ["n_shingles", "fingerprint", "keys"])

    return run(text)


def shingles(text: Column, words: int) -> Column:
    """The sorted distinct shingle hashes of a text as packed 64-bit integers."""

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        parts = (shingle_sets(part, words) for part in in_parts(texts))
        return pa.array([hashes[a:b].tobytes() for hashes, bounds in parts for a, b in zip(bounds, bounds[1:])], pa.binary())

    return run(text)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (positions) that join all sets which are connected by similarity: at most one per set.

    Walks from set to set and compares each only with those not reached yet.
    """
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(x) for x in sets])
    marked = np.zeros(int(flat.max()) + 1, bool)
    begin = np.cumsum(np.r_[0, sizes])
    own = [flat[a:b] for a, b in zip(begin, begin[1:])]
    open_, links, queue = np.arange(len(sets)), [], []
    rest, rest_at = flat, begin[:-1]
    while len(open_):
        if queue:
            now = queue.pop()
        else:
            now = open_[0]
            open_, rest = open_[1:], rest[sizes[now]:]
            rest_at = rest_at[1:] - sizes[now]
            if not len(open_):
                break
        marked[own[now]] = True
        common = np.add.reduceat(marked[rest], rest_at, dtype=np.int64)
        marked[own[now]] = False
        near = 100 * common >= percent * (sizes[open_] + sizes[now] - common)
        if near.any():
            found = open_[near]
            links += [(int(now), int(x)) for x in found]
            queue += found.tolist()
            rest = rest[np.repeat(~near, sizes[open_])]
            open_ = open_[~near]
            rest_at = np.cumsum(np.r_[0, sizes[open_]])[:-1]
    return links


def _linked_rows(percent: int):
    """Grouped function: rows (id, shingles) of one comparison to its spanning links (a, b)."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        links = spanning_links([np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], percent)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``; other columns are ignored.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. The component is the smallest id reachable over links; ``kept`` marks it.
    A text with fewer words is one shingle; null, empty or blank texts have none and stay
    alone. Ids must be integers and unique; equal texts count as linked copies.

    Documents with equal shingle sets are merged first and never compared. A block whose sets
    exceed one task's share is cut into parts, and every two parts meet in a task of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = source.select("id", sketch(F.col("text"), words).alias("s")).select("id", "s.*").checkpoint()
    classes = rows.where("fingerprint is not null").groupBy("fingerprint").agg(
        F.min("id").alias("head"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys")).checkpoint()

    filed = classes.select("head", F.explode("keys").alias("key"))
    least = filed.groupBy("key").agg(F.min("head").alias("hub"), F.count("*").alias("members")).where("members > 1")
    meeting = filed.join(least, "key").where("head != hub").select("head", "hub")
    blocks = connected_components(meeting).withColumnRenamed("component", "block")

    sized = classes.select(F.col("head").alias("id"), "size").join(blocks, "id").checkpoint()
    parts = sized.groupBy("block").agg(F.ceil(F.sum("size") / SIDE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    pairs = F.when(F.col("parts") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.expr("filter(sequence(0, parts - 1), x -> x != part)"), lambda x: F.struct(
            F.least("part", x).alias("i"), F.greatest("part", x).alias("j"))))
    dealt = sized.join(parts, "block").withColumn("part", part)
    sets = source.join(dealt, "id").select("id", "block", "parts", "part", shingles(F.col("text"), words).alias("shingles"))
    links = (sets.select("id", "shingles", "block", F.explode(pairs).alias("p"))
             .groupBy("block", "p").applyInArrow(_linked_rows(percent), "a long, b long"))
    linked = connected_components(links)

    merged = classes.select("fingerprint", "head").join(linked, F.col("head") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component", "head").alias("component"))
    return rows.join(merged, "fingerprint", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups of all documents by runs of four words."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")), words=4)
