"""Alignment of the tokens that two tokenizers, a byte-level and a sentence-piece one, make of the same texts.

Tokens are compared by the bytes that they cover. Both token lists are flattened, and cumulative sums within each
text give the byte at which a token ends. An outer join on text and end then yields a row for each stretch
between two ends, which exactly one token of either side covers: a link. Ends that both sides share cut
the tokens into groups.
"""

from __future__ import annotations

import hashlib
import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.llm.byte_bpe import SPLIT_PATTERN, token_ids
from tallyframe.llm.words import in_parts
from tallyframe.sources.publish import ensure_checkpoint_dir
from tallyframe.sources.tables import table_path

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of the documents that are counted together, and of the pieces that are aligned at once.
BLOCK, PART = 1 << 22, 1 << 20

# Both tokenizers begin a token at a single space between a letter or digit and another character.
_SAFE_SPACE = re.compile(r"(?<=[^\W_]) (?=[^\s▁])")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, by character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}


class Tokenizers:
    """Both tokenizers with the bytes and the written number of every token."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as file:
            content = json.load(file)
        special = {x["content"] for x in content["added_tokens"]}
        letters = byte_characters()
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding(os.path.basename(byte_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        by_id = {i: token for token, i in ranks.items()}
        self.first_bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
        self.second_bytes = pa.array([
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size()))], pa.binary())
        self.numbers = pa.array(map(str, range(max(len(self.first_bytes), len(self.second_bytes)))))


@lru_cache(maxsize=2)
def load_tokenizers(byte_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(byte_file, piece_file)


def pieces(text: str, size: int = PART) -> Iterator[str]:
    """Cut a text at spaces, which are left out, where both tokenizers begin a token anyway."""
    at = 0
    while len(text) - at > size and (cut := _SAFE_SPACE.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]


def _tokens(lists: list, token_bytes: pa.Array, name: str) -> tuple[pa.Table, pa.Array]:
    """(key, name) of all tokens, the key being piece and end; and their bytes."""
    lists = pa.array(lists, pa.list_(pa.int32()))
    ids, piece = lists.flatten(), pc.list_parent_indices(lists).cast(pa.int64())
    covered = token_bytes.take(ids)
    total = pc.cumulative_sum(pc.binary_length(covered).cast(pa.int64()))
    before = np.r_[0, total.to_numpy()][lists.offsets.to_numpy()]
    end = pc.subtract(total, pa.array(before).take(piece))
    return pa.table({"key": pc.add(pc.shift_left(piece, 40), end), name: ids}), covered


@dataclass
class Aligned:
    """The links of some pieces in order of text: which tokens, and whether the first's and the second's end there."""

    first: pa.Array
    second: pa.Array
    piece: np.ndarray
    first_ends: np.ndarray
    second_ends: np.ndarray

    @cached_property
    def group_ends(self) -> np.ndarray:
        """Row of each group's last link."""
        return np.flatnonzero(self.first_ends & self.second_ends)

    def written_groups(self, numbers: pa.Array, count: int) -> list[str]:
        """For each piece its groups as text: ids joined by commas, sides by a bar, groups by semicolons."""
        sides = []
        for ids, ends in ((self.first, self.first_ends), (self.second, self.second_ends)):
            offsets = np.r_[0, np.cumsum(ends)[self.group_ends]].astype(np.int32)
            sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), numbers.take(ids.filter(pa.array(ends)))), ","))
        groups = pc.binary_join_element_wise(*sides, "|")
        offsets = np.searchsorted(self.piece[self.group_ends], np.arange(count + 1)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), groups), ";").to_pylist()


def align(tokenizers: Tokenizers, texts: list[str]) -> tuple[Aligned, np.ndarray]:
    """Align all tokens of some texts, each taken with a space before it; and which of them both tokenizers reproduce.

    Texts that one of them changes have no links.
    """
    spaced = [" " + text for text in texts]
    first = [np.concatenate([np.array(x, np.int32) for x in token_ids(tokenizers.first, text)]) for text in spaced]
    second = tokenizers.second.encode(texts, num_threads=1)
    same = np.ones(len(texts), bool)
    tables = []
    for name, lists, token_bytes in (("first", first, tokenizers.first_bytes), ("second", second, tokenizers.second_bytes)):
        table, covered = _tokens(lists, token_bytes, name)
        tables.append(table)
        ends = np.cumsum([0, *map(len, lists)])
        joined = memoryview(covered.buffers()[2] or b"")
        at = np.frombuffer(covered.buffers()[1], np.int32, len(covered) + 1)[ends]
        same &= [bytes(joined[a:b]) == text.encode() for a, b, text in zip(at[:-1], at[1:], spaced)]
    if not same.all():
        tables = [x.filter(pa.array(same).take(pc.shift_right(x["key"], 40))) for x in tables]
    links = tables[0].join(tables[1], "key", join_type="full outer", use_threads=False).combine_chunks()
    links = links.take(pc.array_sort_indices(links["key"]))
    first, second = links["first"].combine_chunks(), links["second"].combine_chunks()
    return Aligned(pc.fill_null_backward(first), pc.fill_null_backward(second), links["key"].to_numpy() >> 40,
                   first.is_valid().to_numpy(False), second.is_valid().to_numpy(False)), same


def align_block(tokenizers: Tokenizers, texts: list[str | None]) -> dict[str, list | pa.Array]:
    """What a block of documents contributes: counts and digest of each, its distinct id pairs, and the documents that hold each pair."""
    size = len(texts)
    counts = np.zeros((4, size), np.int64)  # tokens of both sides, groups, links
    digests, intact = [hashlib.sha256() for _ in texts], np.array([bool(x) for x in texts], bool)
    started = [False] * size
    uses = []

    def add(docs: list[int], parts: list[str]) -> None:
        aligned, same = align(tokenizers, parts)
        doc = np.array(docs)
        intact[doc[~same]] = False
        for at, text in zip(docs, aligned.written_groups(tokenizers.numbers, len(parts))):
            digests[at].update((";" * started[at] + text).encode())
            started[at] = True
        own = doc[aligned.piece]
        for line, marks in zip(counts, (aligned.first_ends, aligned.second_ends, aligned.first_ends & aligned.second_ends, None)):
            line += np.bincount(own, marks, size).astype(np.int64)
        pairs = pc.add(pc.shift_left(aligned.first.cast(pa.int64()), 32), aligned.second.cast(pa.int64()))
        uses.append(pa.table({"doc": own, "pair": pairs}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]))

    docs, parts, chars = [], [], 0
    for at, text in enumerate(texts):
        for piece in pieces(text) if text else ():
            if chars + len(piece) > PART and parts:
                add(docs, parts)
                docs, parts, chars = [], [], 0
            docs.append(at)
            parts.append(piece)
            chars += len(piece)
    if parts:
        add(docs, parts)

    empty = pa.table({"doc": pa.array([], pa.int64()), "pair": pa.array([], pa.int64()), "count_all": pa.array([], pa.int64())})
    used = pa.concat_tables([empty, *uses]).group_by(["doc", "pair"], use_threads=False).aggregate([("count_all", "sum")])
    used = used.filter(pa.array(intact).take(used["doc"])).sort_by("doc")
    partial = used.group_by("pair", use_threads=False).aggregate([([], "count_all")])
    counts[:, ~intact] = 0
    return dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts.tolist())) | {
        "groups_sha256": [x.hexdigest() if ok else "" for x, ok in zip(digests, intact)],
        "use_doc": used["doc"].combine_chunks().cast(pa.int32()), "use_links": used["count_all_sum"].combine_chunks(),
        "use_pair": pc.index_in(used["pair"], partial["pair"]).combine_chunks(),
        "pair": partial["pair"].combine_chunks(), "pair_docs": partial["count_all"].combine_chunks()}


LONGS, INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
BLOCK_SCHEMA = pa.schema({
    "block": pa.int64(), "doc_id": LONGS, "n_a": LONGS, "n_b": LONGS, "n_groups": LONGS, "n_links": LONGS, "groups_sha256": pa.list_(pa.string()),
    "use_doc": INTS, "use_links": LONGS, "use_pair": INTS, "pair": LONGS, "pair_docs": LONGS})
#: A block is a row of several megabytes. Parquet buffers a row group whole when it writes, and so does Spark when it reads lists.
BLOCK_FILES = {"compression": "zstd", "parquet.block.row.count.limit": "1"}
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its links are in all documents.

    ``docs`` has columns doc_id and text; others are ignored, and repeated rows count as documents of their own. Columns:
    tokens of both sides (n_a, n_b), groups between shared ends, linked token pairs; the links whose number of
    documents is the highest of their first id's (n_best); the sum of these numbers (count_sum); and a digest
    of all groups. Null and empty texts, and texts that a tokenizer changes, have zeros and an empty digest.

    Texts are encoded once, in blocks of a few megabytes that keep their distinct id pairs. Only these are counted across
    blocks, and each block gets the counts of its own pairs back.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, block = load_tokenizers(byte_file, piece_file), TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for texts in in_parts(batch.column(1), BLOCK):
                found = align_block(tokenizers, texts.to_pylist())
                row = {"block": pa.array([block], pa.int64()), "doc_id": [batch.column(0).slice(at, len(texts)).to_pylist()]}
                row |= {name: [x] for name, x in found.items()}
                yield pa.RecordBatch.from_pydict(row, schema=BLOCK_SCHEMA)
                block, at = block + 1, at + len(texts)

    folder = posixpath.join(spark.sparkContext.getCheckpointDir(), f"alignment_{uuid.uuid4().hex}")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, from_arrow_schema(BLOCK_SCHEMA)).write.options(**BLOCK_FILES).parquet(folder)
    blocks = spark.read.parquet(folder)

    counted = blocks.select(F.inline(F.arrays_zip("pair", "pair_docs"))).groupBy("pair").agg(F.sum("pair_docs").alias("docs"))
    counted = counted.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32))))
    known = blocks.select("block", F.posexplode("pair").alias("at", "pair")).join(counted, "pair").select(F.col("block").alias("of_block"), "at", "docs", "best")

    def finish(blocks: pa.Table, known: pa.Table) -> pa.Table:
        row = {name: blocks[name].combine_chunks().flatten() for name in blocks.column_names if name != "block"}
        docs, best = np.zeros((2, known.num_rows), np.int64)
        docs[known["at"].to_numpy()], best[known["at"].to_numpy()] = known["docs"].to_numpy(), known["best"].to_numpy()
        doc, pair, links = (row[x].to_numpy() for x in ("use_doc", "use_pair", "use_links"))
        n_best, count_sum = np.zeros((2, len(row["doc_id"])), np.int64)
        np.add.at(n_best, doc, links * best[pair])
        np.add.at(count_sum, doc, links * docs[pair])
        return pa.table({**{x: row[x] for x in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
                         "n_best": n_best, "count_sum": count_sum, "groups_sha256": row["groups_sha256"]})

    return blocks.drop("pair", "pair_docs").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(finish, RESULT_SCHEMA)


def document_alignments(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment figures of every document; ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(table_path(root, "documents")), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
