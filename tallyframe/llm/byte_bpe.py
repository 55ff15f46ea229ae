"""Byte-level BPE encoding and decoding of text columns with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyframe.sources.tables import table_path

#: The split pattern that belongs to the rank files; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE = 1 << 17

# No match of the pattern runs from a letter or digit on into white space.
_SAFE_CUT = re.compile(r"[^\W_](?=[ \n])")
# White space in runs so long that the pattern's look-ahead could overflow the stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def safe_pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Cut a text into pieces of about ``size`` characters, only where the split pattern must break anyway."""
    at = 0
    while len(text) - at > size and (cut := _SAFE_CUT.search(text, at + size)):
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


@lru_cache(maxsize=4)
def load_ranks(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file (lines of base64 token and rank), without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> Iterator[list[int]]:
    """Token ids of a whole text, piece by piece."""
    for piece in safe_pieces(text):
        at = 0
        for run in _LONG_SPACE.finditer(piece):
            end = run.end() - (run.end() < len(piece))  # the last character belongs to what follows, if anything does
            yield encoding.encode_ordinary(piece[at:run.start()])
            yield encoding._encode_single_piece(piece[run.start():end])
            at = end
        yield encoding.encode_ordinary(piece[at:])


def encode(text: Column, rank_file: str) -> Column:
    """Token ids of each whole text; a null or empty text has none. The file must be on every executor."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        encoding = load_ranks(rank_file)
        ids, ends = [], [0]
        for text in texts:
            own = [np.array(x, np.int32) for x in token_ids(encoding, text.as_py() or "")]
            ids += own
            ends.append(ends[-1] + sum(map(len, own)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids or [np.empty(0, np.int32)])))

    return run.asNondeterministic()(text)  # else a plan that uses the ids twice encodes twice


def decode(ids: Column, rank_file: str) -> Column:
    """The raw bytes that token ids stand for; they need not be valid UTF-8. Null ids give empty bytes."""

    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        encoding = load_ranks(rank_file)
        return pa.array([encoding.decode_bytes(own.values.to_pylist() if own.is_valid else []) for own in lists], pa.binary())

    return run(ids)


def digests(text: Column, rank_file: str) -> Column:
    """Struct of n_tokens, ids_sha256 (of the decimal ids, joined by commas) and decoded_sha256 (of the bytes they stand for).

    Works through one piece of a text at a time and keeps no ids, so its memory doesn't grow with the texts.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(texts: pa.Array) -> pa.Array:
        encoding, rows = load_ranks(rank_file), []
        for text in texts:
            count, written, decoded = 0, hashlib.sha256(), hashlib.sha256()
            for ids in token_ids(encoding, text.as_py() or ""):
                if ids:
                    written.update(("," * (count > 0) + ",".join(map(str, ids))).encode())
                    decoded.update(encoding.decode_bytes(ids))
                    count += len(ids)
            rows.append((count, written.hexdigest(), decoded.hexdigest()))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return run(text)


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and give the length and digests of both.

    Equal texts give equal digests, so a later run can be compared without storing the ids.
    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = spark.read.parquet(table_path(root, "documents"))
    return docs.select("doc_id", digests(F.col("text"), rank_file).alias("digests")).select("doc_id", "digests.*")
