"""Packing documents into training sequences of several context sizes, without padding but at the ends.

Whole windows of the largest size are cut off long documents. What is left of a document goes
to the smallest tier that holds it. Tiers are packed from the largest down: each piece opens a
window of its tier, whose gap is filled from shorter tiers. Sequences of a tier are dealt into
steps of equal token counts, so that all steps of a training run cost the same; only the last step of
each tier in an input partition may be shorter.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tallyframe.llm.byte_bpe import safe_pieces
from tallyframe.sources.tables import table_path

TIERS = (512, 1024, 2048, 4096)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Tokens of one step, for every tier.
STEP_TOKENS = 1 << 17
#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 1 << 20


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never merges across white space.

    Words recur, so each distinct one is encoded once while it stays in the bounded store.
    """

    def __init__(self, path: str, limit: int = 1_200_000):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        parts, new = {}, set()
        for word in words:
            if word.isascii() and word.isalpha():
                core, tail = word.lower(), ""
            else:
                core = word.rstrip(".,")
                if not core or not core[-1].isalpha():
                    core = word
                tail = word[len(core):]
                core = core.lower() if core.isascii() and "<|" not in core else core
            new.add(core)
            if tail:
                new.add(tail)
            if core != word:
                parts[word] = core, tail
        new.difference_update(self.known)
        plain = [x for x in new if x.isascii() and x.isalpha()]
        for first in range(0, len(plain), 2000):  # one call for many words is faster; their last tokens part them
            some = plain[first:first + 2000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends, packed = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist(), ids.tobytes()
            self.known.update((word, packed[a:b]) for word, a, b in zip(some, [0, *ends], ends))
        others = list(new.difference(plain))
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((word, np.array(x.ids, "<u4").tobytes()) for word, x in zip(others, encoded))
        self.known[""] = b""
        self.known.update((word, self.known[core] + self.known[tail]) for word, (core, tail) in parts.items())

    def _encode_short(self, texts: list[str]) -> list[bytes]:
        # The tokenizer ignores case, but for its special tokens; bytes lower ASCII letters only, and fast.
        texts = [text if "<|" in text else text.encode().lower().decode() for text in texts]
        # White space to Python, not to the tokenizer: such texts are encoded whole.
        split = [None if any(x in text for x in "\x1c\x1d\x1e\x1f") else text.split() for text in texts]
        words = set().union(*filter(None, split))
        missing = words.difference(self.known)
        if missing:
            if len(self.known) > self.limit:
                self.known.clear()
                missing = words
            self._learn(missing)
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if own is None
                else b"".join(map(self.known.__getitem__, own)) for text, own in zip(texts, split)]

    def encode(self, text: str) -> bytes:
        """Token ids as packed little-endian 32-bit integers."""
        return b"".join(self._encode_short([piece])[0] for piece in safe_pieces(text))

    def encode_all(self, texts: Iterable[str], size: int = 1 << 20) -> Iterator[bytes]:
        """``encode`` for each text in order; the new words of ``size`` characters of short texts are learned together."""
        group, chars = [], 0
        for text in texts:
            if chars + len(text) > size:
                yield from self._encode_short(group)
                group, chars = [], 0
            if len(text) > size:
                yield self.encode(text)
            else:
                group.append(text)
                chars += len(text)
        yield from self._encode_short(group)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks of an executor already use its cores
    return WordEncoder(path)


class Packer:
    """Packs the documents of one task; ``out`` holds finished pieces (document, start, ids, total, sequence, offset, tier, step)."""

    def __init__(self, first_id: int):
        self.first_id = first_id
        self.pools = {tier: [] for tier in TIERS}
        self.pooled = 0
        self.sequences = 0
        self.in_tier = defaultdict(int)
        self.steps: dict[tuple[int, int], int] = {}
        self.out: list[tuple] = []

    def add(self, doc: int, ids: np.ndarray) -> None:
        whole = len(ids) // TIERS[-1] * TIERS[-1]
        for start in range(0, whole, TIERS[-1]):
            self._close([(doc, start, ids[start:start + TIERS[-1]], len(ids))], TIERS[-1])
        if whole < len(ids):
            self._pool((doc, whole, ids[whole:], len(ids)))

    def _pool(self, piece: tuple) -> None:
        self.pools[next(t for t in TIERS if t >= len(piece[2]))].append(piece)
        self.pooled += len(piece[2])

    def _take(self, room: int) -> tuple | None:
        """The next piece for a gap: a whole one of the largest tier that fits, else one cut to the gap."""
        for fits in (True, False):
            for tier in reversed(TIERS):
                if self.pools[tier] and (len(self.pools[tier][-1][2]) <= room) == fits:
                    doc, start, ids, total = self.pools[tier].pop()
                    self.pooled -= len(ids)
                    if not fits:
                        self._pool((doc, start + room, ids[room:], total))
                    return doc, start, ids[:room], total
        return None

    def _close(self, pieces: list[tuple], tier: int) -> None:
        """Number a sequence and put it into the open step of its tier."""
        group = (tier, self.in_tier[tier] // (STEP_TOKENS // tier))
        self.in_tier[tier] += 1
        step = self.steps.setdefault(group, len(self.steps))
        offset = 0
        for doc, start, ids, total in pieces:
            self.out.append((doc, start, ids, total, self.first_id + self.sequences, offset, tier, self.first_id + step))
            offset += len(ids)
        self.sequences += 1

    def pack(self, last: bool = False) -> None:
        """Pack what is pooled into full windows; less than one window stays for later, or is closed short if ``last``."""
        for tier in reversed(TIERS):
            while self.pools[tier] and self.pooled >= tier:
                pieces, room = [], tier
                while room:
                    piece = self.pools[tier].pop() if not pieces else None
                    if piece:
                        self.pooled -= len(piece[2])
                    piece = piece or self._take(room)
                    pieces.append(piece)
                    room -= len(piece[2])
                self._close(pieces, tier)
        if last and self.pooled:
            for tier in reversed(TIERS):
                while self.pooled >= tier:
                    self._close(self._fill(tier), tier)
            if self.pooled:
                self._close(self._fill(self.pooled), TIERS[-1])

    def _fill(self, room: int) -> list[tuple]:
        pieces = []
        while room:
            pieces.append(self._take(room))
            room -= len(pieces[-1][2])
        return pieces


def pack_sequences(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its ids (packed 32-bit integers) and its place in a sequence.

    Columns: id, start, length, tokens, doc_tokens, sequence_id, offset, tier, step_id.
    Every document ends with ``end_id``; a null, empty or blank text is that id alone. Repeated
    rows are packed as often as they occur; other columns are ignored.

    Each input partition is packed on its own, without a shuffle, and leaves at most one short
    sequence. A lost task that runs again gives the same sequences, provided that its
    partition has the same rows in the same order, as partitions of stored files do.
    """
    schema = (f"`{id_col}` long, start long, length long, tokens binary, doc_tokens long, "
              "sequence_id long, offset long, tier int, step_id long")

    def rows(packer: Packer) -> pa.RecordBatch:
        doc, start, ids, total, sequence, offset, tier, step = zip(*packer.out)
        packer.out = []
        columns = [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
                   pa.array([x.tobytes() for x in ids], pa.binary()), *(pa.array(x, pa.int64()) for x in (total, sequence, offset)),
                   pa.array(tier, pa.int32()), pa.array(step, pa.int64())]
        return pa.RecordBatch.from_arrays(
            columns, [id_col, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "tier", "step_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = load_encoder(tokenizer_file), Packer(TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(texts)):
                packer.add(doc, np.frombuffer(ids + end, "<u4"))
                if packer.pooled >= POOL_TOKENS:
                    packer.pack()
                if len(packer.out) >= 2000:
                    yield rows(packer)
        packer.pack(last=True)
        if packer.out:
            yield rows(packer)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_sequences(spark.read.parquet(table_path(root, "documents")), path)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "tier", "step_id")
