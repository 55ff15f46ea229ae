"""Token alignment against a plain comparison of all token ranges. All texts are made up for the tests."""

import glob
import hashlib
import os
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyframe.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]
TEXTS = [
    None, "", " ", "plain words, with some words repeated", "plain words, with some words repeated", "tab\tand\n\nlines  \r\n",
    "Grüße, naïve 日本語 👩‍👩‍👧 ﬁ １", "<|endoftext|> </s> <0x41> <unk>", "a▁b is changed by one tokenizer", "x" * 3000, "\x00\x1c",
    "word " * 700 + "  end", "Ein Satz 12 mit 3456 Zahlen. " * 40,
]


@pytest.fixture(scope="module")
def expected():
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    links, rows = {}, {}
    for i, text in enumerate(TEXTS):
        if not text:
            continue
        encoded = first.encode(" " + text, add_special_tokens=False)
        sides, joined = [], b""
        sizes = [(x, len(token)) for x, token in zip(encoded.ids, encoded.tokens)]
        pieces = [(x, second.id_to_piece(x)) for x in second.encode(text)]
        pieces = [(x, bytes([int(p[3:5], 16)]) if second.is_byte(x) else p.replace("▁", " ").encode()) for x, p in pieces]
        if b"".join(p for _, p in pieces) != (" " + text).encode():
            continue
        for side in (sizes, [(x, len(p)) for x, p in pieces]):
            at, ranges = 0, []
            for token, size in side:
                ranges.append((token, at, at + size))
                at += size
            sides.append(ranges)
        shared = sorted({x[2] for x in sides[0]} & {x[2] for x in sides[1]})
        groups = ["|".join(",".join(str(t) for t, _, end in side if low < end <= high) for side in sides) for low, high in zip([0, *shared], shared)]
        links[i] = [(a, b) for a, start, end in sides[0] for b, low, high in sides[1] if max(start, low) < min(end, high)]
        rows[i] = len(sides[0]), len(sides[1]), len(shared), len(links[i]), hashlib.sha256(";".join(groups).encode()).hexdigest()
    documents, highest = Counter(x for own in links.values() for x in set(own)), defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    return {i: (*rows[i][:4], sum(documents[x] == highest[x[0]] for x in links[i]), sum(documents[x] for x in links[i]), rows[i][4])
            if i in rows else (0, 0, 0, 0, 0, 0, "") for i in range(len(TEXTS))}


def test_alignment_of_odd_texts(spark, expected):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_best int").repartition(3)
    found = token_alignment.align_tokenizers(docs, *FILES).collect()
    assert {x[0]: tuple(x[1:]) for x in found} == expected
    assert len(found) == len(TEXTS)


def test_long_texts_are_aligned_in_pieces(monkeypatch, expected):
    monkeypatch.setattr(token_alignment, "PART", 100)
    monkeypatch.setattr(token_alignment.pieces, "__defaults__", (100,))
    assert len(list(token_alignment.pieces(TEXTS[11]))) > 30
    found = token_alignment.align_block(token_alignment.load_tokenizers(*FILES), TEXTS)
    for name, column in zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), (0, 1, 2, 3, 6)):
        assert found[name] == [expected[i][column] for i in range(len(TEXTS))]


def test_memory_does_not_grow_with_the_blocks_of_a_task(spark, monkeypatch, expected):
    """Parquet row groups are written and read whole, so each holds one block."""
    monkeypatch.setattr(token_alignment, "BLOCK", 1000)
    folder = urlparse(spark.sparkContext.getCheckpointDir() or "").path
    before = set(glob.glob(f"{folder}/alignment_*"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    found = token_alignment.align_tokenizers(docs, *FILES).collect()
    assert {x[0]: tuple(x[1:]) for x in found} == expected
    [blocks] = set(glob.glob(f"{urlparse(spark.sparkContext.getCheckpointDir()).path}/alignment_*")) - before
    [file] = glob.glob(f"{blocks}/*.parquet")
    written = pq.ParquetFile(file).metadata
    assert written.num_row_groups == written.num_rows > 3


def test_no_documents(spark):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
