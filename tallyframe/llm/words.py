"""Fast hashing of the words and word shingles of whole texts, shared by the text operators.

A word is a run of bytes that are not ASCII white space; A-Z count as a-z. Hashes depend on
the word alone, so they are equal across tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\x0b\x0c\r"
#: All ASCII characters but letters: words are then runs of letters, accented ones included.
NON_LETTERS = bytes(x for x in range(128) if not chr(x).isalpha())


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base, powers of its inverse modulo 2^64, and the lower-cased value of each byte."""
    inverse = pow(BASE, -1, 1 << 64)
    powers, inverses = (np.cumprod(np.r_[np.uint64(1), np.full(SLICE - 1, b, np.uint64)]) for b in (BASE, inverse))
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += 32
    return powers, inverses, lower + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (one-to-one), so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_buffer(data: np.ndarray, separators: bytes, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start of every word of one byte buffer, worked through in slices of bounded size."""
    powers, inverses, lower = _tables()
    is_space = np.zeros(256, bool)
    is_space[list(separators)] = True
    hashes, starts, at = [], [], 0
    while at < len(data):
        part = data[at:at + SLICE]
        gaps = is_space[part]
        if at + SLICE < len(data):
            last = len(part) - int(np.argmax(gaps[::-1])) if gaps.any() else 0
            if not last:  # one word fills the slice: hash its pieces by a plain loop
                end = at + SLICE
                value = 0
                while end < len(data) and not is_space[data[end]]:
                    end += 1
                for cut in range(at, end, SLICE):
                    piece = data[cut:min(cut + SLICE, end)]
                    value = (value * 31 + int((lower[piece] * powers[:len(piece)]).sum(dtype=np.uint64))) % (1 << 64)
                hashes.append(np.full((1, 1 + len(stems)), value, np.uint64))
                starts.append(np.array([at]))
                at = end
                continue
            part, gaps = part[:last], gaps[:last]
        edge = np.diff(np.r_[True, gaps, True].astype(np.int8))
        begin, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        total = np.r_[np.uint64(0), np.cumsum(lower[part] * powers[:len(part)], dtype=np.uint64)]
        ends = [end, *(np.minimum(end, begin + stem) for stem in stems)]
        hashes.append(np.stack([(total[x] - total[begin]) * inverses[begin] for x in ends], axis=1))
        starts.append(begin + at)
        at += len(part)
    if not hashes:
        return np.empty((0, 1 + len(stems)), np.uint64), np.empty(0, np.int64)
    return mix(np.concatenate(hashes)), np.concatenate(starts)


def in_parts(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """A batch of texts in slices of about ``size`` bytes, at least one: hashes take many times a text's memory."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // size
    cuts = (np.flatnonzero(np.diff(part)) + 1).tolist()
    for first, last in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts.slice(first, last - first)


def hash_words(texts: pa.Array, separators: bytes = SPACES, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of text i are hashes[bounds[i]:bounds[i + 1]]; a null has none.

    With ``stems``, each word has a row of hashes: its own and those of its first so many bytes.
    """
    raw = [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]
    hashes, starts = _hash_buffer(np.frombuffer(b"\n".join(raw), np.uint8), separators, stems)
    begin = np.cumsum(np.r_[0, [len(x) + 1 for x in raw]])
    return hashes if stems else hashes[:, 0], np.searchsorted(starts, begin)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): sorted distinct hashes of each text's runs of `words` words.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    hashes, bounds = hash_words(texts)
    odd = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        own = hashes[first:last]
        count = max(len(own) - words + 1, min(len(own), 1))
        runs = np.zeros(count, np.uint64)
        for i in range(min(words, len(own))):
            runs += own[i:i + count] * odd[i]
        sets.append(np.unique(mix(runs)))
    sizes = np.cumsum([0, *map(len, sets)])
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), sizes
