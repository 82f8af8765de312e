"""Word and shingle hashes of whole texts, computed on Arrow buffers without building word strings.

Words are runs of bytes other than ASCII white space, with A-Z read as a-z. A word's hash is a
polynomial over its bytes modulo 2**64, taken from one running sum over the text, then scrambled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in chunks of about so many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_values[65:91] = _values[97:123]
_is_word = np.ones(256, bool)
_is_word[[9, 10, 11, 12, 13, 32]] = False
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive texts: text ``first + i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        size = max(length, CHUNK_BYTES + 1)
        table = np.full(size, base & (2**64 - 1), np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:length]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of an Arrow string array; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return bounds, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``limit`` bytes together, one text at least."""
    start, n = 0, len(bounds) - 1
    while start < n:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield start, min(end, n)
        start = min(end, n)


def find_words(text: np.ndarray, at: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of all runs of word bytes; texts start at the offsets ``at``, which also end runs."""
    inside = word_bytes[text]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[:-1][at[:-1] < len(text)]
    begins[edges] = inside[edges]
    edges = at[1:][at[1:] > 0] - 1
    ends[edges] = inside[edges]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every span of bytes, with A-Z read as a-z."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_values[text] * _power_table(_BASE, len(text)), out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(text))
    return scramble((sums[end] - sums[begin]) * inverse[begin])


def hash_words(texts: pa.Array) -> Iterator[Words]:
    """Hash every word of every text, chunk by chunk."""
    offsets, data = text_buffers(texts)
    for a, b in chunks(offsets):
        text, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        begin, end = find_words(text, at, _is_word)
        yield Words(a, np.searchsorted(begin, at), hash_spans(text, begin, end))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive hashes."""
    factors = _power_table(_BASE, size + 1)[1:]
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled += hashes[k:k + len(rolled)] * factors[k]
    return scramble(rolled + np.uint64(size))


def shingle_sets(words: Words, size: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """(text index, sorted distinct shingle hashes) of every text.

    A text with fewer than ``size`` words has its whole sequence as its one shingle; a text without
    words has none.
    """
    factors = _power_table(_BASE, size + 1)[1:]
    h, rolled = words.hashes, windows(words.hashes, size)
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if b - a >= size:
            yield words.first + i, np.unique(rolled[a:b - size + 1])
        elif b > a:
            short = np.sum(h[a:b] * factors[:b - a], dtype=np.uint64) + np.uint64(b - a)
            yield words.first + i, scramble(np.array([short], np.uint64))
        else:
            yield words.first + i, np.zeros(0, np.uint64)
