"""Words and word shingles of Arrow text columns as 64-bit hashes.

Texts are read as the UTF-8 bytes that Arrow holds, so no Python string is made
per word. A word is a run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Equal words have equal hashes everywhere;
different ones share a hash with a chance of about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Hashes of the words of several texts; those of text i lie from first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut ``batch`` into runs of whole rows with about ``limit`` bytes of text.

    Gives the rows, the bytes of their texts (NULL: none) and the bounds of each text.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at), data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


def hash_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """The words of the texts that ``bounds`` cuts out of ``data``; ``lower`` folds A to Z."""
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(bounds), np.int64))
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)  # a text ends before each of these places
    cut[bounds] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, bounds)
    if not len(start):
        return Words(np.empty(0, np.uint64), first)
    size = end - start
    begins = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(begins, size)
    powers = np.full(int(size.max()), _BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    letters = data[inside]
    terms = _BYTE_CODES[_LOWER[letters] if lower else letters] * powers[place]
    return Words(mix(np.add.reduceat(terms, begins)), first)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> Words:
    """Hashes of every run of ``size`` words within a text; a shorter text with words gives one run of them all."""
    n = np.diff(words.first)
    count = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    first = np.concatenate(([0], np.cumsum(count)))
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    length = np.repeat(np.minimum(n, size), count)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    total = np.zeros(len(start), np.uint64)
    for k in range(size):
        total = total * _BASE + np.where(k < length, padded[start + k], np.uint64(k + 1))
    return Words(mix(total), first)
