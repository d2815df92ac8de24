"""Compact bytes for arrays of numbers and words that cross a shuffle.

The bytes of a number column are stored by significance, which compresses far
better than whole numbers do.
"""

from __future__ import annotations

import json

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """``values`` (any fixed-width type) compressed; ``unpack`` needs the same type."""
    values = np.ascontiguousarray(values)
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 3) if len(values) else b""


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The array that ``pack`` was given."""
    if not data:
        return np.empty(0, dtype)
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def pack_words(words: list[str]) -> bytes:
    """A list of strings compressed."""
    return zstandard.compress(json.dumps(words, ensure_ascii=False).encode(), 3)


def unpack_words(data: bytes) -> list[str]:
    """The list that ``pack_words`` was given."""
    return json.loads(zstandard.decompress(data))
