"""Embedding vectors as whole numbers, so that scores are exact and ties are real."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are counted in steps of 1 / STEPS.
STEPS = 256
#: Components beyond this many steps are held at it, which keeps every score within 64 bits.
MOST_STEPS = 2**20


def whole_vectors(df: DataFrame) -> DataFrame:
    """``df`` with each component x of ``embedding`` as floor(256 x), without rows that have no usable vector.

    Rows go if vec_id or the vector is NULL or a component is NULL, NaN or infinite.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = lambda x: F.least(F.greatest(F.floor(x.cast("double") * STEPS), F.lit(-MOST_STEPS)), F.lit(MOST_STEPS)).cast("int")
    return df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).withColumn("embedding", F.transform("embedding", steps))


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    lists = pa.concat_arrays(lists.chunks)
    lengths = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(lists)), lengths)
    out = np.zeros((len(lists), lengths.max(initial=0)))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
    return out


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """The vectors of each column as rows of a matrix, all of one width; shorter vectors end in zeros."""
    found = [_matrix(c) for c in columns]
    width = max(x.shape[1] for x in found)
    return [np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in found]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``: whole numbers, exact in 64 bits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1])
    if largest < 2**53:  # then doubles hold every partial sum exactly
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


def one_per_id(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Positions of one row for each id, in order of the ids; of several, the one with the greatest vector."""
    order = np.lexsort((*vectors.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    return order[np.append(ids[order][1:] != ids[order][:-1], True)] if len(ids) else order
