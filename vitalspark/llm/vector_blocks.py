"""Vectors stored in blocks along a Hilbert curve, with the range of each component per block.

The ranges (a zone map) bound the score of every row of a block without
reading it: a component between ``low`` and ``high`` times an anchor's
component lies between two products that are known beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.hilbert import curve_keys
from vitalspark.llm.stored import stored
from vitalspark.llm.vectors import matrices, products

BLOCK = "block long, low array<int>, high array<int>, first_label int, last_label int, vec_id array<long>, label array<int>, is_anchor array<boolean>, embedding array<array<int>>"
#: Rows of a block, and blocks that one task writes.
BLOCK_ROWS, TASK_BLOCKS = 512, 64
#: Bits of each component that place a row on the curve.
CURVE_BITS = 3


def _with_curve(vectors: DataFrame) -> DataFrame:
    """``vectors`` with the column ``curve``; equal vectors get equal keys."""
    span = vectors.agg(F.min(F.array_min("embedding")).alias("low"), F.max(F.array_max("embedding")).alias("high")).first()
    low, width = span["low"] or 0, (span["high"] or 0) - (span["low"] or 0) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (x,) = matrices(pa.chunked_array([batch["embedding"]]))
            levels = ((x - low) * 2**CURVE_BITS // width).clip(0, 2**CURVE_BITS - 1).astype(np.uint32)
            yield pa.record_batch([*batch.columns, pa.array(curve_keys(levels, CURVE_BITS), pa.binary())], [*batch.schema.names, "curve"])

    return vectors.mapInArrow(add, "vec_id long, label int, is_anchor boolean, embedding array<int>, curve binary")


def _block(number: int, rows: pa.Table) -> pa.RecordBatch:
    (x,) = matrices(rows["embedding"])
    x = x.astype(np.int32)
    label = rows["label"].to_numpy()
    columns = {
        "block": pa.array([number], pa.int64()),
        "low": pa.array([x.min(0)], pa.list_(pa.int32())), "high": pa.array([x.max(0)], pa.list_(pa.int32())),
        "first_label": pa.array([label.min()], pa.int32()), "last_label": pa.array([label.max()], pa.int32()),
        "vec_id": pa.array([rows["vec_id"].to_numpy()], pa.list_(pa.int64())), "label": pa.array([label], pa.list_(pa.int32())),
        "is_anchor": pa.array([rows["is_anchor"].to_pylist()], pa.list_(pa.bool_())),
        "embedding": pa.array([list(x)], pa.list_(pa.list_(pa.int32()))),
    }
    return pa.record_batch(list(columns.values()), list(columns))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows as blocks; copies of a row, which follow each other, go in once."""
    number, waiting, last = TaskContext.get().partitionId() << 32, None, None
    for batch in batches:
        if not len(batch):
            continue
        ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        first = np.append(last != (ids[0], labels[0]), (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]))
        last = (ids[-1], labels[-1])
        fresh = pa.Table.from_batches([batch]).filter(pa.array(first))
        waiting = pa.concat_tables([waiting, fresh]) if waiting else fresh
        while len(waiting) >= BLOCK_ROWS:
            yield _block(number, waiting[:BLOCK_ROWS])
            number, waiting = number + 1, waiting[BLOCK_ROWS:]
    if waiting:
        yield _block(number, waiting)


def blocks_along_curve(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, label, is_anchor, whole-number embedding) as a stored table of blocks.

    Rows are ordered by label, then along the curve, then by id, so a label or
    a vector that very many rows share is spread over many tasks.
    """
    parts = ceil(vectors.count() / (BLOCK_ROWS * TASK_BLOCKS)) or 1
    order = ("label", "curve", "vec_id")
    rows = _with_curve(vectors).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return stored(rows.mapInArrow(_cut, BLOCK), "vector-blocks")


def score_range(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with a row of each block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)
