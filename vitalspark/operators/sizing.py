"""Broadcast joins whose small side is measured, not assumed.

A broadcast hint ships the whole side to every executor, so it is only safe
for a side whose size is known. ``broadcast_if_small`` counts at most
``max_rows + 1`` rows of the side and hints the broadcast only when it fits;
a larger side is returned unhinted and joins by shuffle, where adaptive
execution splits skewed partitions. Sides that are themselves the result of
an aggregate are materialised first with ``materialized`` so the count does
not repeat their scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import new_run_dir, shared_dir

# Largest side, in rows, that is broadcast: a dictionary or reference list of
# this many short rows is a few megabytes on every executor.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` with a broadcast hint when it has at most ``max_rows`` rows."""
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side


def in_small_parts(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` dealt evenly over partitions of about ``max_rows`` rows at most.

    Files are cut by their compressed size, so that a task may get millions of
    rows from well compressed ones; this is for rows that are then kept unpacked
    in memory. A table of ``max_rows`` rows or fewer is returned as it is.
    """
    n = df.count()
    return df.repartition(max(-(-n // max_rows), df.sparkSession.sparkContext.defaultParallelism)) if n > max_rows else df


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    The result reads back from reliable storage, so it survives lost
    executors and its lineage no longer reaches the source scan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def compacted(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, like ``materialized``, but written as Parquet: for wide rows that take much room."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
