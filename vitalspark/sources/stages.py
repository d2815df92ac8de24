"""Saved intermediate stages.

A stage is written as Parquet into ``<root>/<name>/attempt-<id>``. Spark's
file committer drops a ``_SUCCESS`` marker only when the whole write has
committed, so an attempt without it is a partial write and counts as absent.
Attempts are never overwritten or deleted: a restarted job simply writes a
new attempt, which makes stage writes safe to repeat after executor or
driver loss. Reading a stage back also cuts the query lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitalspark.session import list_dirs, path_exists

INDEX_COLUMN = "_c0"


def write_stage(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new attempt of stage ``name``; return its folder."""
    path = f"{root.rstrip('/')}/{name}/attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def complete_attempt(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of a fully committed attempt of stage ``name``, or None."""
    for attempt in reversed(list_dirs(spark, f"{root.rstrip('/')}/{name}")):
        if path_exists(spark, f"{attempt}/_SUCCESS"):
            return attempt
    return None


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Reload a stage folder, dropping an unnamed row-index column if present."""
    df = spark.read.parquet(path)
    if INDEX_COLUMN in df.columns:
        df = df.drop(INDEX_COLUMN)
    return df


def stage_roundtrip(df: DataFrame, root: str, name: str = "stage") -> DataFrame:
    """Save ``df`` as a stage and return it reloaded, without any ``_c0``."""
    return read_stage(df.sparkSession, write_stage(df, root, name))
