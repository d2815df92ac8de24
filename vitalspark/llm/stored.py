"""Intermediate tables in the shared folder of the cluster.

A stored table survives lost executors, is read from wherever a task runs, and
cuts the plan that led to it, which keeps the plans of iterative jobs short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitalspark.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet into a fresh folder named after ``name`` and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
