"""CSV output and stage round trips of the raw panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalspark.session import new_run_dir
from vitalspark.sources.csv import read_csv, write_csv
from vitalspark.sources.tables import panel


def csv_sink_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the panel as headered CSV files and read them back with its schema."""
    df = panel(spark, base)
    path = new_run_dir(spark, "panel_csv")
    write_csv(df, path)
    return read_csv(spark, path, schema=df.schema)
