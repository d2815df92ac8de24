"""Reading the indicator tables.

Every table is a Parquet dataset named after the table inside a base
folder (``<base>/<name>.parquet``). Reading is lazy; column pruning and
filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PANEL = "indicator_panel"
AREAS = "area_registry"
COUNTRIES = "countries"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def panel(spark: SparkSession, base: str) -> DataFrame:
    """Raw indicator returns, one row per received record."""
    return table(spark, base, PANEL)


def areas(spark: SparkSession, base: str) -> DataFrame:
    """The registry of sub-national areas."""
    return table(spark, base, AREAS)


def countries(spark: SparkSession, base: str) -> DataFrame:
    """The list of countries with their status and region."""
    return table(spark, base, COUNTRIES)
