"""Typed ingestion of delivered CSV files with a quarantine for bad records.

The files are parsed once with the declared schema (never inferred). Every
record that does not fit (wrong field count, unparsable value) keeps its
raw text and file name. The parse is written in a single job partitioned
by outcome, so the accepted rows and the quarantine come from one pass
over the text: ``<out>/outcome=accepted`` and ``<out>/outcome=quarantine``.
Output paths are fresh per run, so a rerun over the same files yields the
same table in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark.sources.csv import read_csv_with_quarantine

OUTCOME = "outcome"


def ingest_csv(spark: SparkSession, src: str, schema: StructType, out: str) -> DataFrame:
    """Parse CSV files under ``src`` into a typed table at ``out``; return it.

    Quarantined records are at ``quarantine(spark, out)``.
    """
    parsed = read_csv_with_quarantine(spark, src, schema)
    tagged = parsed.withColumn(
        OUTCOME, F.when(F.col("_raw_record").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    )
    tagged.write.mode("errorifexists").partitionBy(OUTCOME).parquet(out)
    return accepted(spark, out, schema)


def accepted(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The typed table of records that fit the schema."""
    df = spark.read.parquet(out).where(F.col(OUTCOME) == "accepted")
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Records that did not fit: ``_source_file`` and ``_raw_record``."""
    df = spark.read.parquet(out).where(F.col(OUTCOME) == "quarantine")
    return df.select("_source_file", "_raw_record")
