"""Curation jobs: the current row per (country, area, year), late-record
upserts, rule validation with a quarantine table, per-file audits, and the
model table and model comparison built from the curated rows.

Curated and quarantine tables are written as Parquet under the shared
folder (one fresh folder per run) and read back, which also cuts lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import curate as C
from vitalspark.operators import regression as R
from vitalspark.operators.profile import numeric_names
from vitalspark.operators.sizing import broadcast_if_small
from vitalspark.operators.stats import corr_with
from vitalspark.plans import prepare
from vitalspark.plans.models import SPLIT, fitted
from vitalspark.session import new_run_dir
from vitalspark.sources.keyed_table import KeyedTable, buckets_for
from vitalspark.sources.tables import areas, countries, panel

MERGE_CUTOFF = dt.datetime(2010, 1, 1)


def write_table(df: DataFrame, path: str, sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (sorted within files) and read it back."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def dedupe_panel_latest(spark: SparkSession, base: str) -> DataFrame:
    """One current row per natural key, written as the curated table."""
    curated = C.latest_per_key(panel(spark, base))
    return write_table(curated, new_run_dir(spark, "curated_panel"), C.NATURAL_KEY)


def merge_into_curated(spark: SparkSession, rows: DataFrame, cutoff: dt.datetime) -> KeyedTable:
    """Build the curated table from rows received before ``cutoff``, then merge the later rows into it."""
    before = rows.where(F.col("received_at") < F.lit(cutoff))
    later = rows.where(F.col("received_at") >= F.lit(cutoff))
    table = KeyedTable(spark, new_run_dir(spark, "curated_merge"), rows.schema, buckets_for(before.count()))
    table.merge(before)
    table.merge(later)
    return table


def merge_late_records(spark: SparkSession, base: str) -> DataFrame:
    """Curated table of early arrivals with late arrivals merged into it."""
    return merge_into_curated(spark, panel(spark, base), MERGE_CUTOFF).read()


def panel_revision_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each (country, area, year) with the time it was in force, written as a table."""
    rows = panel(spark, base)
    watched = rows.columns[rows.columns.index("status") : rows.columns.index("schooling") + 1]
    return write_table(C.versions(rows, watched), new_run_dir(spark, "revision_history"), C.NATURAL_KEY)


def validate_panel_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (record_id, rule) failures, written as the quarantine table."""
    flagged = C.rule_flags(panel(spark, base), countries(spark, base), areas(spark, base))
    return write_table(C.failures(flagged), new_run_dir(spark, "quarantine"), ("record_id",))


def batch_ingest_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows, records, failing records and arrival span of every uploaded file.

    Rows first collapse to one per (file, record) with a partial aggregate;
    the per-file totals then come from those.
    """
    flagged = C.rule_flags(panel(spark, base), countries(spark, base), areas(spark, base))
    per_record = flagged.groupBy("batch_file", "record_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.max(C.any_failure()).alias("failed"),
        F.min("received_at").alias("lo"),
        F.max("received_at").alias("hi"),
    )
    return per_record.groupBy("batch_file").agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("failed")).alias("n_failed_records"),
        F.min("lo").alias("first_received"),
        F.max("hi").alias("last_received"),
    )


def curated_model_table(spark: SparkSession, base: str, **notes: Column) -> DataFrame:
    """The model-ready table of the curated rows, and ``notes`` taken from their values before any was filled.

    The curated rows are stored without the columns that the model table drops,
    as it reads them twice: for the status codes and for the rows.
    """
    latest = C.latest_per_key(panel(spark, base)).withColumns(notes).drop(*prepare.STAGE1_DROP)
    return prepare.model_table(write_table(latest, new_run_dir(spark, "curated_rows")))


def prepare_curated_model_table(spark: SparkSession, base: str) -> DataFrame:
    """The model-ready table of the curated rows, written and read back."""
    return write_table(curated_model_table(spark, base), new_run_dir(spark, "curated_model_table"))


def compare_models_curated(spark: SparkSession, base: str) -> DataFrame:
    """The four-model comparison over the curated model-ready table."""
    table = prepare_curated_model_table(spark, base)
    rows = (
        table.where(F.col(prepare.STATUS_CODE).isNotNull())
        .withColumn(SPLIT, R.hash_split(F.col("record_id")))
    )
    fits = fitted(rows)
    return R.score_metrics(rows, fits, F.col(SPLIT))


def curated_corr_with_target(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of every column of the curated model table with life expectancy."""
    df = curated_model_table(spark, base)
    return corr_with(df, prepare.LABEL, numeric_names(df, ["record_id"]))


def country_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Stored country texts that are a listed country only after trimming
    outer white space and folding case, with the listed name and row count.

    The panel is reduced to its distinct country texts first (partial
    aggregate); the fixed country list joins on the folded name, as a
    broadcast when its measured size allows.
    """
    used = (
        panel(spark, base)
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    folded = F.lower(F.regexp_replace(F.col("country"), r"^\s+|\s+$", ""))
    listed = broadcast_if_small(
        countries(spark, base).select(
            F.col("country").alias("listed_country"),
            F.lower(F.regexp_replace(F.col("country"), r"^\s+|\s+$", "")).alias("__folded"),
        )
    )
    return (
        used.join(listed, folded == F.col("__folded"))
        .where(F.col("country") != F.col("listed_country"))
        .select("country", "listed_country", "n_rows")
    )
