"""Cleaning and preparation jobs over the raw panel.

Row-level jobs are single projections over the scan (no shuffle); the
dictionary jobs shuffle only the distinct category values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import DECIMAL_PATTERN, clean_amount, log_transform, strip_symbols, trim_space
from vitalspark.operators.clean import encode_labels, fill_missing, fit_labels, numeric_column_table
from vitalspark.plans import prepare
from vitalspark.session import new_run_dir
from vitalspark.sources.tables import panel


def select_numeric_columns(spark: SparkSession, base: str) -> DataFrame:
    """The panel's numeric columns by declared type, with position and type."""
    return numeric_column_table(panel(spark, base))


def fill_missing_zero(spark: SparkSession, base: str) -> DataFrame:
    """The panel with NULL and NaN turned to 0 in every numeric column."""
    return fill_missing(panel(spark, base), 0)


def clean_gdp_amount(spark: SparkSession, base: str) -> DataFrame:
    """The money text beside its non-negative 32-bit integer value."""
    return panel(spark, base).select("record_id", "gdp", clean_amount("gdp").alias("gdp_clean"))


def log_transform_target(spark: SparkSession, base: str) -> DataFrame:
    """ln(1 + life expectancy) beside the stored value, without filling."""
    return panel(spark, base).select(
        "record_id", prepare.LABEL, log_transform(prepare.LABEL).alias(prepare.LOG_LABEL)
    )


def label_encode_country(spark: SparkSession, base: str) -> DataFrame:
    """The country dictionary: dense codes in code-point order, with row counts."""
    df = panel(spark, base)
    counts = df.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))
    codes = fit_labels(counts, "country", "code")
    return codes.join(counts, "country").select("country", "code", "n_rows")


def label_encode_status(spark: SparkSession, base: str) -> DataFrame:
    """Every row's status beside its dense code."""
    df = panel(spark, base).select("record_id", "status")
    return encode_labels(df, "status", fit_labels(df, "status", "status_code"), "status_code")


def gdp_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    """Distinct money texts that do not clean, with the reason and row count."""
    df = panel(spark, base).where(F.col("gdp").isNotNull())
    text = trim_space(strip_symbols("gdp"))
    number = text.rlike(DECIMAL_PATTERN)
    reason = F.when(number, F.lit("too_large")).otherwise(F.lit("not_a_number"))
    # The reason is a function of the text, so grouping by both keeps one row per text.
    return (
        df.where(clean_amount("gdp").isNull())
        .groupBy("gdp", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def prepare_model_table(spark: SparkSession, base: str) -> DataFrame:
    """The model-ready table, written stage by stage to the shared folder."""
    root = new_run_dir(spark, "prepare_model_table")
    return prepare.prepare_model_table(panel(spark, base), root)

