"""Profiling jobs over the raw indicator panel.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame. They read the whole panel, repeats included, and leave the
rows in Spark; the results are small summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import clean_amount, log_transform, nan_to_null
from vitalspark.operators import profile as P
from vitalspark.operators.clean import fill_missing
from vitalspark.sources.tables import panel

LABEL = "life_expectancy"
YEAR = "year"


def table_shape(spark: SparkSession, base: str) -> DataFrame:
    """Rows and columns of the raw panel."""
    return P.table_shape(panel(spark, base))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Position, type and present/missing counts of every panel column."""
    return P.column_profile(panel(spark, base))


def describe_columns(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each panel column."""
    return P.describe_columns(panel(spark, base))


def missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the panel without population."""
    return P.missing_counts(panel(spark, base).drop("population"))


def missing_counts_after_fill(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column once numeric columns are zero-filled."""
    return P.missing_counts(fill_missing(panel(spark, base).drop("population"), 0))


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stored country and status texts."""
    return P.distinct_values(panel(spark, base), ["country", "status"])


def value_counts_country(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows per country text."""
    return P.value_counts(panel(spark, base), "country")


def value_counts_status(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows per status text."""
    return P.value_counts(panel(spark, base), "status")


def period_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Rows per year, flagging years with at least 150 rows."""
    return P.period_coverage(panel(spark, base), YEAR, 150)


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """The 20 stored rows with the smallest record id."""
    return P.head_rows(panel(spark, base), ["record_id"], 20)


def histogram_life_expectancy(spark: SparkSession, base: str) -> DataFrame:
    """Ten bins of zero-filled life expectancy."""
    return P.histogram(panel(spark, base), P.filled(LABEL))


def histogram_log_life(spark: SparkSession, base: str) -> DataFrame:
    """Ten bins of ln(1 + zero-filled life expectancy)."""
    return P.histogram(panel(spark, base), log_transform(P.filled(LABEL)))


def histogram_year(spark: SparkSession, base: str) -> DataFrame:
    """Ten bins of the reporting year; NULL years are not counted."""
    return P.histogram(panel(spark, base), F.col(YEAR))


def global_stats(spark: SparkSession, base: str) -> DataFrame:
    """Overall zero-filled mean life expectancy and the year range."""
    return panel(spark, base).agg(
        F.avg(P.filled(LABEL)).alias("mean_life"),
        F.min(YEAR).alias("min_year"),
        F.max(YEAR).alias("max_year"),
    )


def country_year_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean life expectancy per stored country text and year."""
    return P.group_mean(panel(spark, base), ["country", YEAR], LABEL)


def year_status_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean life expectancy per year and canonical status."""
    df = panel(spark, base).where(
        F.col("status").isin("Developed", "Developing") & F.col(YEAR).isNotNull()
    )
    return P.group_mean(df, [YEAR, "status"], LABEL).drop("n_rows")


def period_trend(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled mean life expectancy per year beside the overall mean."""
    return P.period_trend(panel(spark, base), YEAR, LABEL)


def indicator_yearly_trends(spark: SparkSession, base: str) -> DataFrame:
    """Mean of every indicator per year beside its overall mean, the money text read as an amount."""
    df = panel(spark, base)
    measures = {f.name: nan_to_null(f.name, f.dataType) for f in df.schema.fields if f.dataType.typeName() in ("integer", "double") and f.name != YEAR}
    return P.measure_trends(df, YEAR, measures | {"gdp": clean_amount("gdp")})
