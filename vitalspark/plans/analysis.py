"""Analysis jobs: correlations, trends, quantiles, coverage and data-quality
reports over the raw panel and the model-ready table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.operators import profile as P
from vitalspark.operators import stats as S
from vitalspark.operators.bootstrap import bootstrap_mean_ci
from vitalspark.operators.profile import filled, numeric_names
from vitalspark.operators.sizing import broadcast_if_small
from vitalspark.plans.prepare import FEATURES, LABEL, LOG_LABEL, model_table
from vitalspark.sources.tables import areas, countries, panel

YEAR = "year"
KEY = ["country", "area_code", "year"]
FIRST_YEAR, LAST_YEAR = 2000, 2015


def corr_pair_schooling_life(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of schooling with life expectancy over raw rows."""
    return S.corr_pair(panel(spark, base), "schooling", LABEL)


def corr_with_target(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of every model-table column with life expectancy."""
    df = model_table(panel(spark, base))
    return S.corr_with(df, LABEL, numeric_names(df, ["record_id"]))


def corr_with_log_target(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of every model-table column with the log target."""
    df = model_table(panel(spark, base))
    return S.corr_with(df, LOG_LABEL, numeric_names(df, ["record_id"]))


def corr_matrix(spark: SparkSession, base: str) -> DataFrame:
    """All-pairs correlation of the raw numeric columns, pairwise complete."""
    df = panel(spark, base)
    return S.corr_matrix(df, numeric_names(df, ["record_id"]))


def corr_with_target_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of each raw indicator with life expectancy within each status."""
    df = panel(spark, base)
    return S.corr_with(df, LABEL, numeric_names(df, ["record_id", LABEL]), keys=["status"])


def approx_life_quantiles_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of life expectancy per year."""
    df = panel(spark, base)
    return S.approx_quantiles(df, YEAR, S.present(df, LABEL), [0.1, 0.5, 0.9], ["p10", "p50", "p90"])


def approx_distinct_areas_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Rows and an estimate of distinct reporting areas per country."""
    return S.approx_distinct(panel(spark, base), "country", "area_code", "n_areas_est")


def per_country_life_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares yearly trend of life expectancy per country."""
    df = panel(spark, base).where(F.col("country").isNotNull())
    return S.linear_trend(df, "country", LABEL, YEAR)


def group_mean_ci(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled mean life expectancy per year with a 95% bootstrap interval."""
    return bootstrap_mean_ci(panel(spark, base), YEAR, filled(LABEL))


def pair_density(spark: SparkSession, base: str) -> DataFrame:
    """Joint 10x10 bin counts of every pair of model columns."""
    df = model_table(panel(spark, base))
    return S.pair_density(df, FEATURES + [LABEL, LOG_LABEL])


def country_year_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Listed country-years in 2000-2015 with no record at all.

    The expected grid is each listed country with its sixteen years
    (exploded from a sequence); the panel side is reduced to its distinct
    (country, year) pairs before the anti-join.
    """
    years = F.explode(F.sequence(F.lit(FIRST_YEAR), F.lit(LAST_YEAR))).alias(YEAR)
    grid = countries(spark, base).select("country", "status", years)
    seen = (
        panel(spark, base)
        .where(F.col(YEAR).between(FIRST_YEAR, LAST_YEAR) & F.col("country").isNotNull())
        .select("country", YEAR)
        .distinct()
    )
    return grid.join(seen, ["country", YEAR], "left_anti").select("country", YEAR, "status")


def duplicate_and_revision_report(spark: SparkSession, base: str) -> DataFrame:
    """Re-sent copies and revised keys per reported year.

    Rows collapse to one per (key, record) with a map-side partial
    aggregate; the record id spreads even a very hot key over many tasks.
    The per-key counts are partial again before their shuffle, so no key
    is ever held whole by one task.
    """
    df = panel(spark, base).select("record_id", *KEY)
    records = df.groupBy(*KEY, "record_id").agg(F.count(F.lit(1)).alias("c"))
    keys = records.groupBy(*KEY).agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("recs"))
    whole = F.col("country").isNotNull() & F.col("area_code").isNotNull() & F.col(YEAR).isNotNull()
    return keys.groupBy(YEAR).agg(
        F.sum("rows").alias("n_rows"),
        F.sum("recs").alias("n_records"),
        (F.sum("rows") - F.sum("recs")).alias("n_repeats"),
        F.count_if(whole).alias("n_keys"),
        F.count_if(whole & (F.col("recs") > 1)).alias("n_revised_keys"),
    )


def area_reference_check(spark: SparkSession, base: str) -> DataFrame:
    """Panel area codes unknown to the area registry, with their row counts."""
    used = (
        panel(spark, base)
        .where(F.col("area_code").isNotNull())
        .groupBy("area_code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return used.join(areas(spark, base).select("area_code"), "area_code", "left_anti")


def year_status_report(spark: SparkSession, base: str) -> DataFrame:
    """Per year: zero-filled life expectancy summed per canonical status,
    beside the yearly and the overall mean (one scan, one small shuffle)."""
    df = panel(spark, base).where(F.col(YEAR).isNotNull())
    life = filled(LABEL)
    per = df.groupBy(YEAR).agg(
        F.sum(F.when(F.col("status") == "Developed", life)).alias("life_sum_developed"),
        F.sum(F.when(F.col("status") == "Developing", life)).alias("life_sum_developing"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(life).alias("s"),
    )
    whole = Window.partitionBy()
    return per.select(
        YEAR,
        "life_sum_developed",
        "life_sum_developing",
        "n_rows",
        (F.col("s") / F.col("n_rows")).alias("mean_life"),
        (F.sum("s").over(whole) / F.sum("n_rows").over(whole)).alias("overall_mean"),
    )


def pivot_sum_by_status_code(spark: SparkSession, base: str) -> DataFrame:
    """Summed life expectancy per (year, status code) of the model-ready table.

    This long form is the pivot table before spreading; ``spread_by_code``
    gives the wide form.
    """
    df = model_table(panel(spark, base)).where(F.col("status_code").isNotNull())
    return df.groupBy(YEAR, "status_code").agg(
        F.sum(LABEL).alias("life_sum"), F.count(F.lit(1)).alias("n_rows")
    )


def spread_by_code(long: DataFrame) -> DataFrame:
    """Wide pivot: one row per year, one ``life_sum`` column per status code."""
    return long.groupBy(YEAR).pivot("status_code").agg(F.first("life_sum"))


def region_year_life_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean life expectancy per region and year, through the country list."""
    listed = broadcast_if_small(countries(spark, base).select("country", "region"))
    df = panel(spark, base).where(F.col(YEAR).isNotNull()).join(listed, "country")
    v = S.present(df, LABEL)
    return df.groupBy("region", YEAR).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_valid"), F.avg(v).alias("mean_life")
    )


def area_type_life_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean life expectancy by area type and stored status, through the registry."""
    registry = areas(spark, base).select("area_code", "area_type")
    df = panel(spark, base).where(F.col("area_code").isNotNull()).join(registry, "area_code")
    v = S.present(df, LABEL)
    return df.groupBy("area_type", "status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_valid"), F.avg(v).alias("mean_life")
    )


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """How late records arrive after the end of the year they describe.

    The delay is whole days from 1 January of the next year. The exact lower
    median comes from per-(year, delay) counts and a running total per year,
    so a year never has to hold its rows in one task, only its distinct
    delays.
    """
    df = panel(spark, base).where(F.col(YEAR).isNotNull())
    start = F.make_date(F.col(YEAR) + 1, F.lit(1), F.lit(1))
    delay = F.datediff(F.to_date("received_at"), start)
    counts = df.groupBy(YEAR, delay.alias("d")).agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy(YEAR).orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_year = Window.partitionBy(YEAR)
    ranked = counts.select(
        YEAR, "d", "c", F.sum("c").over(running).alias("cum"), F.sum("c").over(per_year).alias("n")
    )
    return ranked.groupBy(YEAR).agg(
        F.max("n").alias("n_rows"),
        F.sum(F.when(F.col("d") >= 365, F.col("c")).otherwise(F.lit(0))).alias("n_late"),
        F.max("d").cast("int").alias("max_delay_days"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") / 2), F.col("d"))).cast("int").alias("median_delay_days"),
    )


def _entries(table: DataFrame, *entries: tuple[str, str | Column, Column, Column]) -> DataFrame:
    """Profile rows (section, col_name, item, value), one of each entry per row of ``table``."""
    rows = [
        F.struct(
            F.lit(section).alias("section"),
            (F.lit(name) if isinstance(name, str) else name).alias("col_name"),
            item.cast("string").alias("item"),
            value.cast("double").alias("value"),
        )
        for section, name, item, value in entries
    ]
    return table.select(F.inline(F.array(*rows)))


def profile_panel(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the panel in long form: ``(section, col_name, item, value)``.

    Sections: ``shape`` (rows and columns), ``schema`` (type and position),
    ``statistics`` (counts, mean, deviation and range), ``text_range`` (least
    text as 0, greatest as 1), ``correlation`` with life expectancy,
    ``frequency`` and ``group_mean`` of life expectancy per country, year and
    status, and ``histogram`` (rows per bin, named by its lower edge).
    """
    df = panel(spark, base)
    name = F.col("col_name")
    shape = P.table_shape(df)
    columns, stats = P.column_profile(df), P.describe_columns(df)
    parts = [
        _entries(shape, *(("shape", F.lit(None).cast("string"), F.lit(c), F.col(c)) for c in shape.columns)),
        _entries(
            columns,
            ("schema", name, F.col("dtype"), F.col("ordinal")),
            *(("statistics", name, F.lit(c), F.col(c)) for c in ("n_present", "n_missing")),
        ),
        _entries(
            stats.where("min_text IS NULL"),
            *(("statistics", name, F.lit(c), F.col(c)) for c in ("mean", "stddev", "min_num", "max_num")),
        ),
        _entries(
            stats.where("min_text IS NOT NULL"),
            *(("text_range", name, F.col(c), F.lit(i)) for i, c in enumerate(("min_text", "max_text"))),
        ),
        _entries(
            S.corr_with(df, LABEL, numeric_names(df, ["record_id"])),
            ("correlation", name, F.lit(LABEL), F.col("corr")),
        ),
    ]
    for key in ("country", YEAR, "status"):
        groups = P.group_mean(df, [key], LABEL)
        entries = (("frequency", "n_rows"), ("group_mean", "mean_life"))
        parts.append(_entries(groups, *((section, key, F.col(key), F.col(c)) for section, c in entries)))
    for key in (LABEL, YEAR):
        parts.append(_entries(P.histogram(df, F.col(key)), ("histogram", key, F.col("bin_lo"), F.col("n"))))
    return reduce(DataFrame.union, parts)
