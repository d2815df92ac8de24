"""Profiling operators: shape, schema, statistics, missing values,
frequencies, histograms and group means.

Every operator is one declarative plan. Per-column statistics are computed
in a single aggregate over all columns at once (one scan, map-side partial
aggregation, one tiny shuffle) and then turned into rows with ``inline``,
so the number of passes does not grow with the number of columns. Nothing
here collects rows to the driver; only the schema is read there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
)

from vitalspark.functions.columns import is_missing, nan_to_null


def q(name: str) -> Column:
    """A column by exact name, safe for spaces and dots."""
    return F.col(f"`{name}`")


def _rows(agg_row: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Turn one aggregate row into one row per struct."""
    return agg_row.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Name, 0-based position, type and present/missing counts of every column."""
    fields = df.schema.fields
    aggs = [
        F.count_if(is_missing(q(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)
    ]
    agg = df.agg(F.count(F.lit(1)).alias("n"), *aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("col_name"),
            F.lit(i).cast("int").alias("ordinal"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            (F.col("n") - F.col(f"m{i}")).alias("n_present"),
            F.col(f"m{i}").alias("n_missing"),
        )
        for i, f in enumerate(fields)
    ]
    return _rows(agg, structs)


def missing_counts(df: DataFrame) -> DataFrame:
    """NULL-or-NaN count of every column (NaN only counts in float/double)."""
    fields = df.schema.fields
    aggs = [
        F.count_if(is_missing(q(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)
    ]
    agg = df.agg(*aggs)
    structs = [
        F.struct(F.lit(f.name).alias("col_name"), F.col(f"m{i}").alias("n_missing"))
        for i, f in enumerate(fields)
    ]
    return _rows(agg, structs)


DESCRIBED = (IntegerType, LongType, DoubleType, FloatType, StringType)


def describe_columns(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column.

    Numeric columns are summarised over their non-missing values as doubles;
    string columns get the least and greatest text in code-point order.
    Other types are skipped. All columns share one aggregate.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, DESCRIBED)]
    aggs: list[Column] = []
    structs: list[Column] = []
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    for i, f in enumerate(fields):
        c = q(f.name)
        if isinstance(f.dataType, StringType):
            aggs += [
                F.count(c).alias(f"n{i}"),
                F.min(c).alias(f"lo{i}"),
                F.max(c).alias(f"hi{i}"),
            ]
            structs.append(
                F.struct(
                    F.lit(f.name).alias("col_name"),
                    F.col(f"n{i}").alias("n"),
                    null_d.alias("mean"),
                    null_d.alias("stddev"),
                    null_d.alias("min_num"),
                    null_d.alias("max_num"),
                    F.col(f"lo{i}").alias("min_text"),
                    F.col(f"hi{i}").alias("max_text"),
                )
            )
        else:
            x = nan_to_null(c, f.dataType).cast("double")
            aggs += [
                F.count(x).alias(f"n{i}"),
                F.avg(x).alias(f"mu{i}"),
                F.stddev_samp(x).alias(f"sd{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
            structs.append(
                F.struct(
                    F.lit(f.name).alias("col_name"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"mu{i}").alias("mean"),
                    F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                    F.col(f"lo{i}").alias("min_num"),
                    F.col(f"hi{i}").alias("max_num"),
                    null_s.alias("min_text"),
                    null_s.alias("max_text"),
                )
            )
    return _rows(df.agg(*aggs), structs)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_name, value)`` for each distinct stored value of each column.

    One scan: the columns are stacked into (name, value) pairs and
    de-duplicated together, with map-side partial de-duplication.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("col_name"), q(c).cast("string").alias("value")) for c in cols])
    )
    return df.select(pairs.alias("p")).select("p.col_name", "p.value").distinct()


def value_counts(df: DataFrame, col: str, count_col: str = "n_rows") -> DataFrame:
    """Rows per stored value of ``col``; NULL is one value."""
    return df.groupBy(q(col).alias(col)).agg(F.count(F.lit(1)).alias(count_col))


def period_coverage(df: DataFrame, period: str, threshold: int = 150) -> DataFrame:
    """Rows per period with a flag for periods reaching ``threshold`` rows."""
    return value_counts(df, period).withColumn(
        "meets_threshold", F.col("n_rows") >= F.lit(threshold)
    )


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, not a full sort)."""
    return df.orderBy(*[q(c).asc() for c in order_by]).limit(n)


def value_range(lo, hi) -> tuple[float, float] | None:
    """Bin range of values with least ``lo`` and greatest ``hi``.

    A constant column spans ``lo - 0.5`` to ``lo + 0.5``; no values give None.
    """
    if lo is None or hi is None:
        return None
    lo, hi = float(lo), float(hi)
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def bin_of(v: Column, lo: float | Column, hi: float | Column, bins: int) -> Column:
    """Equal-width bin of ``v`` over [lo, hi]; the top bin holds ``hi``; NULL stays NULL.

    A value belongs to the bin whose edges ``lo + i*w`` and ``lo + (i+1)*w`` hold
    it, closed below; the quotient alone can be off by one at an edge.
    """
    lo, w = F.lit(lo), (F.lit(hi) - F.lit(lo)) / F.lit(bins)
    near = F.floor((v - lo) / w).cast("int")
    at = F.when(v < lo + near * w, near - 1).when(v >= lo + (near + 1) * w, near + 1).otherwise(near)
    return F.when(v.isNotNull(), F.greatest(F.lit(0), F.least(at, F.lit(bins - 1))))


def histogram(df: DataFrame, value: Column, bins: int = 10) -> DataFrame:
    """Equal-width bin counts of ``value``; NULL and NaN are not counted.

    The least and greatest value come from one aggregate (two numbers reach
    the driver) and enter the bin expression as constants; bins are then
    counted with a partial aggregate, so only ``bins`` rows per task are
    shuffled. Bin i spans ``lo + i*w`` to ``lo + (i+1)*w``, closed below;
    the last bin also holds ``hi``; a constant column uses ``lo - 0.5`` to
    ``lo + 0.5``. Empty bins are kept.
    """
    v = df.select(value.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    row = v.agg(F.min("v"), F.max("v")).first()
    rng = value_range(row[0], row[1])
    spark = df.sparkSession
    skeleton = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if rng is None:
        return skeleton.select(
            "bin", F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"),
            F.lit(0).cast("bigint").alias("n"),
        )
    lo, hi = rng
    w = (hi - lo) / bins
    counts = v.groupBy(bin_of(F.col("v"), lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return skeleton.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_lo"),
        F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
    )


def filled(c: str, dtype=DoubleType()) -> Column:
    """The value of ``c`` with NULL and NaN read as 0, as in the filled table."""
    x = q(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)
    return F.coalesce(x, F.lit(0))


def valid(c: str) -> Column:
    """The double value of ``c`` with NaN turned to NULL."""
    x = q(c)
    return F.when(~F.isnan(x), x)


def group_mean(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows, valid values and the mean of ``measure`` per group of ``keys``."""
    v = valid(measure)
    return df.groupBy(*[q(k).alias(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_valid"),
        F.avg(v).alias("mean_life"),
    )


def period_trend(df: DataFrame, period: str, measure: str) -> DataFrame:
    """Mean per period beside the mean over all rows with a period.

    The overall mean is derived from the per-period sums (a few rows), so the
    table is scanned once.
    """
    per = (
        df.where(q(period).isNotNull())
        .groupBy(q(period).alias(period))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(filled(measure)).alias("s"))
    )
    # The whole-table window runs over the per-period rows only (one per period).
    whole = Window.partitionBy()
    total = F.sum("s").over(whole) / F.sum("n_rows").over(whole)
    return per.select(
        period, "n_rows", (F.col("s") / F.col("n_rows")).alias("mean_life"), total.alias("overall_mean")
    )


def measure_trends(df: DataFrame, period: str, measures: dict[str, Column]) -> DataFrame:
    """Per measure and period: present values, their mean, and the measure's mean over all periods.

    ``measures`` are numbers by name, NULL where missing. All are summed in one
    scan; the overall means come from the sums per period.
    """
    sums = [s for i, x in enumerate(measures.values()) for s in (F.count(x).alias(f"n{i}"), F.sum(x.cast("double")).alias(f"s{i}"))]
    per = df.where(q(period).isNotNull()).groupBy(q(period).alias(period)).agg(*sums)
    cells = [F.struct(F.lit(c).alias("col_name"), q(period).alias(period), F.col(f"n{i}").alias("n_valid"), F.col(f"s{i}").alias("s")) for i, c in enumerate(measures)]
    own = Window.partitionBy("col_name")
    overall = F.try_divide(F.sum("s").over(own), F.sum("n_valid").over(own))
    return _rows(per, cells).select("col_name", period, "n_valid", F.try_divide("s", "n_valid").alias("mean_value"), overall.alias("overall_mean"))


def numeric_names(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric column names in schema order, without ``exclude``."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in set(exclude)
    ]
