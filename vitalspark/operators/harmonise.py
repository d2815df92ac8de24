"""Conforming raw records to the registered areas, and the tables built on that:
national means weighted by population, and yearly series without gaps.

Area codes arrive as typed. They are resolved on the distinct codes, so the
registry is matched once per spelling and the records themselves are joined
once, by their stored code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from vitalspark.functions.columns import clean_amount, nan_to_null, trim_space
from vitalspark.operators.curate import latest_per_key
from vitalspark.operators.profile import q
from vitalspark.operators.sizing import broadcast_if_small

AREA_YEAR = ("area_code", "year")


def folded(c: str | Column) -> Column:
    """A text without outer white space and in lower case; accents stay."""
    return F.lower(trim_space(c))


def resolve_codes(codes: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows (area_code, registered_code, registered_country) for every code in ``codes`` that has an area.

    A code stands for the area registered under exactly that code, else for the
    only area whose code equals it once both are folded. Codes that fit several
    areas only after folding stand for none.
    """
    registry = areas.select(F.col("area_code").alias("registered_code"), F.col("country").alias("registered_country"))
    used = codes.select("area_code").where("area_code IS NOT NULL").distinct()
    exact = used.join(registry, F.col("area_code") == F.col("registered_code"))
    single = (
        registry.groupBy(folded("registered_code").alias("folded"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in registry.columns])
        .where("n = 1")
        .drop("n")
    )
    rest = used.join(registry, F.col("area_code") == F.col("registered_code"), "left_anti")
    return exact.unionByName(rest.withColumn("folded", folded("area_code")).join(single, "folded").drop("folded"))


def screened_records(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """``panel`` with registered_code, registered_country and ``rejected``, the reason a record can't be placed.

    The reason is ``unknown_area``, ``missing_year`` or ``country_mismatch``,
    the first that applies, and NULL for records that have a place. A NULL
    country agrees with every area.
    """
    codes = resolve_codes(panel, areas).withColumnRenamed("area_code", "__code")
    # Records without a code match nothing; a key from their id spreads them over all tasks.
    spread = F.concat(F.lit("\u0000"), F.xxhash64("record_id").cast("string"))
    placed = panel.withColumn("__key", F.coalesce("area_code", spread)).join(codes, F.col("__key") == F.col("__code"), "left")
    reason = (
        F.when(F.col("registered_code").isNull(), "unknown_area")
        .when(F.col("year").isNull(), "missing_year")
        .when(folded("country") != folded("registered_country"), "country_mismatch")
    )
    return placed.select(*panel.columns, "registered_code", "registered_country", reason.alias("rejected"))


def conformed_records(screened: DataFrame, countries: DataFrame) -> DataFrame:
    """The current record of every registered area and year among the ``screened`` records that have a place.

    Area code and country are written as registered, and status as the country
    list has it. Of several records, the latest received counts, then the one
    with the greatest id; copies count once.
    """
    names = [c for c in screened.columns if c not in ("registered_code", "registered_country", "rejected")]
    placed = screened.where("rejected IS NULL").withColumns({"area_code": F.col("registered_code"), "country": F.col("registered_country")})
    current = latest_per_key(placed.select(*[c for c in names if c != "status"]), AREA_YEAR)
    listed = broadcast_if_small(countries.select("country", "status"))
    return current.join(listed, "country", "left").select(*names)


def indicator_values(df: DataFrame, indicators: Sequence[str], money: str = "gdp") -> list[Column]:
    """The indicators as doubles, missing ones NULL; the ``money`` text is cleaned to a number first."""
    types: dict[str, DataType] = {f.name: f.dataType for f in df.schema.fields}
    value = lambda c: clean_amount(c) if c == money and types[c].typeName() == "string" else nan_to_null(q(c), types[c])
    return [value(c).cast("double").alias(c) for c in indicators]


def weighted_means(df: DataFrame, keys: Sequence[str], weight: str, values: Sequence[str], *others: Column) -> DataFrame:
    """Per group: ``others``, then the mean of each value weighted by ``weight``.

    A row counts for a value if it has that value and a weight above 0, so each
    mean has the weights of its own rows. Without such a row it is NULL.
    """
    w = F.when((q(weight) > 0) & ~F.isnan(weight), q(weight))
    means = [F.try_divide(F.sum(w * q(v)), F.sum(F.when(q(v).isNotNull(), w))).alias(v) for v in values]
    return df.groupBy(*keys).agg(*others, *means)


def completed_series(df: DataFrame, key: str, time: str, first: int, last: int, values: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Every ``key`` with a row for each ``time`` from ``first`` to ``last`` and no gaps in its ``values``.

    ``df`` has at most one row per key and time. A missing value lies on the
    straight line between the nearest earlier and later ones, or equals the
    nearest if there are none on the other side; a value that a key never has
    stays NULL. Adds ``is_recorded`` (the row was there) and ``n_filled``
    (values estimated in it). ``keep`` columns are the same in all rows of a key.

    The rows of a key are at most ``last - first + 1``. They meet in one
    shuffle, and the windows that follow use the same partitions.
    """
    span = df.where(F.col(time).between(first, last))
    # Grouped by the key alone: the windows below could not use partitions by more columns.
    rows = span.groupBy(key).agg(*[F.first(c).alias(c) for c in keep], F.map_from_entries(F.collect_list(F.struct(F.col(time), F.struct(*[q(v) for v in values])))).alias("rows"))
    every = rows.select(key, *keep, "rows", F.explode(F.sequence(F.lit(first), F.lit(last))).alias(time))
    stored = F.try_element_at("rows", F.col(time))
    grid = every.select(key, *keep, time, stored.isNotNull().alias("is_recorded"), *[stored[v].alias(v) for v in values])

    order = Window.partitionBy(key).orderBy(time)
    before, after = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    point = lambda v: F.when(q(v).isNotNull(), F.struct(F.col(time).alias("t"), q(v).alias("v")))
    near = grid.select("*", *[F.last(point(v), True).over(before).alias(f"{v}__a") for v in values], *[F.first(point(v), True).over(after).alias(f"{v}__b") for v in values])

    def line(v: str) -> Column:
        a, b = F.col(f"{v}__a"), F.col(f"{v}__b")
        on_line = a["v"] + (b["v"] - a["v"]) * (F.col(time) - a["t"]) / (b["t"] - a["t"])
        inside = F.greatest(F.least(a["v"], b["v"]), F.least(F.greatest(a["v"], b["v"]), on_line))
        return F.when(q(v).isNotNull(), q(v)).when(a.isNotNull() & b.isNotNull(), inside).otherwise(F.coalesce(a["v"], b["v"]))

    n_filled = sum(((q(v).isNull() & F.coalesce(f"{v}__a", f"{v}__b").isNotNull()).cast("int") for v in values), F.lit(0))
    return near.select(key, time, *keep, "is_recorded", *[line(v).alias(v) for v in values], n_filled.alias("n_filled"))


def without_breaks(df: DataFrame, key: str, values: Sequence[str], limit: float = 3.5) -> DataFrame:
    """``df`` with values that break with the others of their ``key`` set to NULL and listed in ``flagged``.

    A value is flagged if 0.6745 * |value - median| exceeds ``limit`` times the
    median distance from the median, and that distance is not 0. ``flagged`` has
    col_name, value, area_median and score (signed). The rows of a key meet in one
    task, so a key must be bounded, as the years of an area are.
    """
    own, types = Window.partitionBy(key), {f.name: f.dataType for f in df.schema.fields}
    number = lambda c: nan_to_null(q(c), types[c]).cast("double")
    middles = df.select("*", *[F.median(number(c)).over(own).alias(f"{c}__m") for c in values])
    apart = lambda c: number(c) - q(f"{c}__m")
    scales = middles.select("*", *[F.median(F.abs(apart(c))).over(own).alias(f"{c}__d") for c in values])
    breaks = lambda c: F.coalesce((q(f"{c}__d") > 0) & (0.6745 * F.abs(apart(c)) > limit * q(f"{c}__d")), F.lit(False))
    entry = lambda c: F.struct(F.lit(c).alias("col_name"), number(c).alias("value"), q(f"{c}__m").alias("area_median"), F.try_divide(0.6745 * apart(c), q(f"{c}__d")).alias("score"))
    flagged = F.array_compact(F.array(*[F.when(breaks(c), entry(c)) for c in values]))
    return scales.select(*[F.when(~breaks(c), q(c)).alias(c) if c in values else q(c) for c in df.columns], flagged.alias("flagged"))
