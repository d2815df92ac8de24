"""Curation operators: latest row per natural key, upserts and rule checks.

The latest row of a key is found with ``max`` over a struct whose leading
fields are (received_at, record_id): the aggregate is partial on the map
side, so re-sent copies and revisions collapse before the shuffle and a
key with many versions costs no more than any other. Exact copies are
equal structs, so they count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.columns import clean_amount
from vitalspark.operators.sizing import broadcast_if_small

NATURAL_KEY = ("country", "area_code", "year")
ORDER = ("received_at", "record_id")


def latest_per_key(
    df: DataFrame, key: Sequence[str] = NATURAL_KEY, order: Sequence[str] = ORDER
) -> DataFrame:
    """One row per key (no NULL key part): the row with the greatest ``order``.

    Columns and their order are those of ``df``.
    """
    rest = [c for c in df.columns if c not in set(key) and c not in set(order)]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("__row")
    whole = F.lit(True)
    for k in key:
        whole = whole & F.col(k).isNotNull()
    best = df.where(whole).groupBy(*key).agg(F.max(packed).alias("__row"))
    return best.select(*[F.col(c) if c in key else F.col(f"__row.{c}").alias(c) for c in df.columns])


def upsert_latest(
    current: DataFrame, incoming: DataFrame, key: Sequence[str] = NATURAL_KEY, order: Sequence[str] = ORDER
) -> DataFrame:
    """Merge ``incoming`` rows into a table holding one row per key.

    An absent key is inserted; a present key is replaced only by a row with a
    greater ``order``. Merging the same rows again changes nothing.
    """
    return latest_per_key(current.unionByName(incoming.select(*current.columns)), key, order)


def versions(df: DataFrame, watched: Sequence[str], key: Sequence[str] = NATURAL_KEY, order: Sequence[str] = ORDER) -> DataFrame:
    """One row per record: its key, its place among the key's versions and the time it was in force.

    ``order`` is the time of arrival and the record id. A version ends when the
    next one arrives; the last has no end. ``changed_columns`` names the
    ``watched`` columns that differ from the version before, where two NULLs or
    two NaNs are equal. Copies of a record count once and rows with NULL in the
    key are left out.
    """
    arrived, record = order
    whole = df.select(record, *key, arrived, *watched).dropna(subset=list(key))
    # Copies meet by record, so they never add to the versions of a key.
    distinct = latest_per_key(whole, (*key, record), (arrived,))
    by_age = Window.partitionBy(*key).orderBy(arrived, record)
    before = distinct.select("*", F.row_number().over(by_age).alias("version_no"), F.lead(arrived).over(by_age).alias("valid_to"), F.lag(F.struct(*watched)).over(by_age).alias("__before"))
    changes = F.array(*[F.when(~F.col(c).eqNullSafe(F.col("__before")[c]), F.lit(c)) for c in watched])
    changed = F.when(F.col("version_no") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(changes))
    return before.select(record, *key, "version_no", F.col(arrived).alias("valid_from"), "valid_to", changed.alias("changed_columns"))


# The validation rules, in report order.
RULES = (
    "unknown_country",
    "unknown_area",
    "area_country_mismatch",
    "bad_year",
    "bad_status",
    "missing_label",
    "bad_gdp",
)


def rule_flags(panel: DataFrame, countries: DataFrame, areas: DataFrame) -> DataFrame:
    """The panel with one boolean column per rule, True where the row fails it.

    The country list joins as a broadcast when its measured size allows
    (it is a fixed list of a few hundred names); the
    area registry joins on ``area_code`` with the strategy Catalyst and
    adaptive execution pick from its measured size. Rows without an area
    code get a join key that matches nothing and is spread by record id, so
    however many such rows there are they never pile into one partition.
    """
    known_countries = broadcast_if_small(countries.select(F.col("country").alias("__listed")).distinct())
    registry = areas.select(F.col("area_code").alias("__area"), F.col("country").alias("__area_country"))
    spread = F.concat(F.lit("\u0000"), F.xxhash64("record_id").cast("string"))
    keyed = panel.withColumn("__key", F.coalesce(F.col("area_code"), spread))
    df = keyed.join(known_countries, keyed["country"] == F.col("__listed"), "left").join(
        registry, F.col("__key") == F.col("__area"), "left"
    )
    life = F.col("life_expectancy")
    flags: dict[str, Column] = {
        "unknown_country": F.col("country").isNull() | F.col("__listed").isNull(),
        "unknown_area": F.col("area_code").isNull() | F.col("__area").isNull(),
        "area_country_mismatch": F.col("__area").isNotNull()
        & F.col("country").isNotNull()
        & (F.col("country") != F.col("__area_country")),
        "bad_year": F.col("year").isNull() | ~F.col("year").between(2000, 2015),
        "bad_status": F.col("status").isNull() | ~F.col("status").isin("Developed", "Developing"),
        "missing_label": life.isNull() | F.isnan(life),
        "bad_gdp": F.col("gdp").isNotNull() & clean_amount("gdp").isNull(),
    }
    return df.select(*panel.columns, *[v.alias(k) for k, v in flags.items()])


def failures(flagged: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Distinct ``(id, rule)`` pairs of failing rows."""
    names = F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES])
    return (
        flagged.select(id_col, F.explode(names).alias("rule"))
        .where(F.col("rule").isNotNull())
        .distinct()
    )


def any_failure() -> Column:
    """True when a flagged row fails at least one rule."""
    out = F.lit(False)
    for r in RULES:
        out = out | F.col(r)
    return out
