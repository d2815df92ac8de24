"""From raw area records to a national table: conformed records, country-year
means weighted by population, and complete yearly series of every area."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import harmonise as H
from vitalspark.operators.curate import latest_per_key
from vitalspark.operators.sizing import compacted, materialized
from vitalspark.plans.curation import write_table
from vitalspark.plans.prepare import FEATURES, LABEL, STATUS_CODE
from vitalspark.session import new_run_dir
from vitalspark.sources.keyed_table import KeyedTable, buckets_for
from vitalspark.sources.tables import areas, countries, panel

FIRST_YEAR, LAST_YEAR = 2000, 2015
COUNTRY_YEAR = ("country", "year")
REFRESH_CUTOFF = dt.datetime(2010, 1, 1)
#: Indicators that do not jump from year to year; counts and amounts can.
STEADY = [
    "life_expectancy", "adult_mortality", "hepatitis_b", "bmi", "polio", "total_expenditure", "diphtheria",
    "thinness_1_19_years", "thinness_5_9_years", "income_composition_of_resources", "schooling",
]
#: All indicators but population, in table order.
INDICATORS = [LABEL] + [c for c in FEATURES if c not in ("year", STATUS_CODE)]


def conformed_panel(spark: SparkSession, base: str, root: str, records: DataFrame | None = None) -> DataFrame:
    """Screen ``records`` (default: the whole panel) and write the current ones under ``root``.

    ``root/records`` holds every record by the reason it was rejected for, so
    its folders other than ``rejected=__HIVE_DEFAULT_PARTITION__`` are the
    quarantine table; ``root/conformed`` holds the conformed table.
    """
    registry = areas(spark, base)
    screened = H.screened_records(panel(spark, base) if records is None else records, registry)
    screened.write.partitionBy("rejected").parquet(f"{root}/records")
    kept = spark.read.schema(screened.schema).parquet(f"{root}/records")
    return write_table(H.conformed_records(kept, countries(spark, base)), f"{root}/conformed", H.AREA_YEAR)


def harmonise_panel(spark: SparkSession, base: str) -> DataFrame:
    """The current record of every registered area and year; the others go to a quarantine table."""
    return conformed_panel(spark, base, new_run_dir(spark, "harmonised"))


def country_year_means(conformed: DataFrame, registry: DataFrame) -> DataFrame:
    """National figures from area records: each indicator's mean, weighted by the areas' population shares."""
    shares = registry.select("area_code", "population_share")
    rows = conformed.join(shares, "area_code", "left").select("country", "year", "status", "population_share", *H.indicator_values(conformed, INDICATORS))
    about = [F.max("status").alias("status"), F.count(F.lit(1)).alias("n_areas")]
    return H.weighted_means(rows, ("country", "year"), "population_share", INDICATORS, *about)


def build_country_year_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per country and year with national figures, written as a table."""
    root = new_run_dir(spark, "country_years")
    return write_table(country_year_means(conformed_panel(spark, base, root), areas(spark, base)), f"{root}/country_years", ("country", "year"))


def complete_area_series(spark: SparkSession, base: str) -> DataFrame:
    """Every area with a row for each year from 2000 to 2015, gaps estimated from its own neighbouring years."""
    conformed = harmonise_panel(spark, base)
    rows = conformed.select("area_code", "year", "country", *H.indicator_values(conformed, INDICATORS))
    return H.completed_series(rows, "area_code", "year", FIRST_YEAR, LAST_YEAR, INDICATORS, ["country"])


def flag_implausible_values(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Values that break with their area's other years.

    Under ``root`` (default: a new folder), ``cleaned`` is the conformed table with
    these values set to NULL, and ``review`` the table returned.
    """
    root = root or new_run_dir(spark, "implausible")
    cleaned = write_table(H.without_breaks(conformed_panel(spark, base, root), "area_code", STEADY), f"{root}/cleaned")
    return write_table(cleaned.select(*H.AREA_YEAR, "record_id", F.inline("flagged")), f"{root}/review", H.AREA_YEAR)


@dataclass(frozen=True)
class NationalTable:
    """A stored country-year table that takes in new records without redoing the rest.

    ``current`` holds the current record of each area and year, in buckets by
    country and year, and ``figures`` the national figures made from them. A
    refresh reads and writes only buckets that a changed country-year lies in.
    """

    registry: DataFrame
    listed: DataFrame
    current: KeyedTable
    figures: KeyedTable

    @classmethod
    def create(cls, root: str, records: DataFrame, registry: DataFrame, listed: DataFrame, buckets: int) -> NationalTable:
        """An empty table under ``root`` for records like ``records``."""
        spark, empty = records.sparkSession, H.conformed_records(H.screened_records(records.limit(0), registry), listed)
        figures = country_year_means(empty, registry).withColumn("refreshed", F.lit(0).cast("long"))
        return cls(
            registry, listed,
            KeyedTable(spark, f"{root}/current", empty.schema, buckets, H.AREA_YEAR, near=COUNTRY_YEAR),
            KeyedTable(spark, f"{root}/figures", figures.schema, buckets, COUNTRY_YEAR, order=("refreshed",)),
        )

    def read(self) -> DataFrame:
        """The table as ``build_country_year_table`` would make it from all records taken in."""
        return self.figures.read().drop("refreshed")

    def take_in(self, records: DataFrame) -> DataFrame:
        """Take in ``records`` and return one row per country and year whose current records changed.

        The figures are written before the records they come from. A refresh that was
        interrupted in between is repeated in full when the same records are taken in again.
        """
        news = compacted(H.conformed_records(H.screened_records(records, self.registry), self.listed), "news")
        reached = self.current.buckets_of(news)
        stored = self.current.read(reached)
        order = F.struct(*self.current.order)
        known = stored.select(*H.AREA_YEAR, order.alias("known"))
        newer = (F.col("known").isNull() | (order > F.col("known"))) & ~F.col("record_id").eqNullSafe(F.col("known.record_id"))
        changed = news.join(known, list(H.AREA_YEAR), "left").where(newer)
        is_new = F.col("known").isNull()
        touched = materialized(changed.groupBy(*COUNTRY_YEAR).agg(F.count_if(is_new).alias("n_added"), F.count_if(~is_new).alias("n_replaced")))

        # Where nothing is stored yet, the news are all there is, with one row per area and year.
        all_new = self.current.folders().keys().isdisjoint(reached)
        current = news if all_new else latest_per_key(stored.unionByName(news), H.AREA_YEAR)
        rows = current.join(touched, list(COUNTRY_YEAR), "left_semi")
        before = self.figures.read(reached)
        refreshed = before.agg(F.coalesce(F.max("refreshed"), F.lit(0))).first()[0] + 1
        after = materialized(country_year_means(rows, self.registry).withColumn("refreshed", F.lit(refreshed).cast("long")))
        report = materialized(
            touched.join(after.select(*COUNTRY_YEAR, "n_areas", F.col(LABEL).alias("life_after")), list(COUNTRY_YEAR))
            .join(before.select(*COUNTRY_YEAR, F.col(LABEL).alias("life_before")), list(COUNTRY_YEAR), "left")
            .select(*COUNTRY_YEAR, "n_added", "n_replaced", "n_areas", "life_before", "life_after")
        )
        self.figures.merge(after)
        self.current.merge(news, one_per_key=True)
        return report


def refresh_country_year_table(spark: SparkSession, base: str) -> DataFrame:
    """What the records received from 2010 on change in the country-year table built from those before."""
    records = panel(spark, base)
    early = records.where(F.col("received_at") < F.lit(REFRESH_CUTOFF))
    table = NationalTable.create(new_run_dir(spark, "national"), records, areas(spark, base), countries(spark, base), buckets_for(early.count()))
    table.take_in(early)
    return table.take_in(records.where(F.col("received_at") >= F.lit(REFRESH_CUTOFF)))
