"""Conformed records, national means and completed series: SQL, rules and laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vitalspark.operators import harmonise as H
from vitalspark.plans import national as N
from vitalspark.plans import national_sql as S
from vitalspark.session import new_run_dir

from table_rows import assert_same_rows, data_dir, duck

CASES = [
    (N.harmonise_panel, S.HARMONISE_PANEL_SQL),
    (N.build_country_year_table, S.BUILD_COUNTRY_YEAR_TABLE_SQL),
    (N.complete_area_series, S.COMPLETE_AREA_SERIES_SQL),
    (N.flag_implausible_values, S.FLAG_IMPLAUSIBLE_VALUES_SQL),
    (N.refresh_country_year_table, S.REFRESH_COUNTRY_YEAR_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    base = f"{data_dir()}/{folder}"
    assert_same_rows(job(spark, base).collect(), duck(base).execute(sql).fetchall(), tol=1e-9)


RECORDS = "record_id long, country string, area_code string, year int, status string, received_at timestamp_ntz"
DAY = dt.datetime(2015, 1, 1)


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("AB-1", "Élan"), ("ab-1", "Élan"), ("Cd-2", "Nord"), ("EF-3", "Sud")], "area_code string, country string")


def test_codes_resolve_exactly_first_then_by_the_only_folded_match(spark, registry):
    codes = spark.createDataFrame([(c,) for c in ("AB-1", "ab-1", "Ab-1", " cd-2 ", "EF-3", "ef-3", "XX", None)], "area_code string")
    got = {r.area_code: r.registered_code for r in H.resolve_codes(codes, registry).collect()}
    assert got == {"AB-1": "AB-1", "ab-1": "ab-1", " cd-2 ": "Cd-2", "EF-3": "EF-3", "ef-3": "EF-3"}


def test_reasons_and_current_record(spark, registry):
    rows = [
        (1, " ÉLAN ", "AB-1", 2001, "x", DAY), (2, None, "AB-1", 2001, "y", DAY), (2, None, "AB-1", 2001, "y", DAY),
        (3, "Elan", "AB-1", 2002, "x", DAY), (4, "Élan", "Ab-1", 2002, "x", DAY), (5, "Nord", "cd-2", None, "x", DAY),
        (6, "Sud", None, 2003, "x", DAY), (7, "sud", "ef-3 ", 2003, "x", DAY), (8, "Sud", "EF-3", 2003, "x", DAY - dt.timedelta(1)),
    ]
    screened = H.screened_records(spark.createDataFrame(rows, RECORDS), registry)
    assert {r.record_id: r.rejected for r in screened.collect() if r.rejected} == {
        3: "country_mismatch", 4: "unknown_area", 5: "missing_year", 6: "unknown_area"
    }
    countries = spark.createDataFrame([("Élan", "Developed")], "country string, status string")
    got = H.conformed_records(screened, countries).select("record_id", "country", "area_code", "status").collect()
    assert sorted(map(tuple, got)) == [(2, "Élan", "AB-1", "Developed"), (7, "Sud", "EF-3", None)]


def test_quarantine_and_conformed_tables_are_written(spark):
    base, root = f"{data_dir()}/odd", new_run_dir(spark, "test-harmonised")
    conformed = N.conformed_panel(spark, base, root)
    records = spark.read.parquet(f"{root}/records")
    assert records.count() == N.panel(spark, base).count()
    assert {r.rejected for r in records.where("rejected IS NOT NULL").select("rejected").distinct().collect()} >= {"unknown_area", "missing_year"}
    placed = records.where("rejected IS NULL").select(F.col("registered_code").alias("area_code"), "year").distinct()
    assert placed.exceptAll(conformed.select("area_code", "year")).count() == 0


def test_case_and_outer_spaces_of_countries_change_nothing(spark):
    base = f"{data_dir()}/sf0.01"
    noisy = N.panel(spark, base).withColumn("country", F.concat(F.lit("  "), F.upper("country"), F.lit(" ")))
    got = N.conformed_panel(spark, base, new_run_dir(spark, "test-noisy"), noisy)
    assert_same_rows(got.collect(), N.harmonise_panel(spark, base).collect())


def test_weighted_means_use_the_weights_of_present_values(spark):
    rows = [("a", 1.0, 10.0, None), ("a", 3.0, 20.0, 5.0), ("a", None, 99.0, 7.0), ("a", 0.0, 99.0, 8.0), ("a", float("nan"), 99.0, 8.0), ("b", -1.0, 4.0, 4.0)]
    df = spark.createDataFrame(rows, "k string, w double, x double, y double")
    for factor in (1.0, 8.0):
        got = H.weighted_means(df.withColumn("w", F.col("w") * factor), ["k"], "w", ["x", "y"], F.count("*").alias("n")).collect()
        assert sorted(map(tuple, got)) == [("a", 5, 17.5, 5.0), ("b", 1, None, None)]


def test_completed_series_lie_on_lines_and_stay_when_completed_again(spark):
    rng = random.Random(3)
    value = lambda: rng.choice([None, rng.uniform(-5, 5)])
    rows = [(k, t, "c", value(), value()) for k in "abcdefgh" for t in range(1998, 2012) if rng.random() < 0.6]
    rows += [("z", 2000, "c", 1.0, None), ("z", 2004, "c", 3.0, None)]
    df = spark.createDataFrame(rows, "k string, t int, c string, x double, y double")
    once = H.completed_series(df, "k", "t", 2000, 2009, ["x", "y"], ["c"])
    assert [(r.x, r.y, r.is_recorded, r.n_filled) for r in once.where("k = 'z'").orderBy("t").collect()] == [
        (1.0, None, True, 0), (1.5, None, False, 1), (2.0, None, False, 1), (2.5, None, False, 1), (3.0, None, True, 0), *[(3.0, None, False, 1)] * 5,
    ]
    again = H.completed_series(once, "k", "t", 2000, 2009, ["x", "y"], ["c"])
    values = lambda d: sorted((r.k, r.t, r.x or 0.0, r.y or 0.0) for r in d.collect())
    assert values(again) == values(once)
    for k in {r[0] for r in rows}:
        own = [r[3] for r in rows if r[0] == k and 2000 <= r[1] <= 2009 and r[3] is not None]
        assert all(min(own) <= r.x <= max(own) for r in once.where(F.col("k") == k).collect() if own)


def test_flagged_values_are_missing_from_the_cleaned_table(spark):
    base, root = f"{data_dir()}/sf0.01", new_run_dir(spark, "test-implausible")
    flagged = {(r.area_code, r.year, r.col_name) for r in N.flag_implausible_values(spark, base, root).collect()}
    cleaned = {(r.area_code, r.year): r for r in spark.read.parquet(f"{root}/cleaned").collect()}
    assert flagged
    for r in spark.read.parquet(f"{root}/conformed").collect():
        own = cleaned[r.area_code, r.year]
        for c in N.STEADY:
            assert own[c] is None if (r.area_code, r.year, c) in flagged else own[c] == r[c] or own[c] != own[c]


def test_refreshed_table_equals_one_built_from_all_records(spark):
    base = f"{data_dir()}/sf0.01"
    records = N.panel(spark, base)
    table = N.NationalTable.create(new_run_dir(spark, "test-national"), records, N.areas(spark, base), N.countries(spark, base), 64)
    table.take_in(records.where(F.col("received_at") < F.lit(dt.datetime(2016, 1, 1))))
    written = {tuple(r[:2]): r.refreshed for r in table.figures.read().select("country", "year", "refreshed").collect()}
    late = records.where(F.col("received_at") >= F.lit(dt.datetime(2016, 1, 1)))
    touched = {(r.country, r.year) for r in table.take_in(late).collect()}
    assert touched and touched != set(written)
    assert_same_rows(table.read().collect(), N.build_country_year_table(spark, base).collect(), tol=1e-9)
    again = {tuple(r[:2]): r.refreshed for r in table.figures.read().select("country", "year", "refreshed").collect()}
    assert {k for k in again if again[k] != written.get(k)} == touched
    folders = table.figures.folders()
    assert table.take_in(late).count() == 0 and table.figures.folders() == folders


def test_series_are_completed_with_a_single_shuffle(spark, capsys):
    rows = spark.createDataFrame([("a", 2000, "X", 1.0), ("a", 2002, "X", 3.0), ("b", 2001, None, 5.0)], "area string, year int, country string, v double")
    done = H.completed_series(rows, "area", "year", 2000, 2002, ["v"], ["country"])
    done.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted((r.area, r.year, r.country, r.v) for r in done.collect()) == [
        ("a", 2000, "X", 1.0), ("a", 2001, "X", 2.0), ("a", 2002, "X", 3.0), ("b", 2000, None, 5.0), ("b", 2001, None, 5.0), ("b", 2002, None, 5.0),
    ]
