"""CSV sources, saved stages, cleaning expressions and upserts on small
rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from vitalspark.functions.columns import clean_amount, log_transform
from vitalspark.operators.clean import fill_missing, fit_labels
from vitalspark.operators.curate import latest_per_key, upsert_latest
from vitalspark.plans import prepare
from vitalspark.session import new_run_dir
from vitalspark.sources.csv import read_csv, write_csv
from vitalspark.sources.ingest import ingest_csv, quarantine
from vitalspark.sources.stages import complete_attempt, stage_roundtrip, write_stage

SCHEMA = "id bigint, name string, amount double, n int, at timestamp_ntz, note string"


def odd_rows():
    # Made-up rows exercising quoting, blanks, NULLs, NaN and non-ASCII text.
    return [
        (1, "plain", 1.5, 3, dt.datetime(2001, 2, 3, 4, 5, 6, 123456), "a, b"),
        (2, " spaced ", float("nan"), None, dt.datetime(2010, 1, 1), 'say "hi"'),
        (3, "", None, 0, None, "line one\nline two"),
        (4, None, -0.0, -7, dt.datetime(2022, 12, 31, 23, 59, 59, 999999), "Zéliøårå ß"),
        (4, None, -0.0, -7, dt.datetime(2022, 12, 31, 23, 59, 59, 999999), "Zéliøårå ß"),
        (5, "NaN", 1e300, 2147483647, dt.datetime(2005, 6, 7), "x" * 5000),
    ]


def rows_equal(a, b) -> bool:
    def norm(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    return sorted(map(norm, a), key=repr) == sorted(map(norm, b), key=repr)


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(odd_rows(), SCHEMA)
    path = new_run_dir(spark, "t-csv")
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, schema=df.schema)
    assert back.columns == df.columns
    assert rows_equal(back.collect(), df.collect())
    assert not any(n.startswith("_c") for n in back.columns)


def test_csv_inferred_types(spark):
    df = spark.createDataFrame(odd_rows(), SCHEMA)
    path = new_run_dir(spark, "t-csv-infer")
    write_csv(df, path)
    back = read_csv(spark, path)
    types = dict(back.dtypes)
    assert types["id"] in ("int", "bigint") and types["n"] in ("int", "bigint")
    assert types["amount"] == "double" and types["name"] == "string"
    assert types["at"].startswith("timestamp")


def test_ingest_quarantines_malformed_records(spark):
    src = new_run_dir(spark, "t-ingest")
    os.makedirs(src)
    # Made-up delivery: two good records, one with a missing field, one with a bad number.
    with open(os.path.join(src, "upload.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,name,amount,n,at,note\n")
        fh.write('1,a,1.5,2,2001-02-03 04:05:06.123456,"x, y"\n')
        fh.write("2,b,2.5\n")
        fh.write("3,c,not-a-number,4,2001-02-03 04:05:06.000000,z\n")
        fh.write('4,"",,5,,""\n')
    schema = spark.createDataFrame([], SCHEMA).schema
    out_dir = new_run_dir(spark, "t-ingested")
    out = ingest_csv(spark, src, schema, out_dir)
    got = {r.id: r for r in out.collect()}
    assert set(got) == {1, 4}
    assert got[4].name == "" and got[4].amount is None and got[4].note == ""
    assert len(quarantine(spark, out_dir).collect()) == 2


def test_ingest_quarantine_holds_file_and_text(spark):
    src = new_run_dir(spark, "t-ingest2")
    os.makedirs(src)
    # Made-up delivery with one record that has too few fields.
    with open(os.path.join(src, "batch.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,name,amount,n,at,note\n1,a,1.5,2,2001-02-03 04:05:06.123456,ok\n2,b\n")
    schema = spark.createDataFrame([], SCHEMA).schema
    out_dir = new_run_dir(spark, "t-ingested2")
    accepted = ingest_csv(spark, src, schema, out_dir)
    assert [r.id for r in accepted.collect()] == [1]
    q = quarantine(spark, out_dir).collect()
    assert len(q) == 1 and q[0]._raw_record.startswith("2,b") and q[0]._source_file.endswith("batch.csv")


def test_stage_round_trip_drops_row_index(spark):
    df = spark.createDataFrame(odd_rows(), SCHEMA)
    staged = df.select(F.monotonically_increasing_id().alias("_c0"), *df.columns)
    back = stage_roundtrip(staged, new_run_dir(spark, "t-stage"))
    assert back.columns == df.columns and back.schema == df.schema
    assert rows_equal(back.collect(), df.collect())


def test_partial_stage_counts_as_absent(spark):
    root = new_run_dir(spark, "t-partial")
    df = spark.createDataFrame(odd_rows(), SCHEMA)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        write_stage(df, root, "s")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert complete_attempt(spark, root, "s") is None
    done = write_stage(df, root, "s")
    assert complete_attempt(spark, root, "s").endswith(done.rsplit("/", 1)[1])


@pytest.mark.parametrize(
    "text,value",
    [
        ("$1,234.99", 1234),
        ("#-56.7", 56),
        ("-0.9", 0),
        (" 42 ", 42),
        ("1.23456789E7", 12345678),
        ("2147483647", 2147483647),
        ("", None),
        ("n/a", None),
        ("NaN", None),
        ("..", None),
        ("unknown", None),
        ("(12)", None),
        (None, None),
        ("3000000000", None),
        ("\t7\n", 7),
    ],
)
def test_clean_amount(spark, text, value):
    got = spark.createDataFrame([(text,)], "gdp string").select(clean_amount("gdp").alias("v")).first().v
    assert got == value


def test_log_transform_inverts(spark):
    rows = spark.createDataFrame([(0.0,), (65.5,), (None,), (float("nan"),), (-1.0,), (-2.0,)], "x double")
    got = [r.y for r in rows.select(log_transform("x").alias("y")).collect()]
    assert got[0] == 0.0 and math.isclose(math.expm1(got[1]), 65.5)
    assert got[2:] == [None, None, None, None]


def test_fill_is_idempotent_and_leaves_text(spark):
    df = spark.createDataFrame(odd_rows(), SCHEMA)
    once = fill_missing(df, 0)
    twice = fill_missing(once, 0)
    assert rows_equal(once.collect(), twice.collect())
    r = {x.id: x for x in once.collect()}
    assert r[2].amount == 0.0 and r[2].n == 0 and r[3].amount == 0.0
    assert r[4].name is None and r[3].at is None


def test_label_codes_follow_code_points(spark):
    df = spark.createDataFrame([("b",), ("B",), (" b",), ("é",), (None,), ("b",)], "s string")
    codes = {r.s: r.code for r in fit_labels(df, "s", "code").collect()}
    assert codes == {" b": 0, "B": 1, "b": 2, "é": 3}


def panel_like(rows):
    return [
        dict(country=c, area_code=a, year=y, received_at=t, record_id=r, v=v)
        for c, a, y, t, r, v in rows
    ]


def test_latest_per_key_and_upsert(spark):
    t = dt.datetime
    # Made-up revisions: key k1 revised twice, one exact copy, a tie broken by record id, a NULL key.
    rows = [
        ("X", "A-1", 2001, t(2002, 1, 1), 1, 1.0),
        ("X", "A-1", 2001, t(2003, 1, 1), 2, 2.0),
        ("X", "A-1", 2001, t(2003, 1, 1), 2, 2.0),
        (" X", "A-1", 2001, t(2001, 1, 1), 3, 3.0),
        ("Y", "B-1", 2005, t(2006, 1, 1), 4, 4.0),
        ("Y", "B-1", 2005, t(2006, 1, 1), 5, 5.0),
        (None, "B-1", 2005, t(2009, 1, 1), 6, 6.0),
    ]
    schema = "country string, area_code string, year int, received_at timestamp_ntz, record_id bigint, v double"
    df = spark.createDataFrame(rows, schema)
    latest = {(r.country, r.year): r.record_id for r in latest_per_key(df).collect()}
    assert latest == {("X", 2001): 2, (" X", 2001): 3, ("Y", 2005): 5}
    early = df.where(F.col("received_at") < F.lit(t(2003, 1, 1)))
    late = df.where(F.col("received_at") >= F.lit(t(2003, 1, 1)))
    merged = upsert_latest(latest_per_key(early), late)
    again = upsert_latest(merged, late)
    assert sorted(merged.collect()) == sorted(latest_per_key(df).collect())
    assert sorted(again.collect()) == sorted(merged.collect())


def test_model_table_has_no_missing_numbers(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/odd"
    mt = prepare.model_table(spark.read.parquet(f"{base}/indicator_panel.parquet"))
    nums = [c for c, k in mt.dtypes if k in ("int", "bigint", "double") and c != "status_code"]
    bad = mt.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in nums]).first()
    assert all(v == 0 for v in bad)
    assert mt.where(F.col("gdp") < 0).count() == 0
    assert mt.columns[:3] == ["record_id", "year", "status_code"] and mt.columns[-1] == "log_rate"


def test_run_dirs_are_fresh(spark):
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")
    assert uuid.UUID(new_run_dir(spark, "x").rsplit("-", 1)[1])


def test_large_partitions_become_several_csv_files(spark, monkeypatch):
    monkeypatch.setattr("vitalspark.sources.csv.FILE_ROWS", 10)
    path = new_run_dir(spark, "csv_files")
    write_csv(spark.range(35).coalesce(1), path)
    back = read_csv(spark, path)
    assert len(back.inputFiles()) == 4
    assert sorted(r.id for r in back.collect()) == list(range(35))
