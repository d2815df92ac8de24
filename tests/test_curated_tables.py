"""Merging into a keyed table, and the history of versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalspark.plans import curation
from vitalspark.plans.curation_sql import PANEL_REVISION_HISTORY_SQL
from vitalspark.session import new_run_dir
from vitalspark.sources import keyed_table
from vitalspark.sources.keyed_table import KeyedTable
from vitalspark.sources.tables import panel

from table_rows import assert_same_rows, data_dir, duck

SCHEMA = "record_id long, country string, area_code string, year int, received_at timestamp_ntz, remarks string"


def at(day):
    return dt.datetime(2010, 1, 1) + dt.timedelta(day)


@pytest.fixture
def table(spark):
    rows = spark.createDataFrame([(i, "c", f"a{i}", 2001, at(i % 7), "first") for i in range(60)], SCHEMA)
    table = KeyedTable(spark, new_run_dir(spark, "test-keyed"), rows.schema, 8)
    assert table.merge(rows) == list(range(8))
    return table


def test_merge_rewrites_only_touched_buckets(spark, table):
    before = table.folders()
    news = spark.createDataFrame([(900, "c", "a3", 2001, at(9), "newer"), (901, "c", "a4", 2001, at(0), "older"), (902, "c", None, 2001, at(9), "no key")], SCHEMA)
    (touched,) = table.merge(news)
    after = table.folders()
    assert {b for b in after if after[b] != before[b]} == {touched}
    got = {r.area_code: (r.record_id, r.remarks) for r in table.read().collect()}
    assert len(got) == table.read().count() == 60
    assert got["a3"] == (900, "newer") and got["a4"] == (4, "first")
    assert table.merge(news) == [] and table.folders() == after


def test_unfinished_commit_is_ignored(spark, table):
    before = table.folders()
    spark.createDataFrame([(0, "nowhere")], "bucket int, folder string").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.root}/commits/000000001")
    assert table.folders() == before
    assert table.merge(spark.createDataFrame([(1, "new", "z", 2001, at(0), "x")], SCHEMA))
    assert table.read().count() == 61


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    table = KeyedTable(spark, new_run_dir(spark, "test-none"), none.schema, 4)
    assert table.merge(none) == [] and table.read().count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history(spark, folder):
    base = f"{data_dir()}/{folder}"
    got = curation.panel_revision_history(spark, base)
    assert_same_rows(got.collect(), duck(base).execute(PANEL_REVISION_HISTORY_SQL).fetchall())
    current, latest = got.where("valid_to IS NULL").select("record_id"), curation.dedupe_panel_latest(spark, base).select("record_id")
    assert current.exceptAll(latest).count() == latest.exceptAll(current).count() == 0


def test_equal_missing_values_are_no_change(spark):
    from vitalspark.operators.curate import versions

    nan = float("nan")
    rows = [(1, "c", "a", 2001, at(0), "x", nan, None), (2, "c", "a", 2001, at(1), "x", nan, None), (3, "c", "a", 2001, at(1), "X", 1.0, None), (3, "c", "a", 2001, at(1), "X", 1.0, None)]
    df = spark.createDataFrame(rows, SCHEMA + ", v double, w int")
    got = versions(df, ["remarks", "v", "w"]).orderBy("version_no").collect()
    assert [(r.record_id, r.valid_from, r.valid_to, r.changed_columns) for r in got] == [(1, at(0), at(1), []), (2, at(1), at(1), []), (3, at(1), None, ["remarks", "v"])]


def test_first_rows_are_stored_without_looking_for_known_ones(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "c", f"a{i % 5}", 2001, at(i), "x") for i in range(10)], SCHEMA)
    table, read, looked = KeyedTable(spark, new_run_dir(spark, "test-first"), rows.schema, 4), KeyedTable.read, []
    monkeypatch.setattr(KeyedTable, "read", lambda self, *buckets: looked.append(buckets) or read(self, *buckets))
    assert table.merge(rows) and not looked
    assert sorted(r.record_id for r in table.read().collect()) == [5, 6, 7, 8, 9]
    assert table.merge(rows) == []


def test_stored_rows_with_one_per_key_are_merged_without_another_copy(spark, monkeypatch):
    rows = lambda *values: spark.createDataFrame(values, "k string, v long, note string")
    first = rows(("a", 1, "x"), ("b", 5, None), ("c", 2, "y"))
    table = keyed_table.KeyedTable(spark, new_run_dir(spark, "test-merge"), first.schema, 4, ("k",), ("v",))
    monkeypatch.setattr(keyed_table, "materialized", lambda df: pytest.fail("copied again"))
    assert table.merge(first, one_per_key=True)
    assert table.merge(first, one_per_key=True) == []
    table.merge(rows(("a", 3, "new"), ("b", 4, "older"), ("d", 1, "more")), one_per_key=True)
    assert sorted(map(tuple, table.read().collect())) == [("a", 3, "new"), ("b", 5, None), ("c", 2, "y"), ("d", 1, "more")]
