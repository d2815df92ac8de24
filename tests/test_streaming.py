"""Streaming jobs on arriving files built here: each job runs over a first
wave of files, stops, and resumes from its checkpoint after a second wave
lands; the final tables must equal the batch answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitalspark.operators.curate import failures, latest_per_key, rule_flags
from vitalspark.plans.profiling import country_year_mean
from vitalspark.session import new_run_dir
from vitalspark.sources.tables import panel
from vitalspark.streaming import jobs

from table_rows import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def waves(spark):
    """The odd panel split by arrival time into two waves of files."""
    base = f"{data_dir()}/odd"
    rows = panel(spark, base)
    cut = dt.datetime(2012, 1, 1)
    root = new_run_dir(spark, "t-stream")
    staged = []
    for i, part in enumerate((rows.where(F.col("received_at") < cut), rows.where(F.col("received_at") >= cut))):
        path = f"{root}/wave{i}"
        part.repartition(3).write.parquet(path)
        staged.append(path)
    return base, rows, root, staged


def land(wave: str, landing: str, tag: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(wave):
        if name.endswith(".parquet"):
            os.rename(os.path.join(wave, name), os.path.join(landing, f"{tag}-{name}"))


def replay(spark, waves, start):
    base, rows, root, staged = waves
    run = new_run_dir(spark, "t-run")
    landing = f"{run}/landing"
    copies = []
    for i, wave in enumerate(staged):
        copy = f"{run}/copy{i}"
        spark.read.parquet(wave).write.parquet(copy)
        copies.append(copy)
    for i, copy in enumerate(copies):
        land(copy, landing, f"w{i}")
        start(jobs.arrivals(spark, landing, rows.schema, max_files=2), run, f"{run}/checkpoint")
    return run


def as_sorted(df):
    return sorted(df.select([F.col(c).cast("string") for c in df.columns]).collect())


def test_curated_stream_equals_batch_latest(spark, waves):
    run = replay(spark, waves, lambda s, r, c: jobs.curate_stream(s, f"{r}/curated", c, compact_every=2))
    got = jobs.curated_table(spark, f"{run}/curated")
    assert as_sorted(got) == as_sorted(latest_per_key(waves[1]))


def test_validation_stream_splits_without_loss(spark, waves):
    base, rows = waves[0], waves[1]
    countries = spark.read.parquet(f"{base}/countries.parquet")
    areas = spark.read.parquet(f"{base}/area_registry.parquet")
    run = replay(spark, waves, lambda s, r, c: jobs.validate_stream(s, countries, areas, f"{r}/out", c))
    quarantined = jobs.quarantine_table(spark, f"{run}/out")
    accepted = jobs.accepted_table(spark, f"{run}/out")
    want = failures(rule_flags(rows, countries, areas))
    assert as_sorted(quarantined) == as_sorted(want)
    bad_ids = {r.record_id for r in want.select("record_id").distinct().collect()}
    ok_rows = rows.where(~F.col("record_id").isin(list(bad_ids)))
    assert accepted.count() == ok_rows.count()
    assert not ({r.record_id for r in accepted.select("record_id").collect()} & bad_ids)


def test_yearly_trend_stream(spark, waves):
    run = replay(spark, waves, lambda s, r, c: jobs.yearly_trend_stream(s, f"{r}/trend", c))
    got = {r.year: (r.n_valid, r.mean_life) for r in jobs.latest_snapshot(spark, f"{run}/trend").collect()}
    life = F.when(~F.isnan("life_expectancy"), F.col("life_expectancy"))
    want = (
        waves[1].where(F.col("year").isNotNull()).groupBy("year").agg(F.count(life).alias("n"), F.avg(life).alias("m"))
    )
    for r in want.collect():
        assert got[r.year][0] == r.n
        assert got[r.year][1] == pytest.approx(r.m, rel=1e-12)
    assert len(got) == want.count()


def test_latest_snapshot_skips_half_written_ones(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/batch_id=9")
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/batch_id=10")
    assert jobs.latest_snapshot(spark, str(tmp_path)).count() == 3


def test_country_year_mean_stream_equals_batch(spark, waves):
    run = replay(spark, waves, lambda s, r, c: jobs.country_year_mean_stream(s, f"{r}/means", c))
    assert_same_rows(jobs.latest_snapshot(spark, f"{run}/means").collect(), country_year_mean(spark, waves[0]).collect())


def test_a_table_without_newer_deltas_is_read_as_it_was_folded(spark, waves, capsys):
    root = replay(spark, waves, lambda s, r, c: jobs.curate_stream(s, f"{r}/curated", c, compact_every=1))
    table = jobs.curated_table(spark, f"{root}/curated")
    table.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert table.count() == table.select("country", "area_code", "year").distinct().count() > 0
