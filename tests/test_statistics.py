"""Statistics jobs against direct computations on the collected rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalspark.plans import analysis, profiling
from vitalspark.plans.prepare import LABEL, LOG_LABEL, model_table

from table_rows import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return f"{data_dir()}/{request.param}"


@pytest.fixture(scope="module")
def raw(spark, base):
    return spark.read.parquet(f"{base}/indicator_panel.parquet").toPandas()


def numeric(pdf: pd.DataFrame, exclude=("record_id",)) -> list[str]:
    return [c for c in pdf.columns if pd.api.types.is_numeric_dtype(pdf[c]) and c not in exclude]


def pearson(x: np.ndarray, y: np.ndarray):
    ok = ~(np.isnan(x) | np.isnan(y))
    x, y = x[ok], y[ok]
    if len(x) < 2 or x.var() == 0 or y.var() == 0:
        return int(ok.sum()), None
    return int(ok.sum()), float(np.corrcoef(x, y)[0, 1])


def test_corr_matrix_is_pairwise_complete_pearson(spark, base, raw):
    got = {(r.col_a, r.col_b): (r.n, r.corr) for r in analysis.corr_matrix(spark, base).collect()}
    cols = numeric(raw)
    assert len(got) == len(cols) ** 2
    for a in cols:
        for b in cols:
            n, r = pearson(raw[a].astype(float).to_numpy(), raw[b].astype(float).to_numpy())
            gn, gr = got[(a, b)]
            assert gn == n
            if r is None:
                assert gr is None
            else:
                assert gr == pytest.approx(r, abs=1e-9)
            assert got[(b, a)] == got[(a, b)]


def test_corr_with_target_on_model_table(spark, base):
    got = {r.col_name: (r.n, r.corr) for r in analysis.corr_with_target(spark, base).collect()}
    mt = model_table(spark.read.parquet(f"{base}/indicator_panel.parquet")).toPandas()
    y = mt[LABEL].astype(float).to_numpy()
    for c in numeric(mt):
        n, r = pearson(mt[c].astype(float).to_numpy(), y)
        assert got[c][0] == n
        assert (got[c][1] is None) == (r is None)
        if r is not None:
            assert got[c][1] == pytest.approx(r, abs=1e-9)
    assert got[LABEL][1] == pytest.approx(1.0)
    assert LOG_LABEL in got


def test_corr_with_target_by_status(spark, base, raw):
    got = {(r.status, r.col_name): (r.n, r.corr) for r in analysis.corr_with_target_by_status(spark, base).collect()}
    statuses = set(raw["status"].dropna()) | ({None} if raw["status"].isna().any() else set())
    for key in statuses:
        part = raw[raw["status"].isna()] if key is None else raw[raw["status"] == key]
        y = part[LABEL].astype(float).to_numpy()
        for c in numeric(raw, ("record_id", LABEL)):
            n, r = pearson(part[c].astype(float).to_numpy(), y)
            gn, gr = got[(key, c)]
            assert gn == n
            if r is None:
                assert gr is None
            else:
                assert gr == pytest.approx(r, abs=1e-8)


def code_points(text: str) -> bytes:
    """UTF-8 bytes, whose order is code-point order."""
    return text.encode("utf-8")


def test_describe_columns(spark, base, raw):
    got = {r.col_name: r for r in profiling.describe_columns(spark, base).collect()}
    for c in raw.columns:
        if c == "received_at":
            assert c not in got
            continue
        s = raw[c]
        r = got[c]
        if pd.api.types.is_numeric_dtype(s):
            v = s.astype(float).to_numpy()
            v = v[~np.isnan(v)]
            assert r.n == len(v)
            if len(v):
                assert r.mean == pytest.approx(v.mean(), rel=1e-9)
                assert r.min_num == v.min() and r.max_num == v.max()
            if len(v) >= 2:
                assert r.stddev == pytest.approx(v.std(ddof=1), rel=1e-9)
        else:
            v = [x for x in s if x is not None]
            assert r.n == len(v)
            if v:
                assert r.min_text == min(v, key=code_points) and r.max_text == max(v, key=code_points)


def test_bootstrap_interval_within_allowed_band(spark, base, raw):
    got = profiling_ci(spark, base)
    life = raw[LABEL].astype(float).fillna(0.0)
    for year, part in life.groupby(raw["year"]):
        v = part.to_numpy()
        n, m, s = len(v), v.mean(), v.std(ddof=1)
        r = got[int(year)]
        assert r.n_rows == n
        assert r.mean_life == pytest.approx(m, rel=1e-12)
        band = 0.25 * s / math.sqrt(n)
        assert abs(r.ci_lo - (m - 1.96 * s / math.sqrt(n))) <= band
        assert abs(r.ci_hi - (m + 1.96 * s / math.sqrt(n))) <= band
        assert r.ci_lo <= r.mean_life <= r.ci_hi


def profiling_ci(spark, base):
    first = {r.year: r for r in analysis.group_mean_ci(spark, base).collect()}
    again = {r.year: r for r in analysis.group_mean_ci(spark, base).collect()}
    assert first == again
    return first


def test_approx_quantiles_rank_bounds(spark, base, raw):
    got = {r.year: r for r in analysis.approx_life_quantiles_by_year(spark, base).collect()}
    ok = raw["year"].notna() & raw[LABEL].notna() & ~np.isnan(raw[LABEL].astype(float))
    for year, part in raw[ok].groupby("year"):
        v = np.sort(part[LABEL].to_numpy(dtype=float))
        n = len(v)
        r = got[int(year)]
        assert r.n == n
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = np.nonzero(v == p)[0] + 1
            assert len(ranks)
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_distinct_areas(spark, base, raw):
    got = {r.country: r for r in analysis.approx_distinct_areas_by_country(spark, base).collect()}
    rows = raw[raw["country"].notna()]
    for country, part in rows.groupby("country"):
        r = got[country]
        assert r.n_rows == len(part)
        exact = part["area_code"].dropna().nunique()
        assert abs(r.n_areas_est - exact) <= 0.05 * exact


def test_histograms_count_every_value(spark, base, raw):
    for job, n in (
        (profiling.histogram_life_expectancy, len(raw)),
        (profiling.histogram_log_life, len(raw)),
        (profiling.histogram_year, int(raw["year"].notna().sum())),
    ):
        rows = job(spark, base).orderBy("bin").collect()
        assert [r.bin for r in rows] == list(range(10))
        assert sum(r.n for r in rows) == n
        assert all(a.bin_hi == pytest.approx(b.bin_lo) for a, b in zip(rows, rows[1:]))


def test_pivot_sums(spark, base):
    mt = model_table(spark.read.parquet(f"{base}/indicator_panel.parquet"))
    want = mt.where(F.col("status_code").isNotNull()).groupBy("year", "status_code").agg(F.sum(LABEL).alias("s"))
    got = analysis.pivot_sum_by_status_code(spark, base)
    joined = got.join(want, ["year", "status_code"], "full")
    assert joined.where(F.col("s").isNull() | F.col("life_sum").isNull()).count() == 0
    assert joined.where(F.abs(F.col("s") - F.col("life_sum")) > 1e-6).count() == 0
    wide = analysis.spread_by_code(got)
    assert wide.count() == got.select("year").distinct().count()
