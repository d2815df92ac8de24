"""Cross-validation and yearly backtests against direct fits on the same rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from vitalspark.operators.regression import PENALTIES
from vitalspark.plans import curation, models, selection
from vitalspark.plans.prepare import FEATURES, LABEL, STATUS_CODE

from table_rows import assert_same_rows, data_dir
from test_models import exact_fit


def rmse(x, y, beta, intercept):
    return float(np.sqrt(np.mean((y - intercept - x @ beta) ** 2)))


@pytest.fixture(scope="module")
def base():
    return f"{data_dir()}/sf0.01"


def test_cross_validated_errors_equal_direct_fits(spark, base):
    got = selection.tune_penalty(spark, base).collect()
    rows = models.model_rows(spark, base).select("record_id", "split", LABEL, *FEATURES).toPandas()
    x, y, train = rows[FEATURES].to_numpy(float), rows[LABEL].to_numpy(float), (rows["split"] == "train").to_numpy()
    fold = np.array([int(hashlib.md5(f"fold:{i}".encode()).hexdigest()[:8], 16) % 5 for i in rows["record_id"]])
    assert len(got) == 21
    for r in got:
        alpha = selection.TUNED[r.model]
        if r.reg_param in (0.03, 1.0):
            squares = 0.0
            for k in range(5):
                fit = exact_fit(x[train & (fold != k)], y[train & (fold != k)], r.reg_param, alpha)
                out = train & (fold == k)
                squares += out.sum() * rmse(x[out], y[out], *fit) ** 2
            assert r.cv_rmse == pytest.approx(np.sqrt(squares / train.sum()), rel=1e-8)
        if r.is_best:
            assert r.test_rmse == pytest.approx(rmse(x[~train], y[~train], *exact_fit(x[train], y[train], r.reg_param, alpha)), rel=1e-8)
        else:
            assert r.test_rmse is None
    for model in selection.TUNED:
        of_model = {r.reg_param: r for r in got if r.model == model}
        good = [reg for reg, r in of_model.items() if r.cv_rmse <= 1.001 * min(o.cv_rmse for o in of_model.values())]
        assert [reg for reg, r in of_model.items() if r.is_best] == [max(good)]


def test_backtests_equal_direct_fits(spark, base):
    got = {(r.test_year, r.model): r for r in selection.backtest_by_year(spark, base).collect()}
    rows = curation.curated_model_table(spark, base).where(F.col(STATUS_CODE).isNotNull()).select(LABEL, *FEATURES).toPandas()
    x, y, year = rows[FEATURES].to_numpy(float), rows[LABEL].to_numpy(float), rows["year"].to_numpy()
    years = sorted(set(year))
    assert len(got) == 4 * (len(years) - 1)
    for when in (years[1], years[2], years[-1]):
        train, test = year < when, year == when
        for p in PENALTIES:
            r = got[when, p.name]
            direct = rmse(x[test], y[test], *exact_fit(x[train], y[train], p.reg, p.alpha))
            assert (r.n_train, r.n_test) == (train.sum(), test.sum())
            assert r.rmse == pytest.approx(direct, rel=1e-7)
            assert r.r2 == pytest.approx(1 - direct**2 / y[test].var(), rel=1e-7, abs=1e-7)


def test_later_years_change_nothing_earlier(spark, base, monkeypatch):
    table = curation.curated_model_table(spark, base)
    before = selection.backtest_by_year(spark, base).where("test_year <= 2010").collect()
    changed = table.withColumn(LABEL, F.when(F.col("year") > 2010, F.col(LABEL) * 3 + 7).otherwise(F.col(LABEL)))
    monkeypatch.setattr(selection, "curated_model_table", lambda *_: changed)
    assert_same_rows(selection.backtest_by_year(spark, base).where("test_year <= 2010").collect(), before, tol=1e-9)
