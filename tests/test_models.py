"""The fitted models against an exact solve of the same objective, and the
scores against a direct computation from the predictions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.operators.regression import PENALTIES
from vitalspark.plans import models
from vitalspark.plans.prepare import FEATURES, LABEL, LABELS

from table_rows import data_dir


def exact_fit(x: np.ndarray, y: np.ndarray, reg: float, alpha: float) -> tuple[np.ndarray, float]:
    """Minimise 1/2 mean((y~ - z w)^2) + (reg/sd_y)(alpha |w|_1 + (1-alpha)/2 |w|^2)
    by cyclic coordinate descent to convergence; return original-unit
    coefficients and intercept."""
    mx, sx = x.mean(0), x.std(0)
    my, sy = y.mean(), y.std()
    keep = sx > 0
    z = np.zeros_like(x)
    z[:, keep] = (x[:, keep] - mx[keep]) / sx[keep]
    yt = (y - my) / sy
    lam = reg / sy
    n, k = z.shape
    if reg == 0:
        w = np.zeros(k)
        w[keep] = np.linalg.lstsq(z[:, keep], yt, rcond=None)[0]
    else:
        g = z.T @ z / n
        c = z.T @ yt / n
        w = np.zeros(k)
        for _ in range(200000):
            prev = w.copy()
            for j in np.nonzero(keep)[0]:
                rho = c[j] - g[j] @ w + g[j, j] * w[j]
                w[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0.0) / (g[j, j] + lam * (1 - alpha))
            if np.max(np.abs(w - prev)) < 1e-13:
                break
    beta = np.zeros(k)
    beta[keep] = w[keep] * sy / sx[keep]
    return beta, my - beta @ mx


@pytest.fixture(scope="module")
def fitted_tables(spark):
    base = f"{data_dir()}/sf0.01"
    rows = models.model_rows(spark, base)
    train = rows.where(F.col("split") == "train").select(*FEATURES, *LABELS).toPandas()
    coefs = models.model_coefficients(spark, base).collect()
    return train, {(r.label, r.model, r.term): r.coefficient for r in coefs}


@pytest.mark.parametrize("label", LABELS)
@pytest.mark.parametrize("penalty", PENALTIES, ids=[p.name for p in PENALTIES])
def test_coefficients_are_the_exact_minimiser(fitted_tables, label, penalty):
    train, got = fitted_tables
    x = train[FEATURES].to_numpy(dtype=float)
    y = train[label].to_numpy(dtype=float)
    beta, b0 = exact_fit(x, y, penalty.reg, penalty.alpha)
    for name, want in zip(FEATURES + ["intercept"], list(beta) + [b0]):
        have = got[(label, penalty.name, name)]
        assert have == pytest.approx(want, rel=1e-4, abs=1e-6 * max(1.0, abs(b0))), name


def test_compare_models_scores_match_residuals(spark):
    base = f"{data_dir()}/sf0.01"
    scores = {(r.label, r.model): r for r in models.compare_models(spark, base).collect()}
    res = (
        models.residuals(spark, base)
        .groupBy("label", "model")
        .agg(F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"), F.count(F.lit(1)).alias("n"), F.var_pop("actual").alias("spread"))
        .collect()
    )
    assert len(res) == 8
    for r in res:
        s = scores[(r.label, r.model)]
        assert s.n_test == r.n
        assert s.rmse == pytest.approx(r.rmse, rel=1e-9)
        assert s.r2 == pytest.approx(1 - r.rmse**2 / r.spread, rel=1e-9)


def test_split_is_repeatable_and_about_seventy_percent(spark):
    base = f"{data_dir()}/sf0.01"
    a = models.train_test_split(spark, base)
    b = models.train_test_split(spark, base).repartition(7)
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("split") == "train").count() / a.count()
    assert 0.65 < share < 0.75


def test_lasso_path_keeps_dropped_features_at_zero(spark):
    base = f"{data_dir()}/sf0.01"
    path = models.lasso_regularization_path(spark, base).where(F.col("term") != "intercept").collect()
    by_term: dict[str, list[tuple[float, float]]] = {}
    for r in path:
        by_term.setdefault(r.term, []).append((r.reg_param, r.coefficient))
    for term, pts in by_term.items():
        pts.sort()
        zero_seen = False
        for _, c in pts:
            if zero_seen:
                assert abs(c) < 1e-9, term
            zero_seen = zero_seen or abs(c) < 1e-12


def test_sorted_coefficients_rank_ascending(spark):
    base = f"{data_dir()}/sf0.01"
    rows = models.sorted_coefficients(spark, base).collect()
    groups: dict[tuple[str, str], list] = {}
    for r in rows:
        groups.setdefault((r.label, r.model), []).append(r)
    assert len(groups) == 8
    for g in groups.values():
        g.sort(key=lambda r: r.coef_rank)
        assert [r.coef_rank for r in g] == list(range(1, len(FEATURES) + 1))
        assert all(a.coefficient <= b.coefficient for a, b in zip(g, g[1:]))


def test_label_is_never_a_feature():
    assert LABEL not in FEATURES


def test_training_rows_are_checked(spark):
    from vitalspark.operators.regression import TrainingError, persisted_training

    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, None, 5.0)], "a double, b double, y double")
    with pytest.raises(TrainingError, match="b"):
        persisted_training(df, ["a", "b"], ["y"])
    with pytest.raises(TrainingError, match="labels used as features"):
        persisted_training(df, ["a", "y"], ["y"])
    with pytest.raises(TrainingError, match="no training rows"):
        persisted_training(df.where("a > 10"), ["a"], ["y"])
