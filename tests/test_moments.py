"""Pair moments: merging, groups far apart, constant and missing columns."""

from __future__ import annotations

import numpy as np
import pytest

from vitalspark.operators.moments import MOMENTS, _of_rows, merged, pair_moments
from vitalspark.operators.stats import corr_matrix, corr_with


def test_groups_far_from_each_other_keep_their_correlation(spark):
    rows = [("near", float(i), 2.0 * i) for i in range(5)] + [("far", 3e7 + i / 8, 3e7 - i / 8) for i in range(5)] + [("flat", 0.1, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, x double, y double").repartition(4)
    got = {r.k: (r.n, r.corr) for r in corr_with(df, "y", ["x"], ["k"]).collect()}
    assert got["flat"] == (5, None)
    assert got["near"] == (5, pytest.approx(1.0)) and got["far"] == (5, pytest.approx(-1.0))


def test_common_rows_far_from_a_columns_mean(spark):
    rows = [(3e9 + i / 4, float(i)) for i in range(6)] + [(float(i), None) for i in range(300)]
    got = {(r.col_a, r.col_b): (r.n, r.corr) for r in corr_matrix(spark.createDataFrame(rows, "x double, y double").repartition(3), ["x", "y"]).collect()}
    assert got["x", "y"] == got["y", "x"] == (6, pytest.approx(1.0))
    assert got["x", "x"] == (306, 1.0)


def test_empty_and_missing_columns(spark):
    df = spark.createDataFrame([(1.0, None)], "x double, y double")
    for table, n in ((df, 1), (df.where("x > 5"), 0)):
        assert [tuple(r) for r in corr_with(table, "x", ["y", "x"]).collect()] == [("y", 0, None), ("x", n, None)]
        assert {(r.col_a, r.col_b): (r.n, r.corr) for r in corr_matrix(table, ["x", "y"]).collect()} == {
            ("x", "x"): (n, None), ("x", "y"): (0, None), ("y", "x"): (0, None), ("y", "y"): (0, None)
        }


def test_parts_merge_to_the_moments_of_all_rows(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(500, 3)) * [1, 100, 1e-3] + [0, 1e6, 5]
    x[rng.random(x.shape) < 0.2] = np.nan
    a, b = np.array([0, 0, 1, 2]), np.array([0, 1, 2, 2])
    whole = _of_rows(x, a, b)
    parts = [_of_rows(part, a, b) for part in np.split(x, [3, 3, 200])]
    together = parts[0]
    for part in parts[1:]:
        together = merged(together, part)
    assert np.allclose(together, whole, rtol=1e-9)
    for i, (p, q) in enumerate(zip(a, b)):
        both = x[~np.isnan(x[:, p]) & ~np.isnan(x[:, q])]
        assert whole[0, i] == len(both)
        assert whole[5, i] == pytest.approx(((both[:, p] - both[:, p].mean()) * (both[:, q] - both[:, q].mean())).sum())
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in x], "x double, y double, z double").repartition(5)
    got = {(r["a"], r["b"]): [r[m] for m in MOMENTS] for r in pair_moments(df, ["x", "y", "z"], list(zip(a.tolist(), b.tolist()))).collect()}
    assert all(np.allclose(got[p, q], whole[:, i], rtol=1e-9) for i, (p, q) in enumerate(zip(a.tolist(), b.tolist())))
