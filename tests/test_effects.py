"""Effects within areas, coefficient diagnostics and gains by indicator against direct computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalspark.operators.effects import Effect, centred_within, change_parts, effects_within
from vitalspark.operators.harmonise import indicator_values
from vitalspark.plans.prepare import LABEL, STATUS_CODE
from vitalspark.operators.regression import hash_split

from table_rows import data_dir


@pytest.fixture(scope="module")
def base():
    return f"{data_dir()}/sf0.01"


def clustered(x, y, group):
    """Fit of values less their group's mean, and errors clustered by group, from the full matrices."""
    columns = pd.DataFrame(np.column_stack([x, y]))
    centred = (columns - columns.groupby(group).transform("mean")).to_numpy()
    x, y = centred[:, :-1], centred[:, -1]
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    bread = np.linalg.inv(x.T @ x)
    pulls = pd.DataFrame(x * (y - x @ beta)[:, None]).groupby(group).sum().to_numpy()
    spread = bread @ pulls.T @ pulls @ bread * len(pulls) / (len(pulls) - 1)
    return beta, np.sqrt(np.diag(spread))


def test_effects_equal_a_fit_with_a_constant_per_group(spark):
    rng = np.random.default_rng(5)
    group = rng.permutation(np.arange(400) % 40)
    x = rng.normal(size=(400, 3)) * [1, 50, 0.01] + group[:, None] * 7
    y = x @ [2.0, -0.1, 30.0] + group * 100 + rng.normal(size=400)
    rows = [(int(g), *map(float, r), float(v)) for g, r, v in zip(group, x, y)]
    odd = [(1, None, 1.0, 1.0, 1.0), (2, float("nan"), 1.0, 1.0, 1.0), (900, 1.0, 2.0, 3.0, 4.0), (None, 1.0, None, 3.0, 4.0)]
    df = spark.createDataFrame(rows + odd, "g int, a double, b double, c double, y double")
    beta, errors = clustered(x, y, group)
    dummies = np.eye(40)[group]
    assert np.linalg.lstsq(np.hstack([x, dummies]), y, rcond=None)[0][:3] == pytest.approx(beta, rel=1e-7)
    for shifted in (df, df.withColumn("y", F.when(F.col("g") == 3, F.col("y") + 1000).otherwise(F.col("y")))):
        got = effects_within(shifted, "g", ["a", "b", "c"], "y")
        assert [e.coefficient for e in got] == pytest.approx(beta, rel=1e-7)
        assert [e.std_error for e in got] == pytest.approx(errors, rel=1e-7)
        assert {(e.n_rows, e.n_groups) for e in got} == {(400, len(set(group)))}


def test_effects_without_a_single_solution_are_unknown(spark):
    rows = [(g, 0.1, float(t), 2.0 * t, float(t * g)) for g in range(4) for t in range(3)]
    df = spark.createDataFrame(rows, "g int, same double, a double, b double, y double")
    assert {r.same for r in centred_within(df, "g", ["same"]).collect()} == {0.0}
    for features in (["same", "a"], ["a", "b"]):
        assert [e.coefficient for e in effects_within(df, "g", features, "y")] == [None, None]
    assert effects_within(df.limit(0), "g", ["a"], "y") == [Effect("a", None, None, None, 0, 0)]


def test_gains_use_the_first_and_last_complete_rows(spark):
    rows = [("a", 2000, 1.0, None), ("a", 2001, 50.0, 1.0), ("a", 2004, 60.0, 3.0), ("a", 2003, 0.0, 9.0), ("a", 2005, float("nan"), 3.0), ("b", 2001, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "k string, year int, y double, x double")
    got = change_parts(df, "k", "year", "y", [Effect("x", 4.0, 1.0, 4.0, 9, 3)]).collect()
    assert sorted(map(tuple, got)) == [("a", "unexplained", 2001, 2004, 10.0, None, None, 2.0), ("a", "x", 2001, 2004, 10.0, 1.0, 3.0, 8.0)]
