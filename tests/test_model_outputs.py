"""Model-table outputs against brute-force computations on collected rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalspark.operators.regression import PENALTIES, hash_split
from vitalspark.plans import analysis, curation, models
from vitalspark.plans.prepare import FEATURES, LABEL, LOG_LABEL, model_table

from table_rows import data_dir
from test_models import exact_fit


@pytest.fixture(scope="module")
def base():
    return f"{data_dir()}/sf0.01"


def numpy_bins(x: np.ndarray) -> np.ndarray:
    lo, hi = np.nanmin(x), np.nanmax(x)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return np.minimum(np.floor((x - lo) / ((hi - lo) / 10)), 9)


def test_pair_density_brute_force(spark, base):
    got = {(r.col_a, r.col_b, r.bin_a, r.bin_b): r.n for r in analysis.pair_density(spark, base).collect()}
    mt = model_table(spark.read.parquet(f"{base}/indicator_panel.parquet")).toPandas()
    cols = FEATURES + [LABEL, LOG_LABEL]
    bins = {c: numpy_bins(mt[c].astype(float).to_numpy()) for c in cols}
    want: dict = {}
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            ok = ~(np.isnan(bins[a]) | np.isnan(bins[b]))
            cells, counts = np.unique(np.stack([bins[a][ok], bins[b][ok]], 1), axis=0, return_counts=True)
            for (x, y), n in zip(cells, counts):
                want[(a, b, int(x), int(y))] = int(n)
    assert got == want


def test_predictions_follow_coefficients(spark, base):
    coefs = models.model_coefficients(spark, base).where(F.col("label") == LABEL).collect()
    beta = {(r.model, r.term): r.coefficient for r in coefs}
    preds = models.predict_test_rows(spark, base).toPandas()
    rows = models.model_rows(spark, base).where(F.col("split") == "test").toPandas()
    x = rows.drop_duplicates("record_id").set_index("record_id")
    assert len(preds) == 4 * len(rows)
    sample = preds.sample(200, random_state=1)
    for r in sample.itertuples():
        want = beta[(r.model, "intercept")] + sum(beta[(r.model, f)] * float(x.at[r.record_id, f]) for f in FEATURES)
        assert r.prediction == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_predicted_vs_actual_counts(spark, base):
    dens = models.predicted_vs_actual_density(spark, base).toPandas()
    preds = models.predict_test_rows(spark, base).toPandas()
    for model, part in preds.groupby("model"):
        bp = numpy_bins(part["prediction"].to_numpy())
        ba = numpy_bins(part[LABEL].to_numpy())
        cells, counts = np.unique(np.stack([bp, ba], 1), axis=0, return_counts=True)
        want = {(int(a), int(b)): int(n) for (a, b), n in zip(cells, counts)}
        mine = dens[dens.model == model]
        assert dict(zip(zip(mine.bin_pred, mine.bin_actual), mine.n)) == want


def test_assembled_features_in_order(spark, base):
    got = models.assemble_features(spark, base).limit(500).collect()
    mt = {r.record_id: r for r in model_table(spark.read.parquet(f"{base}/indicator_panel.parquet")).collect()}
    for r in got:
        src = mt[r.record_id]
        assert r.features == [float(src[f]) for f in FEATURES]
        assert r.life_expectancy == src[LABEL] and r.log_rate == src[LOG_LABEL]


def test_curated_model_table_and_scores(spark, base):
    curated = curation.prepare_curated_model_table(spark, base)
    n = curated.count()
    assert curated.select("record_id").distinct().count() == n
    assert n == curation.dedupe_panel_latest(spark, base).count()
    scores = curation.compare_models_curated(spark, base).collect()
    with_code = curated.where(F.col("status_code").isNotNull()).count()
    assert len(scores) == 8
    assert all(s.n_train + s.n_test == with_code for s in scores)

    rows = curated.where(F.col("status_code").isNotNull()).withColumn("side", hash_split(F.col("record_id"))).toPandas()
    x, train = rows[FEATURES].to_numpy(float), (rows["side"] == "train").to_numpy()
    for s in scores:
        y, penalty = rows[s.label].to_numpy(float), next(p for p in PENALTIES if p.name == s.model)
        beta, intercept = exact_fit(x[train], y[train], penalty.reg, penalty.alpha)
        squares = np.mean((y[~train] - intercept - x[~train] @ beta) ** 2)
        assert (s.rmse, s.r2) == pytest.approx((np.sqrt(squares), 1 - squares / y[~train].var()), rel=1e-4, abs=1e-4)


def test_score_all_rows_covers_every_model_row(spark, base):
    scored = models.score_all_rows(spark, base)
    assert scored.count() == models.model_rows(spark, base).count()
    assert scored.where(F.col("prediction").isNull()).count() == 0


def test_profile_panel_has_right_values_in_every_section(spark, base):
    rows = spark.read.parquet(f"{base}/indicator_panel.parquet").toPandas()
    life = rows.life_expectancy
    found = {}
    for r in analysis.profile_panel(spark, base).collect():
        assert found.setdefault((r.section, r.col_name, r.item), r.value) == r.value
    assert {k[0] for k in found} == {
        "shape", "schema", "statistics", "text_range", "correlation", "frequency", "group_mean", "histogram"
    }
    assert found["shape", None, "n_rows"] == len(rows) and found["shape", None, "n_cols"] == 27
    assert sorted(v for k, v in found.items() if k[0] == "schema") == list(range(27))
    for c in rows.columns:
        assert found["statistics", c, "n_missing"] == rows[c].isna().sum()
        assert found["statistics", c, "n_present"] == rows[c].notna().sum()
    assert found["statistics", "life_expectancy", "mean"] == pytest.approx(life.mean())
    assert found["statistics", "life_expectancy", "stddev"] == pytest.approx(life.std())
    assert found["text_range", "status", min(rows.status.dropna())] == 0
    assert found["correlation", "schooling", "life_expectancy"] == pytest.approx(rows.schooling.corr(life))
    for key in ("country", "status"):
        counts = rows[key].value_counts(dropna=False)
        assert {k[2]: v for k, v in found.items() if k[:2] == ("frequency", key)} == {
            None if pd.isna(k) else k: n for k, n in counts.items()
        }
    assert found["group_mean", "year", "2007"] == pytest.approx(life[rows.year == 2007].mean())
    bins = [v for k, v in found.items() if k[:2] == ("histogram", "life_expectancy")]
    assert len(bins) == 10 and sum(bins) == life.notna().sum()
