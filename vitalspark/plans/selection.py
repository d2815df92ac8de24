"""How well the regressions hold up: penalty strengths by cross-validation, and
forecasts of each year from the years before it.

Both jobs read the model rows once. What they fit and score afterwards are
moments of a few folds or years (``moment_fits``).
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators.moment_fits import fit_moments, moments_by_group, squared_error, total
from vitalspark.operators.regression import PENALTIES, Penalty, hash_number
from vitalspark.plans.curation import curated_model_table
from vitalspark.plans.models import LASSO_PATH, SPLIT, model_rows
from vitalspark.plans.prepare import FEATURES, LABEL, STATUS_CODE

FOLDS = 5
#: L1 share of each tuned model, and how far above the lowest error a stronger penalty may be to win.
TUNED = {"lasso": 1.0, "ridge": 0.0, "elastic_net": 0.8}
TOLERANCE = 1.001


def tune_penalty(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated error of every model and penalty strength, and the test error of each model's choice.

    The choice is the strongest penalty whose error is within 0.1 % of the
    model's lowest. Test rows have no part in it.
    """
    fold = F.when(F.col(SPLIT) == "train", hash_number("fold", F.col("record_id")) % FOLDS).otherwise(-1).cast("int")
    parts = moments_by_group(model_rows(spark, base).withColumn("fold", fold), [*FEATURES, LABEL], "fold")
    test = parts.pop(-1, None)
    rows = []
    for name, alpha in TUNED.items():
        errors = {}
        for reg in LASSO_PATH:
            squares = 0.0
            for held_out, part in parts.items():
                others = total(m for k, m in parts.items() if k != held_out)
                squares += squared_error(part, *fit_moments(others, Penalty(name, reg, alpha))) if others else float("nan")
            errors[reg] = sqrt(squares / sum(m.n for m in parts.values())) if parts else float("nan")
        best = max((reg for reg, e in errors.items() if e <= TOLERANCE * min(errors.values())), default=None)
        for reg, error in errors.items():
            chosen = reg == best
            score = sqrt(squared_error(test, *fit_moments(total(parts.values()), Penalty(name, reg, alpha))) / test.n) if chosen and test else None
            rows.append((name, reg, error, chosen, score))
    return spark.createDataFrame(rows if parts else [], "model string, reg_param double, cv_rmse double, is_best boolean, test_rmse double")


def backtest_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Error of each model on every year but the first, fitted on all earlier years of the curated table."""
    years = moments_by_group(curated_model_table(spark, base).where(F.col(STATUS_CODE).isNotNull()).withColumn("of_year", F.col("year")), [*FEATURES, LABEL], "of_year")
    rows, before = [], None
    for year in sorted(years):
        test = years[year]
        for penalty in PENALTIES if before else ():
            squares, spread = squared_error(test, *fit_moments(before, penalty)), float(test.products[-1, -1])
            r2 = 1 - squares / spread if test.low[-1] < test.high[-1] else None
            rows.append((year, penalty.name, before.n, test.n, sqrt(squares / test.n), r2))
        before = before + test if before else test
    return spark.createDataFrame(rows, "test_year int, model string, n_train long, n_test long, rmse double, r2 double")
