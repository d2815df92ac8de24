"""Modelling jobs: split, fit and score the four regressions on the
model-ready table, for the raw and the log target.

Model rows are the model-ready table without rows whose status has no
code. A row trains or tests by a hash of its record id. The training rows
are narrowed to the feature vector and both labels and persisted once for
all fits; every fit is one pass over them. Scores of all models come from
one projection and one aggregate over the model rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.operators import regression as R
from vitalspark.operators.profile import bin_of
from vitalspark.operators.clean import fit_labels
from vitalspark.plans.prepare import FEATURES, LABEL, LABELS, LOG_LABEL, STATUS, STATUS_CODE, model_table
from vitalspark.session import new_run_dir
from vitalspark.sources.tables import panel

SPLIT = "split"
LASSO_PATH = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0)


def model_rows(spark: SparkSession, base: str) -> DataFrame:
    """Model-ready rows with a status code, each tagged 'train' or 'test'."""
    df = model_table(panel(spark, base)).where(F.col(STATUS_CODE).isNotNull())
    return df.withColumn(SPLIT, R.hash_split(F.col("record_id")))


def fitted(rows: DataFrame, labels=LABELS, penalties=R.PENALTIES) -> list[R.Fit]:
    """Fit every (label, penalty) on the training side of ``rows``."""
    train, cached = R.persisted_training(rows.where(F.col(SPLIT) == "train"), FEATURES, labels)
    try:
        return R.fit_all(train, FEATURES, labels, penalties)
    finally:
        cached.unpersist()


def _coefficient_table(spark: SparkSession, fits: list[R.Fit]) -> DataFrame:
    rows = [r for f in fits for r in f.rows()]
    return spark.createDataFrame(rows, "label string, model string, term string, coefficient double")


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """The 19 features of every model row packed in order, beside both labels."""
    df = model_table(panel(spark, base)).where(F.col(STATUS_CODE).isNotNull())
    return df.select(
        "record_id",
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        LABEL,
        LOG_LABEL,
    )


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Side of every model row, by a repeatable hash of its record id."""
    return model_rows(spark, base).select("record_id", SPLIT)


def split_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each label per side."""
    rows = model_rows(spark, base)
    stacked = rows.select(
        SPLIT,
        F.inline(
            F.array(*[F.struct(F.lit(lb).alias("label"), F.col(lb).alias("v")) for lb in LABELS])
        ),
    )
    return stacked.groupBy(SPLIT, "label").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("stddev"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )


def _single_fit(spark: SparkSession, base: str, name: str) -> DataFrame:
    penalty = next(p for p in R.PENALTIES if p.name == name)
    (fit,) = fitted(model_rows(spark, base), [LABEL], [penalty])
    return _coefficient_table(spark, [fit]).select("term", "coefficient")


def fit_ols(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares coefficients of life expectancy on the 19 features."""
    return _single_fit(spark, base, "ols")


def fit_lasso(spark: SparkSession, base: str) -> DataFrame:
    """Lasso coefficients (lambda 0.3) of life expectancy."""
    return _single_fit(spark, base, "lasso")


def fit_ridge(spark: SparkSession, base: str) -> DataFrame:
    """Ridge coefficients (lambda 0.3) of life expectancy."""
    return _single_fit(spark, base, "ridge")


def fit_elastic_net(spark: SparkSession, base: str) -> DataFrame:
    """Elastic-net coefficients (lambda 0.3, alpha 0.8) of life expectancy."""
    return _single_fit(spark, base, "elastic_net")


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Train/test counts, test RMSE and R^2 of all four models for both labels."""
    rows = model_rows(spark, base)
    fits = fitted(rows)
    return R.score_metrics(rows, fits, F.col(SPLIT))


def model_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients and intercept of all eight fits in one table."""
    return _coefficient_table(spark, fitted(model_rows(spark, base)))


def sorted_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Feature coefficients ranked ascending within each fitted model."""
    coefs = model_coefficients(spark, base).where(F.col("term") != "intercept")
    w = Window.partitionBy("label", "model").orderBy("coefficient", "term")
    return coefs.withColumn("coef_rank", F.row_number().over(w).cast("int"))


def predict_test_rows(spark: SparkSession, base: str) -> DataFrame:
    """Prediction of each model for every test row (life expectancy)."""
    rows = model_rows(spark, base)
    fits = fitted(rows, [LABEL])
    test = rows.where(F.col(SPLIT) == "test")
    return R.stacked_predictions(test, fits, ["record_id"]).select(
        "record_id", "model", F.col("actual").alias(LABEL), "prediction"
    )


def residuals(spark: SparkSession, base: str) -> DataFrame:
    """Actual minus predicted for every test row, label and model."""
    rows = model_rows(spark, base)
    fits = fitted(rows)
    test = rows.where(F.col(SPLIT) == "test")
    return R.stacked_predictions(test, fits, ["record_id"]).select(
        "record_id", "label", "model", "actual", (F.col("actual") - F.col("prediction")).alias("residual")
    )


def predicted_vs_actual_density(spark: SparkSession, base: str) -> DataFrame:
    """10x10 joint bin counts of prediction against actual per model (test rows).

    Each model's axes are binned over that model's own range, taken from one
    grouped aggregate that is joined back by model (four rows).
    """
    rows = model_rows(spark, base)
    fits = fitted(rows, [LABEL])
    test = rows.where(F.col(SPLIT) == "test")
    pts = R.stacked_predictions(test, fits, []).select("model", "prediction", "actual")
    bounds = pts.groupBy("model").agg(
        F.min("prediction").alias("plo"),
        F.max("prediction").alias("phi"),
        F.min("actual").alias("alo"),
        F.max("actual").alias("ahi"),
    )
    adj = []
    for lo, hi in (("plo", "phi"), ("alo", "ahi")):
        same = F.col(lo) == F.col(hi)
        adj += [
            F.when(same, F.col(lo) - 0.5).otherwise(F.col(lo)).alias(lo),
            F.when(same, F.col(hi) + 0.5).otherwise(F.col(hi)).alias(hi),
        ]
    # One row per model: bounded by the number of models, so it broadcasts.
    bounds = F.broadcast(bounds.select("model", *adj))
    return (
        pts.join(bounds, "model")
        .select(
            "model",
            bin_of(F.col("prediction"), F.col("plo"), F.col("phi"), 10).alias("bin_pred"),
            bin_of(F.col("actual"), F.col("alo"), F.col("ahi"), 10).alias("bin_actual"),
        )
        .groupBy("model", "bin_pred", "bin_actual")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def lasso_regularization_path(spark: SparkSession, base: str) -> DataFrame:
    """Lasso coefficients of life expectancy along a grid of penalties."""
    rows = model_rows(spark, base)
    penalties = [R.Penalty(str(lam), lam, 1.0) for lam in LASSO_PATH]
    fits = fitted(rows, [LABEL], penalties)
    return _coefficient_table(spark, fits).select(
        F.col("model").cast("double").alias("reg_param"), "term", "coefficient"
    )


def ridge_and_dictionary(spark: SparkSession, base: str) -> tuple[R.Fit, DataFrame]:
    """The ridge fit of life expectancy and the status dictionary it was
    trained with, for scoring rows that arrive later."""
    rows = model_rows(spark, base)
    ridge = next(p for p in R.PENALTIES if p.name == "ridge")
    (fit,) = fitted(rows, [LABEL], [ridge])
    dictionary = fit_labels(panel(spark, base), STATUS, STATUS_CODE)
    return fit, dictionary


def score_all_rows(spark: SparkSession, base: str) -> DataFrame:
    """Ridge predictions for every model row, written as a table and read back."""
    rows = model_rows(spark, base)
    ridge = next(p for p in R.PENALTIES if p.name == "ridge")
    (fit,) = fitted(rows, [LABEL], [ridge])
    out = rows.select("record_id", SPLIT, LABEL, fit.prediction().alias("prediction"))
    path = new_run_dir(spark, "ridge_predictions")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
