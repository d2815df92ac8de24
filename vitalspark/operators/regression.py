"""Regularised linear regression with MLlib and its scoring.

Fitting uses MLlib's ``LinearRegression`` with the normal-equation solver:
one pass over the training rows builds the feature Gram matrix on the
executors (tree aggregate), and the solve runs on that small matrix
(Cholesky without an L1 term, OWL-QN with one). The objective, with
standardised features and a label standardised by its population
deviation, is

    1/2 * mean((y~ - z.w)^2) + (lambda / sigma_y) * (alpha * |w|_1 + (1 - alpha)/2 * |w|^2)

and the fitted coefficients are reported in original units.

Scoring never goes through a Python or vector UDF: a fitted model becomes
a plain SQL expression ``intercept + sum(beta_j * x_j)``, so all models
score in one projection inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.profile import q

# Iteration cap and tolerance of the L1 solver; tight enough that the fit is
# the minimiser to well below display precision.
MAX_ITER = 1000
TOL = 1e-12


@dataclass(frozen=True)
class Penalty:
    """A named penalty: strength ``reg`` and L1 share ``alpha``."""

    name: str
    reg: float
    alpha: float


# The four penalties compared: least squares, lasso, ridge and elastic net.
PENALTIES = (
    Penalty("ols", 0.0, 0.0),
    Penalty("lasso", 0.3, 1.0),
    Penalty("ridge", 0.3, 0.0),
    Penalty("elastic_net", 0.3, 0.8),
)


@dataclass(frozen=True)
class Fit:
    """Coefficients of one fitted model in original units."""

    label: str
    model: str
    terms: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        """``intercept + sum(beta_j * x_j)`` as a column expression."""
        expr = F.lit(self.intercept)
        for t, b in zip(self.terms, self.coefficients):
            expr = expr + F.lit(b) * q(t).cast("double")
        return expr

    def rows(self) -> list[tuple[str, str, str, float]]:
        """``(label, model, term, coefficient)`` rows, intercept last."""
        out = [(self.label, self.model, t, float(b)) for t, b in zip(self.terms, self.coefficients)]
        out.append((self.label, self.model, "intercept", float(self.intercept)))
        return out


def hash_number(salt: str, key: Column) -> Column:
    """The first 8 hex digits of md5('<salt>:<key>') as a number."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_split(key: Column, seed: int = 42, train_percent: int = 70) -> Column:
    """'train' or 'test' from ``hash_number`` mod 100.

    The side depends on the key alone, never on partitioning or row order,
    so every rerun and every recomputed task agrees.
    """
    return F.when(hash_number(str(seed), key) % 100 < train_percent, F.lit("train")).otherwise(F.lit("test"))


class TrainingError(ValueError):
    """Training rows that no fit can use."""


def persisted_training(df: DataFrame, features: Sequence[str], labels: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Training rows narrowed to the feature vector and labels, persisted for many fits.

    One aggregate over the persisted rows (which also fills the cache)
    checks that there are rows and that no feature or label is NULL or NaN;
    a label may not also be a feature. Failures raise ``TrainingError``
    naming the offending columns. Returns the rows to fit on and the
    persisted frame, which the caller unpersists after the fits.
    """
    leaked = sorted(set(features) & set(labels))
    if leaked:
        raise TrainingError(f"labels used as features: {leaked}")
    cols = list(features) + list(labels)
    missing = F.lit(False)
    for c in cols:
        missing = missing | q(c).isNull() | F.isnan(q(c).cast("double"))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    narrow = (
        vectors.transform(df.select(*[q(c).alias(c) for c in cols], missing.alias("__missing")))
        .select("features", *labels, "__missing")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    row = narrow.agg(F.count(F.lit(1)).alias("rows"), F.count_if("__missing").alias("bad")).first()
    if row["rows"] == 0 or row["bad"]:
        narrow.unpersist()
        if row["rows"] == 0:
            raise TrainingError("no training rows")
        counts = df.agg(*[F.count_if(q(c).isNull() | F.isnan(q(c).cast("double"))).alias(c) for c in cols]).first()
        raise TrainingError(f"missing values in training columns: {[c for c in cols if counts[c]]}")
    return narrow.select("features", *labels), narrow


def fit_linear(train: DataFrame, features: Sequence[str], label: str, penalty: Penalty) -> Fit:
    """Fit one penalised regression on rows holding a ``features`` vector."""
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        predictionCol="__prediction",
        fitIntercept=True,
        standardization=True,
        solver="normal",
        regParam=penalty.reg,
        elasticNetParam=penalty.alpha,
        maxIter=MAX_ITER,
        tol=TOL,
    )
    m = lr.fit(train)
    return Fit(label, penalty.name, tuple(features), tuple(float(v) for v in m.coefficients), float(m.intercept))


def fit_all(
    train: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    penalties: Sequence[Penalty] = PENALTIES,
    concurrent: int = 4,
) -> list[Fit]:
    """Every (label, penalty) fit over the same persisted training rows.

    The fits are independent Spark jobs over the same cached rows, so up to
    ``concurrent`` of them are submitted at once from driver threads and
    share the executors; results keep the (label, penalty) order.
    """
    tasks = [(lb, p) for lb in labels for p in penalties]
    with ThreadPoolExecutor(max_workers=max(1, min(concurrent, len(tasks)))) as pool:
        return list(pool.map(lambda t: fit_linear(train, features, t[0], t[1]), tasks))


def score_metrics(df: DataFrame, fits: Sequence[Fit], side: Column) -> DataFrame:
    """Train/test counts and test RMSE and R^2 of every fit, in one aggregate.

    ``side`` gives 'train' or 'test' per row. R^2 is 1 - SSE/SST about the
    test mean, NULL when SST is 0.
    """
    test = side == "test"
    labels = sorted({f.label for f in fits})
    aggs = [F.count_if(side == "train").alias("n_train"), F.count_if(test).alias("n_test")]
    for i, lb in enumerate(labels):
        aggs.append(F.var_pop(F.when(test, q(lb))).alias(f"var_{i}"))
    for k, f in enumerate(fits):
        err = q(f.label) - f.prediction()
        aggs.append(F.avg(F.when(test, err * err)).alias(f"mse_{k}"))
    agg = df.agg(*aggs)
    structs = []
    for k, f in enumerate(fits):
        var = F.col(f"var_{labels.index(f.label)}")
        mse = F.col(f"mse_{k}")
        structs.append(
            F.struct(
                F.lit(f.label).alias("label"),
                F.lit(f.model).alias("model"),
                F.col("n_train").alias("n_train"),
                F.col("n_test").alias("n_test"),
                F.sqrt(mse).alias("rmse"),
                F.when(var > 0, F.lit(1.0) - mse / var).alias("r2"),
            )
        )
    return agg.select(F.inline(F.array(*structs)))


def stacked_predictions(df: DataFrame, fits: Sequence[Fit], keep: Sequence[str]) -> DataFrame:
    """One row per input row and fit: ``keep`` columns, label, model, actual, prediction.

    All fits are evaluated in one projection and stacked with ``inline``.
    """
    structs = [
        F.struct(
            F.lit(f.label).alias("label"),
            F.lit(f.model).alias("model"),
            q(f.label).cast("double").alias("actual"),
            f.prediction().alias("prediction"),
        )
        for f in fits
    ]
    return df.select(*[q(c) for c in keep], F.inline(F.array(*structs)))
