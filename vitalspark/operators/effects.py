"""Least-squares coefficients with their uncertainty: within groups, and for a pooled fit.

Rows are only summed up in Spark; what is solved afterwards are matrices with one
row per feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.operators.moment_fits import Moments, moments_by_group
from vitalspark.operators.moments import present
from vitalspark.operators.profile import q
from vitalspark.operators.sizing import materialized


class Effect(NamedTuple):
    """One feature of a fit within groups; None where the rows don't determine it."""

    term: str
    coefficient: float | None
    std_error: float | None
    t_value: float | None
    n_rows: int
    n_groups: int


def _inverse(products: np.ndarray) -> np.ndarray | None:
    """Inverse of a matrix of centred products; None if columns are constant or determine each other."""
    size = np.sqrt(np.diag(products))
    if not len(size) or not size.all():
        return None
    alike = products / np.outer(size, size)
    return np.linalg.inv(alike) / np.outer(size, size) if np.linalg.cond(alike) < 1e12 else None


def _all_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    return moments_by_group(df.withColumn("__all", F.lit(0)), columns, "__all").get(0)


def centred_within(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """``group`` and ``columns`` less their group's mean, for groups with two or more complete rows.

    Rows with a missing value are left out first. The rows of a group meet in one
    task, so a group must be bounded, as the years of an area are.
    """
    # Stored before rows are left out: a filter on cleaned values takes the optimiser minutes.
    values = materialized(df.select(group, *[present(df, c).alias(c) for c in columns]))
    complete = values.dropna(subset=list(columns))
    own = Window.partitionBy(group)
    # What never changes within a group is exactly 0, not a rounding error.
    apart = lambda c: F.when(F.min(q(c)).over(own) == F.max(q(c)).over(own), 0.0).otherwise(q(c) - F.avg(q(c)).over(own))
    centred = complete.select(group, F.count(F.lit(1)).over(own).alias("__n"), *[apart(c).alias(c) for c in columns])
    return centred.where("__n > 1").drop("__n")


def effects_within(df: DataFrame, group: str, features: Sequence[str], label: str) -> list[Effect]:
    """How ``label`` moves with each feature inside a group, whatever lasting differences groups have.

    Standard errors allow for any dependence between the rows of a group.
    """
    rows = materialized(centred_within(df, group, [*features, label]))
    moments, n_groups = _all_moments(rows, [*features, label]), rows.select(group).distinct().count()
    inverse = _inverse(moments.products[:-1, :-1]) if moments else None
    if inverse is None:
        return [Effect(f, None, None, None, moments.n if moments else 0, n_groups) for f in features]
    beta = inverse @ moments.products[:-1, -1]
    error = q(label) - sum((q(f) * float(b) for f, b in zip(features, beta)), F.lit(0.0))
    pulls = _all_moments(rows.withColumn("__error", error).groupBy(group).agg(*[F.sum(q(f) * F.col("__error")).alias(f) for f in features]), features)
    spread = pulls.products + pulls.n * np.outer(pulls.mean, pulls.mean)
    variance = np.diag(inverse @ spread @ inverse) * n_groups / max(n_groups - 1, 1)
    found = []
    for f, b, v in zip(features, beta.tolist(), variance.tolist()):
        std_error = v**0.5 if v > 0 and n_groups > 1 else None
        found.append(Effect(f, b, std_error, b / std_error if std_error else None, moments.n, n_groups))
    return found


def coefficient_diagnostics(rows: Moments, features: Sequence[str]) -> list[tuple[str, float | None, float | None, float | None, float | None]]:
    """Per feature of the fit with intercept: name, coefficient, standard error, t value and variance inflation.

    ``rows`` has the moments of ``features`` and the label. A constant feature has
    coefficient 0 and no other value. Where features determine each other, or rows
    are too few, nothing is known.
    """
    varies = rows.low[:-1] < rows.high[:-1]
    at = np.flatnonzero(varies)
    out: dict[int, tuple] = {i: (0.0, None, None, None) for i in np.flatnonzero(~varies)}
    products, free = rows.products[np.ix_(at, at)], rows.n - len(at) - 1
    inverse = _inverse(products) if free > 0 else None
    if inverse is not None:
        pull = rows.products[at, -1]
        beta = inverse @ pull
        off = np.append(-beta, 1.0)
        with_label = np.append(at, len(features))
        squares = max(0.0, float(off @ rows.products[np.ix_(with_label, with_label)] @ off))
        std_error = np.sqrt(squares / free * np.diag(inverse))
        inflation = np.maximum(1.0, np.diag(products) * np.diag(inverse))
        for i, b, s, v in zip(at, beta.tolist(), std_error.tolist(), inflation.tolist()):
            out[i] = (b, s, b / s if s else None, v)
    return [(f, *out.get(i, (None,) * 4)) for i, f in enumerate(features)]


def change_parts(df: DataFrame, key: str, time: str, label: str, effects: Sequence[Effect]) -> DataFrame:
    """Per ``key``, the change in ``label`` from its first to its last complete row, split by feature.

    Each feature accounts for its own change times its coefficient, and the term
    ``unexplained`` for the rest. ``df`` has one row per key and time. Parts smaller
    than 1e-9 are 0. Keys with fewer than two complete rows are left out.
    """
    names = [e.term for e in effects]
    # The time of a row may itself be a feature.
    values = F.struct(*[present(df, c).alias(c) for c in (label, *names)]).alias("values")
    rows = materialized(df.select(key, F.struct(q(time).alias("time"), values).alias("row")))
    complete = rows.where(~F.exists(F.array(*[F.col("row.values")[c] for c in (label, *names)]), lambda x: x.isNull()))
    ends = complete.groupBy(key).agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first.time < last.time")
    first, last = (lambda c: F.col("first.values")[c]), (lambda c: F.col("last.values")[c])
    visible = lambda x: F.when(F.abs(x) < 1e-9, 0.0).otherwise(x)
    part = {e.term: F.lit(e.coefficient).cast("double") * (last(e.term) - first(e.term)) for e in effects}
    change = last(label) - first(label)
    missing = F.lit(None).cast("double")
    rest = change - sum(part.values(), F.lit(0.0))
    row = lambda term, a, b, x: F.struct(F.lit(term).alias("term"), a.alias("first_value"), b.alias("last_value"), visible(x).alias("contribution"))
    terms = F.array(*[row(t, first(t), last(t), x) for t, x in part.items()], row("unexplained", missing, missing, rest))
    flat = ends.select(key, F.col("first.time").alias(f"first_{time}"), F.col("last.time").alias(f"last_{time}"), visible(change).alias("change"), F.explode(terms).alias("t"))
    return flat.select(key, "t.term", f"first_{time}", f"last_{time}", "change", "t.first_value", "t.last_value", "t.contribution")
