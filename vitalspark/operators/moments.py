"""Counts, means and centred sums of column pairs, merged without a shared centre.

Each task centres its rows on their own means, and merging two parts adds what
the distance between their means contributes. Sums therefore keep their
precision in every group, however far its values lie from those of others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from vitalspark.operators.profile import q

#: Per pair: rows with both values, their means, centred sums of squares and products, and the ends of both columns.
MOMENTS = ("n", "mean_a", "mean_b", "saa", "sbb", "sab", "low_a", "high_a", "low_b", "high_b")
#: Groups that a task keeps in memory before it passes their parts on.
GROUPS_HELD = 1000


def present(df: DataFrame, name: str) -> Column:
    """Column ``name`` as a double, NaN read as NULL."""
    x = q(name).cast("double")
    return F.when(~F.isnan(q(name)), x) if isinstance(df.schema[name].dataType, (DoubleType, FloatType)) else x


def _of_rows(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of the column pairs (a, b) of ``x``, NaN for missing; one row per moment, one column per pair."""
    out = np.zeros((len(MOMENTS), len(a)))
    for first in np.unique(a):
        at = a == first
        rows = x[~np.isnan(x[:, first])]
        xa, xb = rows[:, [first]], rows[:, b[at]]
        both = ~np.isnan(xb)
        n = both.sum(0)
        some = np.maximum(n, 1)
        mean_a, mean_b = (np.where(both, v, 0).sum(0) / some for v in (xa, xb))
        da, db = np.where(both, xa - mean_a, 0), np.where(both, xb - mean_b, 0)
        sums = [np.einsum("ij,ij->j", u, v) for u, v in ((da, da), (db, db), (da, db))]
        ends = [f(np.where(both, v, end), axis=0, initial=end) for v in (xa, xb) for f, end in ((np.min, np.inf), (np.max, -np.inf))]
        out[:, at] = [n, mean_a, mean_b, *sums, *ends]
    return out


def merged(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The moments of two disjoint sets of rows taken together."""
    n = x[0] + y[0]
    share = y[0] / np.maximum(n, 1)
    da, db = y[1] - x[1], y[2] - x[2]
    weight = x[0] * share
    sums = [x[i] + y[i] + weight * d for i, d in ((3, da * da), (4, db * db), (5, da * db))]
    ends = [f(x[i], y[i]) for i, f in ((6, np.minimum), (7, np.maximum), (8, np.minimum), (9, np.maximum))]
    return np.array([n, x[1] + share * da, x[2] + share * db, *sums, *ends])


def pair_moments(df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple[int, int]], keys: Sequence[str] = ()) -> DataFrame:
    """Rows (keys..., a, b, n, mean_a, mean_b, saa, sbb, sab, low_a, high_a, low_b, high_b).

    ``pairs`` are positions in ``cols``; a pair counts the rows where both
    values are present. A task sends one small row per group and pair, so a hot
    group costs no more than any other. Every group has a row for each pair,
    with n = 0 if its rows never hold both values.
    """
    a, b = (np.array([p[i] for p in pairs], dtype=np.int64) for i in (0, 1))
    names = [f"v{i}" for i in range(len(cols))]
    narrow = df.select(*[q(k).alias(k) for k in keys], *[present(df, c).alias(v) for c, v in zip(cols, names)])

    def part(found: dict[tuple, np.ndarray]) -> Iterator[pd.DataFrame]:
        for key, moments in found.items():
            out = pd.DataFrame({"a": a, "b": b, **dict(zip(MOMENTS, moments))})
            for i, k in enumerate(keys):
                out.insert(i, k, pd.Series([key[i]] * len(a), dtype=object))
            yield out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            groups = batch.groupby(list(keys), dropna=False, sort=False) if keys else [((), batch)]
            for key, rows in groups:
                key = tuple(None if pd.isna(k) else k for k in key)
                own = _of_rows(rows[names].to_numpy(dtype=np.float64, na_value=np.nan), a, b)
                found[key] = merged(found[key], own) if key in found else own
            if len(found) > GROUPS_HELD:
                yield from part(found)
                found = {}
        yield from part(found)

    kinds = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys] + ["a int", "b int"] + [f"{m} double" for m in MOMENTS]
    parts = narrow.mapInPandas(run, ", ".join(kinds))
    group = (*keys, "a", "b")
    whole = Window.partitionBy(*group)
    mean = lambda c: F.try_divide(F.sum(F.col("n") * F.col(c)).over(whole), F.sum("n").over(whole))
    near = parts.withColumns({"to_a": F.col("mean_a") - mean("mean_a"), "to_b": F.col("mean_b") - mean("mean_b"), "all_a": mean("mean_a"), "all_b": mean("mean_b")})
    total = lambda s, x, y: F.sum(F.col(s) + F.col("n") * F.col(x) * F.col(y)).alias(s)
    return near.groupBy(*group).agg(
        F.sum("n").cast("long").alias("n"), F.max("all_a").alias("mean_a"), F.max("all_b").alias("mean_b"),
        total("saa", "to_a", "to_a"), total("sbb", "to_b", "to_b"), total("sab", "to_a", "to_b"),
        *[f(c).alias(c) for c, f in (("low_a", F.min), ("high_a", F.max), ("low_b", F.min), ("high_b", F.max))],
    )


def pearson() -> Column:
    """Pearson r of a row of ``pair_moments``; NULL below two rows or if either column is constant."""
    varies = (F.col("n") >= 2) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    # The root of each factor on its own, so that very small or large sums neither vanish nor overflow.
    r = F.try_divide(F.col("sab"), F.sqrt("saa") * F.sqrt("sbb"))
    return F.when(varies, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))))
