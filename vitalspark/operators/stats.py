"""Correlation, trend, quantile, distinct-count and joint-density operators.

Pearson screens merge the pairwise moments of each task (``moments``), so a
screen of k columns is one scan and one tiny shuffle, not k actions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.moments import pair_moments, pearson, present
from vitalspark.operators.profile import bin_of, q, value_range


def corr_pair(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(n, corr)``: Pearson over the rows where both columns are present.

    NULL below two such rows or where either column is constant.
    """
    both = df.select(present(df, a).alias("x"), present(df, b).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    sums = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cov"),
        (F.stddev_pop("x") * F.stddev_pop("y")).alias("spread"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    )
    # Spark's own corr fails on a constant column in ANSI mode.
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cov") / F.col("spread")))
    return sums.select("n", F.when(F.col("varies") & (F.col("spread") > 0), r).alias("corr"))


def corr_with(df: DataFrame, target: str, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., col_name, n, corr)`` of every column in ``cols`` with ``target``, in the order of ``cols``.

    Pearson over the rows where both values are present. With ``keys`` the
    screen runs within each group; without, an empty table gives n = 0 for
    every column.
    """
    moments = pair_moments(df, [target, *cols], [(0, i) for i in range(1, len(cols) + 1)], keys)
    names = df.sparkSession.createDataFrame([(i, c, c == target) for i, c in enumerate(cols, 1)], "b int, col_name string, is_target boolean")
    # One row per column, bounded by the schema width.
    found = moments.join(F.broadcast(names), "b", "inner" if keys else "right")
    corr = F.when(F.col("is_target") & pearson().isNotNull(), F.lit(1.0)).otherwise(pearson())
    return found.orderBy(*keys, "b").select(*keys, "col_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), corr.alias("corr"))


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All ordered pairs ``(col_a, col_b, n, corr)``, diagonal included, over the rows where both are present.

    Only the upper triangle is computed; the lower one is its mirror. An empty
    table gives n = 0 for every pair.
    """
    moments = pair_moments(df, cols, list(combinations_with_replacement(range(len(cols)), 2)))
    found = moments.select("a", "b", "n", pearson().alias("corr"))
    names = [(min(i, j), max(i, j), x, y) for i, x in enumerate(cols) for j, y in enumerate(cols)]
    # One row per pair of columns, bounded by the schema width.
    every = df.sparkSession.createDataFrame(names, "a int, b int, col_a string, col_b string")
    return every.join(F.broadcast(found), ["a", "b"], "left").select("col_a", "col_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "corr")


def linear_trend(df: DataFrame, key: str, y: str, x: str) -> DataFrame:
    """Least-squares ``y = intercept + slope * x`` per group of ``key``.

    Rows with a missing ``x`` or ``y`` are skipped; slope and intercept are
    NULL when a group has fewer than two distinct ``x``.
    """
    yy, xx = present(df, y), present(df, x)
    agg = df.groupBy(q(key).alias(key)).agg(
        F.regr_count(yy, xx).alias("n"),
        F.regr_sxx(yy, xx).alias("sxx"),
        F.regr_sxy(yy, xx).alias("sxy"),
        F.regr_avgx(yy, xx).alias("mx"),
        F.regr_avgy(yy, xx).alias("my"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    return agg.where(F.col("n") > 0).select(
        key,
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def approx_quantiles(
    df: DataFrame, key: str, value: Column, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``value`` per group (rank error at most n/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial on the map side and the shuffle is one sketch per group and task.
    """
    v = df.select(q(key).alias(key), value.alias("v")).where(F.col(key).isNotNull() & F.col("v").isNotNull())
    agg = v.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(probs), accuracy).alias("p"),
    )
    return agg.select(key, "n", *[F.col("p")[i].alias(nm) for i, nm in enumerate(names)])


def approx_distinct(df: DataFrame, key: str, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ distinct estimate of ``value`` per group."""
    return (
        df.where(q(key).isNotNull())
        .groupBy(q(key).alias(key))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct(q(value), rsd).cast("double").alias(out),
        )
    )


def _cell_counts(k: int, bins: int):
    """Per-batch joint bin counts of every column pair of ``k`` bin columns."""
    ia, ib = np.triu_indices(k, 1)
    cells = bins * bins

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            b = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            out = []
            for p, (i, j) in enumerate(zip(ia, ib)):
                both = ~(np.isnan(b[:, i]) | np.isnan(b[:, j]))
                code = (b[both, i] * bins + b[both, j]).astype(np.int64)
                n = np.bincount(code, minlength=cells)
                nz = np.nonzero(n)[0]
                out.append(pd.DataFrame({"pair": p, "cell": nz.astype(np.int32), "n": n[nz]}))
            yield pd.concat(out, ignore_index=True)

    return run


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Joint bin counts of every column pair (``col_a`` before ``col_b``).

    Each column is binned over its own range, found in one aggregate whose
    2k numbers enter the bin expressions as constants, so the bin of every
    value is computed in the JVM. Each task then counts the cells of all pairs of its Arrow
    batches with vectorised bincounts and emits only non-empty cells (at
    most pairs * bins^2 rows per batch); Spark adds the per-task counts.
    NULL values are skipped pair by pair.
    """
    vals = {c: present(df, c) for c in cols}
    bounds = []
    for i, c in enumerate(cols):
        bounds += [F.min(vals[c]), F.max(vals[c])]
    row = df.agg(*bounds).first()
    binned_cols = []
    for i, c in enumerate(cols):
        rng = value_range(row[2 * i], row[2 * i + 1])
        b = bin_of(vals[c], *rng, bins) if rng else F.lit(None).cast("int")
        binned_cols.append(b.alias(f"b{i}"))
    binned = df.select(*binned_cols)
    counted = (
        binned.mapInPandas(_cell_counts(len(cols), bins), "pair int, cell int, n long")
        .groupBy("pair", "cell")
        .agg(F.sum("n").alias("n"))
    )
    pairs = [(p, cols[i], cols[j]) for p, (i, j) in enumerate(zip(*np.triu_indices(len(cols), 1)))]
    # One row per column pair, bounded by the schema width.
    names = df.sparkSession.createDataFrame(pairs, "pair int, col_a string, col_b string")
    return counted.join(F.broadcast(names), "pair").select(
        "col_a",
        "col_b",
        (F.col("cell") / bins).cast("int").alias("bin_a"),
        (F.col("cell") % bins).cast("int").alias("bin_b"),
        "n",
    )
