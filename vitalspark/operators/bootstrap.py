"""Bootstrap confidence intervals of a group mean.

A Poisson bootstrap gives each row an independent Poisson(1) weight per
replicate; the replicate mean is ``sum(w*x) / sum(w)``. Because a sum of
``c`` independent Poisson(1) draws is one Poisson(c) draw, rows sharing a
(group, value) pair can be resampled together: the table is first reduced
to ``(group, value, count)`` by a partial aggregate, and each such row
draws one Poisson(count) weight per replicate. The work is therefore
proportional to the number of distinct values, not rows, and the result
is the same distribution as resampling every row.

Draws are seeded from (seed, group, value), never from partition layout
or row order, so reruns and recomputed tasks give identical intervals.
Per-partition partial sums are combined by Spark; no group is ever held
whole in one task. The exact count and mean travel with the replicates as
one more row per group, so the table is reduced only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLICATES = 2000
SEED = 42


def _replicate_sums(seed: int, replicates: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for g, part in pdf.groupby("g", sort=False):
                values = part["v"].to_numpy(dtype=np.float64)
                counts = part["c"].to_numpy(dtype=np.int64)
                bits = values.view(np.uint64)
                swx = np.zeros(replicates)
                sw = np.zeros(replicates)
                for v, c, b in zip(values, counts, bits):
                    rng = np.random.default_rng([seed, int(g) & 0xFFFFFFFF, int(b)])
                    w = rng.poisson(float(c), replicates)
                    swx += w * v
                    sw += w
                out.append(
                    pd.DataFrame({"g": g, "b": np.arange(replicates, dtype=np.int32), "swx": swx, "sw": sw})
                )
                # Replicate -1 carries the plain (unweighted) sums for the exact mean.
                out.append(
                    pd.DataFrame(
                        {"g": [g], "b": [-1], "swx": [float(values @ counts)], "sw": [float(counts.sum())]}
                    ).astype({"b": np.int32})
                )
            if out:
                yield pd.concat(out, ignore_index=True)

    return run


def bootstrap_mean_ci(
    df: DataFrame,
    key: str,
    value: Column,
    level: float = 0.95,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Per group of integer ``key``: rows, exact mean and a percentile bootstrap interval.

    Rows with a NULL key are left out; ``value`` must not be NULL.
    """
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("long").alias("g"), value.cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    sums = counts.mapInPandas(
        _replicate_sums(seed, replicates), "g long, b int, swx double, sw double"
    )
    totals = sums.groupBy("g", "b").agg(F.sum("swx").alias("swx"), F.sum("sw").alias("sw"))
    exact = totals.where(F.col("b") == -1).select(
        "g", F.col("sw").cast("long").alias("n_rows"), (F.col("swx") / F.col("sw")).alias("mean_life")
    )
    reps = totals.where((F.col("b") >= 0) & (F.col("sw") > 0)).select("g", (F.col("swx") / F.col("sw")).alias("m"))
    tail = (1.0 - level) / 2.0
    ci = reps.groupBy("g").agg(F.percentile("m", [tail, 1.0 - tail]).alias("p"))
    return exact.join(ci, "g").select(
        F.col("g").cast("int").alias(key),
        "n_rows",
        "mean_life",
        F.col("p")[0].alias("ci_lo"),
        F.col("p")[1].alias("ci_hi"),
    )
