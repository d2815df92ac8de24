"""Hard negatives against a comparison of every pair; curve order and block ranges on their own."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.llm import hard_negatives as H
from vitalspark.llm import vector_blocks as B
from vitalspark.llm.hilbert import curve_keys
from test_top_search import SCHEMA, steps


def expected(rows, is_anchor, positives=5, negatives=3):
    """Every pair scored and ranked in plain Python."""
    usable = {i: (label, steps(v)) for i, v, label in rows if label is not None and v is not None and None not in v}
    out = []
    for a in filter(is_anchor, usable):
        label, vector = usable[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in usable.items() if i != a)
        for p, positive in [(-s, i) for s, i, l in ranked if l == label][:positives]:
            inside = [(-s, i) for s, i, l in ranked if l != label and 50 * p <= -100 * s <= 95 * p]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(inside[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("dimensions,bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours_one_after_another(dimensions, bits):
    points = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    keys = curve_keys(points, bits)
    along = points[sorted(range(len(points)), key=keys.__getitem__)]
    assert len(set(keys)) == len(points)
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def clustered(n=400):
    """Vectors around a few centres, labels partly mixed, many equal vectors."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = [(i, [float(x) for x in (centres[i % 4] + rng.normal(size=6) / 4).astype("float32")], int(i % 4 if i % 3 else i % 5)) for i in range(n)]
    return rows + [(1000 + i, rows[3][1], i % 2) for i in range(60)]


@pytest.mark.parametrize("block_rows", [16, 512])
def test_equals_comparison_of_every_pair(spark, monkeypatch, block_rows):
    monkeypatch.setattr(B, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(B, "TASK_BLOCKS", 4)
    monkeypatch.setattr(H, "GROUP_ANCHORS", 10)
    rows = clustered()
    got = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0).collect()
    want = expected(rows, lambda i: i % 9 == 0)
    assert want and sorted(map(tuple, got)) == want


def test_ranges_hold_every_score_and_leave_blocks_out():
    rng = np.random.default_rng(2)
    blocks = [rng.integers(-50, 50, 8) + rng.integers(-5, 5, size=(40, 8)) for _ in range(30)]
    anchors = rng.integers(-50, 50, size=(5, 8)).astype(float)
    least, most = B.score_range(anchors, np.array([b.min(0) for b in blocks]), np.array([b.max(0) for b in blocks]))
    scores = [anchors @ b.T for b in blocks]
    assert all((least[:, i] <= s.min(1)).all() and (s.max(1) <= most[:, i]).all() for i, s in enumerate(scores))
    best = np.max([s.max(1) for s in scores], axis=0)
    assert (most < best[:, None]).mean() > 0.5  # most blocks need not be read for the best score


def test_odd_rows(spark):
    rows = [
        (0, [0.5, 0.5], 1), (1, [0.5, 0.25], 1), (2, [0.4, 0.3], 2), (3, [], 2), (4, None, 1), (5, [None, 1.0], 2),
        (6, [0.3, 0.3], None), (7, [0.45, 0.25], 2), (8, [-0.5, -0.5], 1), (10, [0.2, 0.2], 3),
    ]
    df = spark.createDataFrame(rows + rows[:3], SCHEMA).withColumn("rank", F.lit("x")).withColumn("block", F.lit(1))
    got = H.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == expected(rows, lambda i: i % 5 == 0)


def test_tables_without_anchors(spark):
    for rows in ([], [(1, [1.0], 0)], [(0, [1.0], 0)]):
        assert H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).count() == 0
