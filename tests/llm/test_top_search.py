"""Exact search against a comparison of every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.llm import top_search
from vitalspark.llm.top_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, label int"


def steps(vector):
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def expected(rows, is_query, k):
    """Every pair scored and ranked in plain Python."""
    usable = {i: steps(v) for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(is_query, usable):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def random_rows(n, seed=1):
    rng = np.random.default_rng(seed)
    return [(i, [float(x) for x in rng.normal(size=8).astype("float32")], 0) for i in range(n)]


@pytest.mark.parametrize("group", [7, 4096])
def test_equals_comparison_of_every_pair(spark, monkeypatch, group):
    monkeypatch.setattr(top_search, "CANDIDATE_ROWS", group * 4)
    monkeypatch.setattr(top_search, "QUERY_ROWS", group)
    rows = random_rows(300)
    rows += [(1000 + i, rows[7][1], 0) for i in range(40)]  # many equal vectors, so that ids decide
    got = top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=5).collect()
    assert sorted(map(tuple, got)) == expected(rows, lambda i: i % 10 == 0, 5)


def test_odd_rows_take_no_part(spark):
    rows = [
        (0, [0.5, 0.5], 1), (1, [0.5], 1), (2, [], 1), (3, None, 1), (4, [None, 1.0], 1),
        (5, [float("nan"), 1.0], 1), (6, [float("inf"), 1.0], 1), (None, [1.0, 1.0], 1), (10, [-0.5, 0.1], None),
    ]
    df = spark.createDataFrame(rows + rows[:2], SCHEMA).withColumn("score", F.lit("x")).withColumn("rank", F.lit(1))
    got = top_matches(df, F.col("vec_id") % 5 == 0, k=5)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 5 == 0, 5)


def test_single_and_empty_tables(spark):
    for rows in ([], [(0, [1.0], 0)]):
        assert top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).count() == 0


def test_reading_the_lists_leaves_few_candidates_open():
    vectors = np.floor(256 * np.random.default_rng(3).normal(size=(4000, 16)) / 4)
    found = top_search._open_candidates(vectors[:20], top_search.SortedLists(vectors), 6)
    scores = vectors[:20] @ vectors.T
    assert found.mean() <= top_search.OPEN_SHARE
    assert all(found[i, np.argsort(-scores[i])[:6]].all() for i in range(20))
