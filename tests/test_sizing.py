"""Size-checked broadcasts: hinted only within the row bound, same rows either way."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from vitalspark.operators.clean import encode_labels
from vitalspark.operators.sizing import broadcast_if_small, materialized


def physical_plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_within_the_bound(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).selectExpr("id % 7 AS k", "id")
        side = spark.createDataFrame([(0, "a"), (3, "b"), (6, "c"), (None, "d")], "k long, name string")
        small = big.join(broadcast_if_small(side, max_rows=4), "k")
        large = big.join(broadcast_if_small(side, max_rows=3), "k")
        assert "BroadcastHashJoin" in physical_plan(small)
        assert "BroadcastHashJoin" not in physical_plan(large)
        rows = lambda df: sorted(df.collect())
        assert rows(small) == rows(large)
        assert len(rows(small)) == sum(i % 7 in (0, 3, 6) for i in range(1000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_materialized_keeps_rows(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "a int, b string")
    assert sorted(materialized(df).collect(), key=str) == sorted(df.collect(), key=str)


def test_encode_labels_with_null_and_repeats(spark):
    df = spark.createDataFrame(
        [("Developing",), ("Developed",), (None,), ("Developing",), (" Developed",)], "status string"
    )
    got = sorted((r.status, r.status_code) for r in encode_labels(df, "status").collect() if r.status is not None)
    # Code-point order: the leading space sorts first.
    assert got == [(" Developed", 0), ("Developed", 1), ("Developing", 2), ("Developing", 2)]
    nulls = [r for r in encode_labels(df, "status").collect() if r.status is None]
    assert len(nulls) == 1 and nulls[0].status_code is None
