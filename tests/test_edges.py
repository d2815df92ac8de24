"""Values at the limits of money amounts and histogram bins, and correlations of too little data."""

import pytest
from pyspark.sql import functions as F

from vitalspark.functions.columns import clean_amount
from vitalspark.operators.profile import bin_of, histogram
from vitalspark.operators.stats import corr_pair


def test_money_limit_holds_for_the_truncated_value(spark):
    texts = ["2147483647.5", "-2147483647.99", "2147483648", "1e300", "$12.9"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(clean_amount("t")).collect()
    assert [r[0] for r in rows] == [2147483647, 2147483647, None, None, 12]


def test_bins_agree_with_their_printed_edges(spark):
    values = [i / 10 for i in range(111)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for b in histogram(df, F.col("v")).collect():
        inside = [v for v in values if b.bin_lo <= v < b.bin_hi or b.bin == 9 and v == b.bin_hi]
        assert b.n == len(inside)
    one = df.where("v = 7.7").select(bin_of(F.col("v"), 0.0, 11.0, 10), bin_of(F.col("v"), F.lit(0.0), F.lit(11.0), 10)).first()
    assert tuple(one) == (6, 6)


def test_pair_correlation_needs_two_rows_and_two_values(spark):
    nan = float("nan")
    corr = lambda *rows: tuple(corr_pair(spark.createDataFrame(rows, "a double, b double"), "a", "b").first())
    assert corr((1.0, 2.0), (2.0, 4.0), (nan, 9.0), (7.0, None)) == (2, pytest.approx(1))
    assert corr((1.0, 0.1), (2.0, 0.1), (3.0, 0.1)) == (3, None)
    assert corr((1.0, 2.0), (None, 3.0)) == (1, None)
    assert corr((None, 3.0)) == (0, None)
