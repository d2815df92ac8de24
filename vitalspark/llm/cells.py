"""Comparing every row of one table with every row of another, in bounded pieces.

Both tables are dealt into groups of a stated size, and a task gets one group
of each. Memory per task is fixed by the group sizes, whatever the tables hold.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_cells(
    left: DataFrame, left_key: str, left_rows: int, right: DataFrame, right_key: str, right_rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
) -> DataFrame:
    """What ``compare`` returns for every pair of a left and a right group.

    A row's group follows from a hash of its key, so a repeated task sees the
    same rows and rows with equal keys meet. Groups hold about ``left_rows``
    and ``right_rows`` rows. An empty table gives no rows.
    """
    n_left, n_right = (max(1, ceil(df.count() / rows)) for df, rows in ((left, left_rows), (right, right_rows)))
    group = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    a = left.withColumn("left_group", group(left_key, n_left)).withColumn("right_group", each(n_right))
    b = right.withColumn("right_group", group(right_key, n_right)).withColumn("left_group", each(n_left))
    cell = ("left_group", "right_group")
    return a.groupBy(*cell).cogroup(b.groupBy(*cell)).applyInArrow(compare, schema)
