"""Cleaning operators: numeric column selection, missing-value filling,
label encoding and the money/log columns of the model table.

All operators are ``DataFrame -> DataFrame`` and chain with
``df.transform``. They never collect rows; the only value that reaches the
driver is the schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
)

from vitalspark.functions.columns import clean_amount, log_transform
from vitalspark.operators.sizing import broadcast_if_small, materialized

FILLABLE = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the columns whose declared type is numeric, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def numeric_column_table(df: DataFrame) -> DataFrame:
    """One row per numeric column: ``col_name, ordinal, dtype``.

    The type comes from the schema, never from a sampled value, so a column
    whose first value is NULL is still listed.
    """
    spark = df.sparkSession
    rows = [
        (f.name, i, f.dataType.simpleString())
        for i, f in enumerate(df.schema.fields)
        if isinstance(f.dataType, NumericType)
    ]
    return spark.createDataFrame(rows, "col_name string, ordinal int, dtype string")


def fill_missing(df: DataFrame, value: float = 0, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace NULL and NaN by ``value`` in integer and floating columns.

    Other types (strings, timestamps, decimals, arrays) pass through
    untouched. ``cols`` restricts the fill to a subset. The fill is
    idempotent, and it is one projection: no shuffle, no extra scan.
    """
    wanted = set(cols) if cols is not None else None
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, FILLABLE) and (wanted is None or f.name in wanted):
            fill = F.lit(value).cast(f.dataType)
            if isinstance(f.dataType, (FloatType, DoubleType)):
                c = F.when(c.isNull() | F.isnan(c), fill).otherwise(c)
            else:
                c = F.coalesce(c, fill)
            exprs.append(c.alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def fit_labels(df: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """Category dictionary of ``col``: ``value -> code``.

    Codes are dense 0..k-1 in ascending code-point order of the stored text
    (case and spaces matter); NULL gets no code. The distinct values are
    found with a shuffle aggregate; only the small distinct set is sorted
    in one window partition, which suits categories, not unique ids.
    """
    values = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    # Collation-free ordering: binary strings compare byte-wise, which is
    # code-point order for UTF-8.
    w = Window.orderBy(F.col("value").cast("binary"))
    return values.select(
        F.col("value").alias(col),
        (F.row_number().over(w) - 1).cast("int").alias(code_col),
    )


def encode_labels(
    df: DataFrame, col: str, dictionary: DataFrame | None = None, code_col: str | None = None
) -> DataFrame:
    """Add ``code_col`` (default ``<col>_code``) holding the category's code.

    The dictionary (one row per category) is computed once and joins as a
    broadcast when its row count is within the broadcast bound, otherwise
    by shuffle; NULL and unseen values get NULL.
    """
    code_col = code_col or f"{col}_code"
    if dictionary is None:
        dictionary = fit_labels(df, col, code_col)
    lookup = broadcast_if_small(
        materialized(dictionary.select(F.col(col).alias("__key"), F.col(code_col).alias("__code")))
    )
    out = df.join(lookup, F.col(col).eqNullSafe(F.col("__key")) & F.col(col).isNotNull(), "left")
    return out.withColumn(code_col, F.col("__code")).drop("__key", "__code")


def with_clean_amount(df: DataFrame, col: str) -> DataFrame:
    """Replace a free-text money column by its non-negative integer value."""
    return df.withColumn(col, clean_amount(col))


def with_log_target(df: DataFrame, col: str, out: str = "log_rate") -> DataFrame:
    """Add ``ln(1 + col)`` as ``out``."""
    return df.withColumn(out, log_transform(col))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*names)
