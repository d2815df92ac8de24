"""Column expressions used by the cleaning and preparation steps.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and works with
ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

INT_MAX = 2147483647

# A decimal number after symbol removal and trimming: optional sign, digits,
# optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_symbols(c: str | Column) -> Column:
    """Delete every ``$``, ``#`` and ``,`` from a text column."""
    return F.regexp_replace(_col(c), r"[$#,]", "")


def trim_space(c: str | Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_amount(c: str | Column) -> Column:
    """Free-text money to a non-negative 32-bit integer.

    Symbols ``$ # ,`` are removed and outer white space trimmed; a decimal
    number then gives its absolute value truncated toward zero. Anything
    else, and any truncated value above 2147483647, gives NULL. The absolute value is
    taken on the double so that no integer overflow can occur.
    """
    text = trim_space(strip_symbols(c))
    magnitude = F.abs(text.try_cast("double"))
    ok = text.rlike(DECIMAL_PATTERN) & (magnitude < F.lit(float(INT_MAX) + 1))
    return F.when(ok, F.floor(magnitude).cast("int"))


def log_transform(c: str | Column) -> Column:
    """ln(1 + x); NULL for NULL, NaN or x <= -1."""
    x = _col(c)
    return F.when(x.isNotNull() & ~F.isnan(x) & (x > F.lit(-1.0)), F.log1p(x))


def is_missing(c: str | Column, dtype: DataType) -> Column:
    """True when a value is NULL, or NaN in a float/double column."""
    x = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def nan_to_null(c: str | Column, dtype: DataType) -> Column:
    """Turn NaN into NULL in float/double columns; other types unchanged."""
    x = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(x), x)
    return x
