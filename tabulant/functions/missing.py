"""Missing-value tests that respect the column type.

``isnan`` raises on text and timestamps under ANSI mode, so the NaN test is
applied to floating-point columns only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_missing(column: Column, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating columns. Infinities are not missing."""
    if is_floating(dtype):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def is_finite(column: Column) -> Column:
    """Not NULL, not NaN and not infinite."""
    return (
        column.isNotNull()
        & ~F.isnan(column)
        & (column != F.lit(float("inf")))
        & (column != F.lit(float("-inf")))
    )
