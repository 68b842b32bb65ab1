"""Numeric column guards.

Spark runs with ANSI mode on, where ``/`` raises on a zero divisor; pandas and
most databases return infinity or NaN instead. The library keeps NULL as the
only "no value" marker: NaN and infinities never leave an operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; everything else, infinities included, is kept."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN, +inf and -inf."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN, finite value."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when the divisor is 0 or NULL, never non-finite."""
    return finite_or_null(F.try_divide(col_of(num), col_of(den)))


def is_null_or_nan(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNull() | F.isnan(c)
