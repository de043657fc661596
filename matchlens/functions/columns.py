"""Null-, NaN- and zero-safe column expressions.

ANSI mode makes ``x / 0`` raise and lets NaN compare greater than any number,
so the operators build their arithmetic from these helpers instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """True when the value is NULL, or NaN in a floating-point column."""
    x = col(c)
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def is_finite(c: str | Column) -> Column:
    x = col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def safe_divide(a: str | Column, b: str | Column, zero_value: float | None = None) -> Column:
    """``a / b`` as a double; NULL for a zero divisor, or ``zero_value`` when given.

    A NULL operand always gives NULL.
    """
    q = F.try_divide(col(a).cast("double"), col(b).cast("double"))
    if zero_value is None:
        return q
    return F.when(col(a).isNull() | col(b).isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(q, F.lit(float(zero_value)))
    )


def flag(cond: Column) -> Column:
    """A condition as a 0/1 integer, with a missing operand counting as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def holds(cond: Column) -> Column:
    """A condition where a missing operand means it does not hold."""
    return F.coalesce(cond, F.lit(False))


def contains_any(c: str | Column, needles: Iterable[str]) -> Column:
    """Case-sensitive test for any of the literal substrings."""
    x = col(c)
    out = None
    for n in needles:
        term = x.contains(n)
        out = term if out is None else (out | term)
    return out


# Decimal used for order-independent sums of doubles: 10 fractional digits
# and 28 integer digits.
EXACT_SUM_TYPE = "decimal(38,10)"


def exact_mean(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Mean as a double that does not depend on the order of summation.

    Floating-point values are summed as decimals, so two groups with the same
    values in any order get bit-identical means and tie when ranked. Integer
    columns are summed exactly already.
    """
    x = col(c)
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        x = F.when(~F.isnan(x), x).cast(EXACT_SUM_TYPE)
    return F.avg(x).cast("double")
