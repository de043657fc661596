"""Row-level operators: projections, filters, fills and missing-value tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions.columns import is_missing


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Project by 0-based position; negative positions count from the end."""
    cols = df.columns
    return df.select(*[F.col(cols[p]) for p in positions])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns, failing on a name the table does not have.

    Names match case-insensitively, as Spark resolves column names.
    """
    present = {c.lower(): c for c in df.columns}
    unknown = [n for n in names if n.lower() not in present]
    if unknown:
        raise KeyError(f"cannot drop unknown columns: {unknown}")
    gone = {n.lower() for n in names}
    return df.select(*[F.col(c) for c in df.columns if c.lower() not in gone])


def any_missing(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when any of the columns is NULL, or NaN in a floating-point column."""
    cols = list(columns or df.columns)
    terms = [is_missing(c, df.schema[c].dataType) for c in cols]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows where none of the columns is missing (NULL, or NaN in doubles)."""
    return df.where(~any_missing(df, columns))


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is missing."""
    return df.where(is_missing(column, df.schema[column].dataType))


def filter_isin(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keep rows whose value is one of ``values``, compared exactly."""
    return df.where(F.col(column).isin(list(values)))


def fill_non_finite(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """NULL, and in floating-point columns NaN and +-Infinity, become ``value``."""
    out = {}
    for c in columns:
        dt = df.schema[c].dataType
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            bad = F.col(c).isNull() | F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf")))
            out[c] = F.when(bad, F.lit(value).cast(dt)).otherwise(F.col(c))
        else:
            out[c] = F.coalesce(F.col(c), F.lit(value).cast(dt))
    return df.withColumns(out)
