"""Column profiles: frequencies, missing values, types, summaries and narrowing casts.

Each profile is one aggregation over the table (partial-aggregated on the map
side) whose single result row is turned into long form with ``inline``, so
the cost is one scan however many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions.columns import is_missing, nan_to_null


def _long(one: DataFrame, rows: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Turn a one-row aggregate into one output row per mapping of ``rows``."""
    return one.select(F.inline(F.array(*[F.struct(*[c.alias(k) for k, c in r.items()]) for r in rows])))


def value_counts(df: DataFrame, column: str, out: str = "rows") -> DataFrame:
    """Rows per distinct non-NULL value, most frequent first, ties by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(out))
        .orderBy(F.col(out).desc(), F.col(column).asc())
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: ``missing`` (NULL, or NaN in floating-point columns) and ``rows``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(c, df.schema[c].dataType)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    return _long(
        one,
        [
            {"column": F.lit(c), "missing": F.col(f"_m{i}").cast("long"), "rows": F.col("_rows")}
            for i, c in enumerate(df.columns)
        ],
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, Spark SQL type, non-NULL count and row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    return _long(
        one,
        [
            {
                "column": F.lit(f.name),
                "position": F.lit(i + 1),
                "data_type": F.lit(f.dataType.simpleString()),
                "non_null": F.col(f"_n{i}"),
                "rows": F.col("_rows"),
            }
            for i, f in enumerate(df.schema.fields)
        ],
    )


def _present(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    x = F.col(c)
    return nan_to_null(x).cast("double") if isinstance(dt, (T.DoubleType, T.FloatType)) else x.cast("double")


def column_extents(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: min, max and mean over non-missing values, and their count."""
    aggs = []
    for i, c in enumerate(columns):
        x = _present(df, c)
        aggs += [F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}"), F.avg(x).alias(f"_mu{i}"), F.count(x).alias(f"_n{i}")]
    return _long(
        df.agg(*aggs),
        [
            {
                "column": F.lit(c),
                "min_value": F.col(f"_lo{i}"),
                "max_value": F.col(f"_hi{i}"),
                "mean_value": F.col(f"_mu{i}"),
                "present": F.col(f"_n{i}"),
            }
            for i, c in enumerate(columns)
        ],
    )


QUARTILES = (0.25, 0.5, 0.75)


def describe(
    df: DataFrame,
    columns: Sequence[str],
    scopes: Mapping[str, Column] | None = None,
    approximate: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per (scope, column).

    Missing values (NULL, or NaN in doubles) are skipped. Exact quartiles
    interpolate linearly at position ``(n - 1) q``; Spark's exact
    ``percentile`` keeps one counter per distinct value and merges them on
    the map side, so it suits columns with bounded distinct values (counts,
    ratings, four-decimal labels). ``approximate`` uses mergeable sketches
    instead, returning values of the column whose rank is within
    ``1 / accuracy`` of the quartile. Each scope is a row condition; without
    scopes the whole table is one scope named ``all``.
    """
    scopes = dict(scopes) if scopes else {"all": F.lit(True)}
    aggs, rows = [], []
    for s_i, (s, cond) in enumerate(scopes.items()):
        for c_i, c in enumerate(columns):
            x = F.when(F.coalesce(cond, F.lit(False)), _present(df, c))
            k = f"{s_i}_{c_i}"
            if approximate:
                q = F.percentile_approx(x, list(QUARTILES), accuracy)
            else:
                q = F.percentile(x, F.array(*[F.lit(v) for v in QUARTILES]))
            aggs += [
                F.count(x).alias(f"n{k}"),
                F.avg(x).alias(f"mu{k}"),
                F.stddev_samp(x).alias(f"sd{k}"),
                F.min(x).alias(f"lo{k}"),
                F.max(x).alias(f"hi{k}"),
                q.alias(f"q{k}"),
            ]
            rows.append(
                {
                    "scope": F.lit(s),
                    "column": F.lit(c),
                    "count": F.col(f"n{k}"),
                    "mean": F.col(f"mu{k}"),
                    "std": F.col(f"sd{k}"),
                    "min": F.col(f"lo{k}"),
                    "q25": F.col(f"q{k}")[0].cast("double"),
                    "q50": F.col(f"q{k}")[1].cast("double"),
                    "q75": F.col(f"q{k}")[2].cast("double"),
                    "max": F.col(f"hi{k}"),
                }
            )
    return _long(df.agg(*aggs), rows)


_INT_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOAT_TYPES = (T.FloatType, T.DoubleType)

# Narrower integer types with their value ranges, narrowest first.
INTEGER_STEPS = [("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -2147483648, 2147483647)]

# Largest finite single-precision float.
FLOAT_MAX = 3.4028235e38


def downcast_plan(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: ``from_type``, the narrowest ``to_type`` whose range
    strictly contains its minimum and maximum, and those two values.

    Strict bounds follow the rule that a type is chosen only when
    ``lo > type_min`` and ``hi < type_max``, so 127 needs ``smallint``. A
    column with no values keeps its type.
    """
    cols = list(columns) if columns else [f.name for f in df.schema.fields if isinstance(f.dataType, _INT_TYPES + _FLOAT_TYPES)]
    aggs = []
    for i, c in enumerate(cols):
        x = _present(df, c)
        aggs += [F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        if isinstance(dt, _INT_TYPES):
            to = None
            for name, tmin, tmax in INTEGER_STEPS:
                if name == dt.simpleString():
                    break
                cond = (lo > tmin) & (hi < tmax)
                to = F.when(cond, F.lit(name)) if to is None else to.when(cond, F.lit(name))
            to = F.lit(dt.simpleString()) if to is None else to.otherwise(F.lit(dt.simpleString()))
        elif isinstance(dt, T.DoubleType):
            to = F.when((lo > -FLOAT_MAX) & (hi < FLOAT_MAX), F.lit("float")).otherwise(F.lit("double"))
        else:
            to = F.lit(dt.simpleString())
        to = F.when(lo.isNull(), F.lit(dt.simpleString())).otherwise(to)
        rows.append(
            {
                "column": F.lit(c),
                "from_type": F.lit(dt.simpleString()),
                "to_type": to,
                "min_value": lo,
                "max_value": hi,
            }
        )
    return _long(one, rows)


def downcast(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The table with every numeric column cast to its narrowest type, and the plan.

    The plan is one aggregate row; only its few type names come to the driver,
    because the schema of the cast table must be known when it is planned.
    """
    plan = downcast_plan(df, columns)
    to_types = {r["column"]: r["to_type"] for r in plan.select("column", "to_type").collect()}
    cast = df.select(
        *[F.col(c).cast(to_types[c]).alias(c) if c in to_types else F.col(c) for c in df.columns]
    )
    return cast, plan
