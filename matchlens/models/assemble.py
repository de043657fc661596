"""Keys, feature vector and label side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["Id", "matchId", "groupId"]


def assemble(df: DataFrame, features: Sequence[str], label: str | None, keys: Sequence[str] = KEYS,
             fill_missing: float | None = None) -> DataFrame:
    """``keys``, ``features`` (array of doubles in the given order) and ``label``.

    Keys never enter the vector. ``fill_missing`` replaces NULL and NaN values.
    """
    def value(c: str):
        x = F.col(c).cast("double")
        if fill_missing is None:
            return x
        return F.when(x.isNull() | F.isnan(x), F.lit(float(fill_missing))).otherwise(x)

    cols = [*[F.col(k) for k in keys], F.array(*[value(c) for c in features]).alias("features")]
    if label is not None:
        cols.append(F.col(label).cast("double").alias("label"))
    return df.select(*cols)


def with_vector(df: DataFrame, column: str = "features", out: str = "vector") -> DataFrame:
    """Add the dense ``pyspark.ml`` vector of an array column."""
    return df.withColumn(out, array_to_vector(F.col(column)))
