"""How differently a column is distributed in two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.columns import nan_to_null
from matchlens.operators.ranks import value_bucket


def distribution_distance(train: DataFrame, score: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: present rows, missing share of both tables, and their Kolmogorov-Smirnov distance.

    Rows collapse to one counter per distinct value first. Running shares are
    summed within value buckets and offset by the totals of earlier buckets,
    so that no task has to order a whole column.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in columns])
    both = train.select(F.inline(cells), F.lit(1).alias("t"), F.lit(0).alias("s")).unionByName(
        score.select(F.inline(cells), F.lit(0).alias("t"), F.lit(1).alias("s"))
    )
    counts = both.groupBy("column", "value").agg(F.sum("t").alias("t"), F.sum("s").alias("s"))

    def total(side: str, condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col(side))), F.lit(0))

    totals = counts.groupBy("column").agg(
        total("t", "value IS NOT NULL").alias("train_rows"), total("s", "value IS NOT NULL").alias("score_rows"),
        total("t", "value IS NULL").alias("train_gaps"), total("s", "value IS NULL").alias("score_gaps"),
    )
    present = counts.where("value IS NOT NULL").withColumn("bucket", value_bucket("value"))
    earlier = Window.partitionBy("column").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = present.groupBy("column", "bucket").agg(F.sum("t").alias("t"), F.sum("s").alias("s")).select(
        "column", "bucket", *[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"{x}_before") for x in ("t", "s")]
    )
    inside = Window.partitionBy("column", "bucket").orderBy("value")
    running = present.select("column", "bucket", *[F.sum(x).over(inside).alias(x) for x in ("t", "s")]).join(
        starts, ["column", "bucket"]
    )
    gap = F.abs(
        F.try_divide(F.col("t") + F.col("t_before"), F.col("train_rows"))
        - F.try_divide(F.col("s") + F.col("s_before"), F.col("score_rows"))
    )
    distances = running.join(F.broadcast(totals), "column").groupBy("column").agg(F.max(gap).alias("distance"))
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(totals, "column", "left").join(distances, "column", "left").select(
        "column",
        *[F.coalesce(f"{x}_rows", F.lit(0)).cast("long").alias(f"{x}_rows") for x in ("train", "score")],
        *[
            F.try_divide(F.col(f"{x}_gaps"), F.col(f"{x}_gaps") + F.col(f"{x}_rows")).alias(f"{x}_missing")
            for x in ("train", "score")
        ],
        "distance",
    )
