"""Repeatable sampling and splitting by seeded key hashes.

Every choice is a function of ``(seed, key)`` alone, so results do not depend
on partitioning, task order or retries. Exact-size samples never sort the
whole table and never funnel rows through one task: the hash space is cut
into a fixed number of buckets, an exact histogram of bucket sizes (at most
``HASH_BUCKETS`` rows, whatever the data size) finds the bucket where the
sample ends, and rows are only ordered within their bucket. The table is read
twice: once for the histogram, which needs only the keys, and once for the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Top bits of the 64-bit hash used as bucket: 2**20 buckets.
BUCKET_BITS = 20
HASH_BUCKETS = 1 << BUCKET_BITS

_UNIT = float(1 << 53)


def seeded_hash(key: str | Column, seed: int) -> Column:
    """64-bit hash of ``seed`` and ``key``; equal inputs give equal hashes on any executor."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), k)


def seeded_uniform(key: str | Column, seed: int) -> Column:
    """A value in [0, 1) determined by ``seed`` and ``key``, uniform over keys."""
    return F.pmod(seeded_hash(key, seed), F.lit(1 << 53)).cast("double") / _UNIT


def _bucket(h: Column) -> Column:
    # Order-preserving bucket of the hash read as a signed long.
    return F.shiftrightunsigned(h.bitwiseXOR(F.lit(-(1 << 63))), 64 - BUCKET_BITS).cast("int")


def sample_exact(df: DataFrame, n: int | Column, seed: int, key: str = "Id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows, each equally likely, chosen by the smallest seeded hashes.

    ``key`` must identify rows (ties of the hash are broken by the key). ``n``
    may be a number or a scalar column, such as a count computed by Spark.
    """
    n_col = F.lit(int(n)) if isinstance(n, int) else n
    h = seeded_hash(key, seed)
    marked = df.withColumns({"_h": h, "_b": _bucket(h)})
    # The histogram has at most HASH_BUCKETS rows, so one ordered pass over it is bounded.
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    sizes = marked.groupBy("_b").agg(F.count(F.lit(1)).alias("_c")).withColumn("_cum", F.sum("_c").over(upto))
    # Bucket in which the sample ends, with the rows before it; NULL if all rows are taken.
    end = sizes.where(F.col("_cum") >= n_col).agg(F.min(F.struct("_b", (F.col("_cum") - F.col("_c")).alias("before"))).alias("end")).scalar()
    order = Window.partitionBy("_b").orderBy("_h", key)
    return (
        marked.where(end.isNull() | (F.col("_b") <= end["_b"]))
        .withColumn("_r", F.row_number().over(order))
        .where(end.isNull() | (F.col("_b") < end["_b"]) | (F.col("_r") <= n_col - end["before"]))
        .drop("_h", "_b", "_r")
    )


def sample_groups(df: DataFrame, fraction: float, seed: int, key: str = "matchId") -> DataFrame:
    """Every row of the groups chosen independently with probability ``fraction``.

    The choice reads only the group key, so a chosen group is never partial.
    """
    return df.where(seeded_uniform(key, seed) < F.lit(float(fraction)))


def _ceil_share(count: Column, fraction: float) -> Column:
    """``ceil(count * fraction)`` in exact decimal arithmetic, so 70 * 0.1 gives 7."""
    return F.ceil(count.cast("decimal(38,0)") * F.lit(str(fraction)).cast("decimal(20,10)")).cast("long")


def split_by_key(
    df: DataFrame,
    seed: int,
    key: str = "matchId",
    valid_fraction: float = 0.1,
    by_group: bool = True,
    row_key: str = "Id",
    out: str = "split",
) -> DataFrame:
    """Add ``out``: exactly ``ceil(valid_fraction * count)`` groups (or rows) are ``valid``.

    With ``by_group`` the distinct values of ``key`` are sampled and every row
    of a chosen group is ``valid``; otherwise rows are sampled by ``row_key``.
    The sample has the smallest hashes, so its last one tells the sides apart and
    the rows of ``df`` are neither shuffled nor joined.
    """
    chosen = key if by_group else row_key
    keys = df.select(chosen).distinct() if by_group else df.select(chosen)
    n = keys.agg(_ceil_share(F.count(F.lit(1)), valid_fraction).alias("n")).select("n").scalar()
    place = F.struct(seeded_hash(chosen, seed).alias("hash"), F.col(chosen).alias("key"))
    last = sample_exact(keys, n, seed, chosen).agg(F.max(place).alias("last")).scalar()
    valid = F.col(chosen).isNotNull() & (place <= last)
    return df.withColumn(out, F.when(valid, F.lit("valid")).otherwise(F.lit("train")))


def balanced_folds(df: DataFrame, seed: int, key: str = "matchId", folds: int = 5, out: str = "fold") -> DataFrame:
    """Add ``out``, a fold from 1 to ``folds``; each ``key`` lies in one fold whole.

    Keys are numbered in the order of their seeded hashes and dealt out in
    turn, so the numbers of keys in two folds differ by at most one.
    """
    h = seeded_hash(key, seed)
    keys = df.select(key).distinct().withColumns({"_h": h, "_b": _bucket(h)})
    # At most HASH_BUCKETS rows are ordered in one task, whatever the data size.
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keys.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    starts = sizes.select("_b", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    dealt = keys.withColumn("_n", inside).join(starts, "_b").select(
        key, (F.pmod(F.col("_start") + F.col("_n"), F.lit(folds)) + 1).cast("int").alias(out)
    )
    return df.join(dealt, key).select(*df.columns, out)
