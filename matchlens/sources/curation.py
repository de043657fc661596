"""Validation, quarantine and curation of raw player results.

A row is *bad* when a key is NULL or blank, a count other than ``rankPoints``
is negative, a damage or distance value is negative, or the label lies outside
[0, 1]. NULL or NaN alone never makes a row bad. Bad rows go to a quarantine
with their reasons; among the good rows each ``Id`` keeps its row with the
greatest ``ingested_at``. Rows equal in ``Id`` and ``ingested_at`` are copies,
so the choice is deterministic.

The latest row is the first of its ``Id`` by descending ``ingested_at``. Spark
drops older versions before the shuffle, so even a key with a huge number of
copies never reaches one task whole, and it shuffles only the columns that a
query reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.workspace import new_folder

# Counts that may not be negative; rankPoints uses -1 as "none".
NON_NEGATIVE_COUNTS = [c for c in schemas.INT_COLUMNS if c != "rankPoints"]


def bad_row_reason(df: DataFrame) -> Column:
    """Semicolon-separated reasons why a row is bad; empty for a good row."""
    checks = []
    for k in schemas.KEY_COLUMNS:
        if k in df.columns:
            checks.append(F.when(F.col(k).isNull() | (F.trim(F.col(k)) == ""), F.lit(f"blank {k}")))
    for c in NON_NEGATIVE_COUNTS + schemas.DISTANCE_COLUMNS:
        if c in df.columns:
            checks.append(F.when(F.col(c) < 0, F.lit(f"negative {c}")))
    if schemas.LABEL in df.columns:
        y = F.col(schemas.LABEL)
        checks.append(F.when(~F.isnan(y) & ((y < 0) | (y > 1)), F.lit(f"{schemas.LABEL} outside [0, 1]")))
    return F.concat_ws("; ", *checks)


def is_good(df: DataFrame) -> Column:
    """Whether ``bad_row_reason`` is empty, as plain comparisons that a file scan can use."""
    good = [F.coalesce(F.trim(k) != "", F.lit(False)) for k in schemas.KEY_COLUMNS if k in df.columns]
    good += [F.col(c).isNull() | (F.col(c) >= 0) for c in NON_NEGATIVE_COUNTS + schemas.DISTANCE_COLUMNS if c in df.columns]
    if schemas.LABEL in df.columns:
        y = F.col(schemas.LABEL)
        good.append(y.isNull() | F.isnan(y) | y.between(0, 1))
    return reduce(Column.__and__, good, F.lit(True))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with a ``reason`` column)."""
    return df.where(is_good(df)), df.withColumn("reason", bad_row_reason(df)).where(F.col("reason") != "")


def latest_per_key(df: DataFrame, key: str = "Id", version: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the one with the greatest ``version``, columns in input order."""
    newest_first = Window.partitionBy(key).orderBy(F.desc(version))
    return df.withColumn("_version", F.row_number().over(newest_first)).where("_version = 1").drop("_version")


def curate(df: DataFrame) -> DataFrame:
    """Curated rows: the good rows, latest version per ``Id``."""
    good, _ = split_valid(df)
    return latest_per_key(good)


def curated_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of ``match_players`` in a folder, computed as part of the plan."""
    from matchlens.sources.tables import read_table

    return curate(read_table(spark, data_dir, "match_players"))


def write_curated(raw: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Validate ``raw``, write the quarantine and the curated table, return the written table.

    The curated table is hash-partitioned by ``Id`` by its aggregation, so each
    written file holds a disjoint set of keys.
    """
    good, bad = split_valid(raw)
    bad.write.mode("errorifexists").parquet(quarantine_dir)
    latest_per_key(good).write.mode("errorifexists").parquet(table_dir)
    return raw.sparkSession.read.schema(raw.schema).parquet(table_dir)


def ingest(spark: SparkSession, raw: DataFrame, root: str | None = None) -> tuple[DataFrame, str, str]:
    """Write curated and quarantine tables for ``raw`` into fresh folders.

    Returns the curated table as read back, its folder and the quarantine folder.
    """
    base = root or new_folder(spark, "curated")
    table_dir, quarantine_dir = f"{base}/table", f"{base}/quarantine"
    return write_curated(raw, table_dir, quarantine_dir), table_dir, quarantine_dir


def upsert(spark: SparkSession, table_dir: str, batch: DataFrame, out_root: str | None = None) -> tuple[DataFrame, str]:
    """Merge a later batch into a written curated table.

    The batch is validated (its bad rows quarantined beside the new version);
    for each ``Id`` the good row with the greatest ``ingested_at`` over both
    wins, new ``Id`` values are inserted and untouched ones keep their row.
    The merged table is written as a new version folder, so readers of the old
    version are never disturbed. Merging the same batch again gives the same rows.
    """
    current = spark.read.schema(batch.schema).parquet(table_dir)
    good, bad = split_valid(batch)
    base = out_root or new_folder(spark, "curated")
    new_table, quarantine_dir = f"{base}/table", f"{base}/quarantine"
    bad.write.mode("errorifexists").parquet(quarantine_dir)
    latest_per_key(current.unionByName(good)).write.mode("errorifexists").parquet(new_table)
    return spark.read.schema(batch.schema).parquet(new_table), new_table
