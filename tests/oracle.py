"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df: DataFrame, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(folder: str, sql: str, digits: int = 9) -> list[tuple]:
    con = duck(folder)
    try:
        out = con.execute(sql).fetchall()
    finally:
        con.close()
    return sorted((tuple(_norm(v, digits) for v in r) for r in out), key=_key)


def assert_same_rows(df: DataFrame, folder: str, sql: str, digits: int = 9) -> None:
    got = rows_of_spark(df, digits)
    want = rows_of_sql(folder, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
