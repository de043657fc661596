"""Operators on small hand-built tables, with odd rows: ties, NULLs, NaN, zero divisors, copies."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.operators import profile, sampling
from matchlens.operators.rows import drop_columns
from matchlens.jobs.io_jobs import attach_predictions
from matchlens.sources import files
from matchlens.workspace import new_folder


def brute_average_rank(values, weights=None):
    """Average descending rank by enumerating positions; None for a missing value."""
    weights = weights or [1] * len(values)
    present = [(v, w) for v, w in zip(values, weights) if v is not None and not (isinstance(v, float) and math.isnan(v))]
    out = []
    for v, w in zip(values, weights):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append(None)
            continue
        before = sum(x_w for x, x_w in present if x > v)
        peers = sum(x_w for x, x_w in present if x == v)
        out.append(before + (peers + 1) / 2)
    return out


def test_sample_exact_size_seed_and_partitioning(spark):
    df = spark.range(0, 5000).select(F.format_string("id%05d", "id").alias("Id"))
    a = {r["Id"] for r in sampling.sample_exact(df, 777, seed=1, key="Id").collect()}
    b = {r["Id"] for r in sampling.sample_exact(df.repartition(13), 777, seed=1, key="Id").collect()}
    c = {r["Id"] for r in sampling.sample_exact(df, 777, seed=2, key="Id").collect()}
    assert len(a) == 777 and a == b and a != c
    assert sampling.sample_exact(df, 10_000, seed=1, key="Id").count() == 5000


def test_split_is_exact_whole_group_and_partition_free(spark):
    rows = [(f"p{i}", f"m{i % 73}") for i in range(2000)]
    df = spark.createDataFrame(rows, "Id string, matchId string")
    s1 = {r["Id"]: r["split"] for r in sampling.split_by_key(df, 3).collect()}
    s2 = {r["Id"]: r["split"] for r in sampling.split_by_key(df.repartition(7), 3).collect()}
    assert s1 == s2
    valid_matches = {m for (i, m) in rows if s1[i] == "valid"}
    assert len(valid_matches) == math.ceil(73 / 10)
    for i, m in rows:
        assert (s1[i] == "valid") == (m in valid_matches)
    by_row = sampling.split_by_key(df, 3, by_group=False).where("split = 'valid'").count()
    assert by_row == 200


def test_attach_predictions_keeps_template_keys(spark):
    template = spark.createDataFrame([("a", 0.0), ("b", 0.0), ("c", 0.0)], "Id string, winPlacePerc double")
    preds = spark.createDataFrame([("a", 0.5), ("a", 0.5), ("z", 0.9), ("b", None)], "Id string, winPlacePerc double")
    got = {r["Id"]: r["winPlacePerc"] for r in attach_predictions(template, preds).collect()}
    assert got == {"a": 0.5, "b": None, "c": None}


def test_csv_round_trip_keeps_text_nulls_nan_and_microseconds(spark):
    import datetime as dt

    # Made-up rows with padded and quoted text, NULL, NaN and microseconds.
    rows = [(" duo ", 1.0, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)), ('a,"b"', float("nan"), None), (None, None, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "t string, x double, ts timestamp")
    path = new_folder(spark, "csv-test")
    files.write_csv(df, path, single_file=True)
    back = files.read_csv(spark, path, df.schema).collect()
    assert len([p for p in spark.sparkContext.wholeTextFiles(path).keys().collect() if p.endswith(".csv")]) == 1
    norm = lambda r: tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
    assert sorted(map(norm, back), key=str) == sorted(map(norm, rows), key=str)


def test_drop_columns_rejects_unknown_and_matches_case_insensitively(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, Bb int, c int")
    assert drop_columns(df, ["bb"]).columns == ["a", "c"]
    with pytest.raises(KeyError):
        drop_columns(df, ["nope"])


def test_downcast_strict_bounds(spark):
    df = spark.createDataFrame([(127, -128, 5, 1.5), (0, 0, 6, 2.5)], "a int, b int, c int, d double")
    plan = {r["column"]: r["to_type"] for r in profile.downcast_plan(df).collect()}
    assert plan == {"a": "smallint", "b": "smallint", "c": "tinyint", "d": "float"}
    cast, _ = profile.downcast(df)
    assert [f.dataType.simpleString() for f in cast.schema.fields] == ["smallint", "smallint", "tinyint", "float"]


@pytest.mark.parametrize("by_group", [True, False])
def test_split_does_not_move_or_join_its_rows(spark, by_group):
    df = spark.createDataFrame([(str(i), f"m{i % 30}", i) for i in range(300)] + [("none", None, 300)], "Id string, matchId string, n int")
    split = sampling.split_by_key(df, 3, by_group=by_group)
    assert "Join" not in split._jdf.queryExecution().optimizedPlan().toString()
    valid = split.where("split = 'valid'")
    # A tenth of the 30 matches and of the missing one, rounded up, or of the 301 rows.
    assert valid.count() == 31 if not by_group else valid.select("matchId").distinct().count() in (3, 4)
