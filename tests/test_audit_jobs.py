"""Audit jobs against their DuckDB statements and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from matchlens.operators.sampling import balanced_folds
from matchlens.plans.history import result_versions, team_rank_changes
from matchlens.plans.recovery import recover_missing_facts
from matchlens.plans.standings import team_standings


def test_folds_hold_equal_numbers_of_keys(spark):
    keys = spark.range(103).select(F.col("id").cast("string").alias("matchId"))
    folds = balanced_folds(keys.union(keys), 3)
    sizes = [r.n for r in folds.groupBy("fold").agg(F.count_distinct("matchId").alias("n")).collect()]
    assert sorted(sizes) == [20, 20, 21, 21, 21] and folds.count() == 206
    assert sorted(folds.collect()) == sorted(balanced_folds(keys.union(keys).repartition(5), 3).collect())


def test_teams_share_places_when_tied(spark):
    rows = [("m", "a", 0.2), ("m", "a", 0.4), ("m", "b", 0.1), ("m", "c", 0.1), ("n", "d", None), ("o", "e", None), ("o", "f", 0.0)]
    players = spark.createDataFrame(rows, "matchId string, groupId string, prediction double")
    got = {r.groupId: r.place for r in team_standings(players).collect()}
    assert got == {"a": 1.0, "b": 0.25, "c": 0.25, "d": 1.0, "e": 0.0, "f": 1.0}


def test_versions_by_hand(spark):
    nan = float("nan")
    rows = [("p", 1, 5.0, "x"), ("p", 1, 5.0, "x"), ("p", 2, 5.0, "x"), ("p", 3, nan, "x"), ("p", 4, nan, "x"), ("p", 5, None, "y"), ("p", 6, 5.0, "x")]
    got = result_versions(spark.createDataFrame(rows, "Id string, ingested_at long, a double, b string")).orderBy("version").collect()
    assert [(r.valid_from, r.valid_to, r.changed) for r in got] == [(1, 3, []), (3, 5, ["a"]), (5, 6, ["a", "b"]), (6, None, ["a", "b"])]


def test_a_batch_sent_again_changes_nothing(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/match_players.parquet")
    assert team_rank_changes(raw, raw.where(F.pmod(F.xxhash64("Id"), F.lit(7)) == 0)).isEmpty()


def test_missing_facts_come_from_mates_that_agree(spark):
    nan = float("nan")
    rows = spark.createDataFrame([
        ("a", "m", "t", " Squad_FPP ", 1800, 30, None, 0.5), ("b", "m", "t", None, None, 31, None, nan), ("c", "m", "u", " ", 1800, None, None, None),
        ("d", "n", "t", "solo", None, 9, 9, None), ("e", "n", "t", "duo", None, 9, None, 0.1), ("f", "n", "t", "", None, 9, 9, 0.2),
    ], "Id string, matchId string, groupId string, matchType string, matchDuration int, maxPlace int, numGroups int, winPlacePerc double")
    once = recover_missing_facts(rows)
    assert {r.Id: tuple(r)[1:] for r in once.collect()} == {
        "a": ("squad-fpp", 1800, 30, None, 0.5, []), "b": ("squad-fpp", 1800, 31, None, 0.5, ["matchType", "matchDuration", "winPlacePerc"]),
        "c": ("squad-fpp", 1800, None, None, None, ["matchType"]), "d": ("solo", None, 9, 9, None, []),
        "e": ("duo", None, 9, 9, 0.1, ["numGroups"]), "f": (None, None, 9, 9, 0.2, []),
    }
    again = recover_missing_facts(once.drop("filled").join(rows.select("Id", "matchId", "groupId"), "Id"))
    assert sorted(again.drop("filled").collect(), key=lambda r: r.Id) == sorted(once.drop("filled").collect(), key=lambda r: r.Id)
    assert again.where("size(filled) > 0").isEmpty()
