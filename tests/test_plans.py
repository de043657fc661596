"""Plan shape: no Python evaluation, and a constant number of windows however many features are ranked."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from matchlens.operators import sampling
from matchlens.plans import features


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _team_rows(spark):
    # Made-up players: 6 matches of 4 teams of 2.
    rows = []
    for m in range(6):
        for t in range(4):
            for p in range(2):
                rows.append(
                    (f"p{m}{t}{p}", f"m{m}", f"t{m}{t}", *[float((m + t * p + i) % 5) for i in range(len(features.FAMILY_BASES))])
                )
    schema = "Id string, matchId string, groupId string, " + ", ".join(f"{f} double" for f in features.FAMILY_BASES)
    df = spark.createDataFrame(rows, schema)
    return df.withColumns({"num": F.lit(8).cast("long"), "map": F.lit(0)})


def test_window_count_does_not_grow_with_features(spark):
    df = _team_rows(spark)
    few = _plan(features.family_long(df, features.FAMILY_BASES[:3]))
    many = _plan(features.family_long(df, features.FAMILY_BASES))
    assert few.count("Window [") == many.count("Window [")


def test_no_python_evaluation(spark):
    plan = features.family_long(_team_rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_exact_sample_reads_its_table_twice(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/scoring_players.parquet")
    sample = sampling.sample_exact(rows, 100, 5)
    assert len(sample.collect()) == 100
    final = sample._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
    # A finished subquery is printed with its first plan, which shows its scan once more.
    assert final.count("FileScan") - final.count("== Initial Plan ==") == 2


def test_only_very_large_matches_are_ranked_in_a_long_table(spark, monkeypatch):
    tables, rank = [], features.average_rank

    def recorded(df, *args, **options):
        tables.append(df)
        return rank(df, *args, **options)

    monkeypatch.setattr(features, "average_rank", recorded)
    one_more = _team_rows(spark).where("matchId = 'm0'").limit(1).withColumns({"Id": F.lit("p"), "groupId": F.lit("t")})
    features.relative_long(_team_rows(spark).unionByName(one_more), large_match=8).collect()
    assert {r[0] for t in tables for r in t.select("matchId").distinct().collect()} == {"m0"}


def test_large_and_ordinary_matches_are_ranked_alike(spark):
    df = _team_rows(spark)
    # Missing values take no place.
    df = df.withColumns({"kills": F.when(F.col("kills") != 2, F.col("kills")), "heals": F.when(F.col("heals") == 1, float("nan")).otherwise(F.col("heals"))})
    alone, together = (features.family_long(df, large_match=n).collect() for n in (0, 1_000))
    assert sorted(map(str, alone)) == sorted(map(str, together)) and len({r.f_mean_place for r in alone}) > 4


def test_players_and_their_ranked_teams_are_not_shuffled_again(spark):
    plan = features.with_team_family(_team_rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "Exchange" not in plan.split("Union")[0]


def test_tasks_that_rank_teams_get_a_bounded_number_of_players(spark, monkeypatch):
    monkeypatch.setattr(features, "PLAYERS_PER_TASK", 16, raising=False)
    plan = features.with_team_family(_team_rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(matchId#\d+, 4\), REPARTITION_BY_NUM", plan)


def test_players_without_a_team_or_match_are_kept_without_team_columns(spark):
    rows = _team_rows(spark)
    lost = rows.where("Id = 'p000'").withColumns({"Id": F.lit("no team"), "groupId": F.lit(None).cast("string")})
    lost = lost.unionByName(lost.withColumns({"Id": F.lit("no match"), "matchId": F.lit(None).cast("string")}))
    for large in (0, 1_000):
        got = {r.Id: r for r in features.with_team_family(rows.unionByName(lost), large_match=large).collect()}
        assert len(got) == 50
        assert [got[i].team_size for i in ("no team", "no match", "p000")] == [None, None, 2]
        assert [got[i].kills_mean_place for i in ("no team", "no match")] == [None, None]
