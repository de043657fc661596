"""Final standings of teams from predictions of their players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.columns import exact_mean
from matchlens.operators.ranks import average_rank


def team_standings(players: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Finishing percentile of each (match, team), from 0 for the last to 1 for the first.

    Teams are ordered by the mean prediction of their members; equal teams
    share the middle of their places. Teams without any prediction share the
    last places. A team alone in its match gets 1.
    """
    teams = players.groupBy("matchId", "groupId").agg(exact_mean(prediction).alias("score"))
    sizes = teams.groupBy("matchId").agg(
        F.count(F.lit(1)).alias("teams"), F.count_if(F.col("score").isNull()).alias("unscored")
    )
    ranked = average_rank(teams, ["matchId"], "score", "rank", descending=False).join(sizes, "matchId")
    below = F.coalesce(F.col("rank") - 1 + F.col("unscored"), (F.col("unscored") - 1) / 2)
    place = F.when(F.col("teams") == 1, F.lit(1.0)).otherwise(F.try_divide(below, F.col("teams") - 1))
    return ranked.select("matchId", "groupId", place.alias("place"))


def with_team_place(players: DataFrame, prediction: str = "prediction") -> DataFrame:
    """``Id`` and the finishing percentile of the player's team as ``winPlacePerc``."""
    standings = team_standings(players, prediction)
    return players.select("Id", "matchId", "groupId").join(standings, ["matchId", "groupId"]).select(
        "Id", F.col("place").alias("winPlacePerc")
    )
