"""Why rows are removed, and where the rows of a match contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.functions.columns import holds, nan_to_null
from matchlens.operators.rows import any_missing
from matchlens.plans.cleaning import any_outlier, outlier_rules, with_totals

LARGEST_TEAM = 4


def sentinel_rules() -> dict[str, Column]:
    """Rules that break the mutual exclusion of the old and new rating systems."""
    c = F.col
    return {
        "kill_zero_rank_none": (c("killPoints") == 0) & (c("rankPoints") == -1),
        "win_zero_rank_none": (c("winPoints") == 0) & (c("rankPoints") == -1),
        "kill_set_rank_set": (c("killPoints") != 0) & (c("rankPoints") > 0),
        "win_set_rank_set": (c("winPoints") != 0) & (c("rankPoints") > 0),
    }


def removal_reasons(curated: DataFrame) -> DataFrame:
    """One row per ``Id`` and rule that applies to it, with whether the rule removes the row.

    All rules but one look at a single row and need no shuffle. Impossible
    matches are found from one small row per match.
    """
    incomplete = any_missing(curated)
    rows = with_totals(curated)
    reasons = [F.when(incomplete, F.struct(F.lit("incomplete").alias("rule"), F.lit(True).alias("removes")))]
    reasons += [
        F.when(~incomplete & holds(r), F.struct(F.lit(n).alias("rule"), F.lit(True).alias("removes")))
        for n, r in outlier_rules().items()
    ]
    reasons += [
        F.when(holds(r), F.struct(F.lit(n).alias("rule"), F.lit(False).alias("removes")))
        for n, r in sentinel_rules().items()
    ]
    by_row = rows.select("Id", "matchId", F.inline(F.array_compact(F.array(*reasons))))
    clean = rows.where(~incomplete & ~any_outlier())
    sizes = clean.groupBy("matchId").agg(F.count(F.lit(1)).alias("num"), F.max("kills").alias("most"))
    impossible = clean.select("Id", "matchId").join(sizes.where("num <= most"), "matchId", "left_semi")
    by_match = impossible.select("Id", "matchId", F.lit("impossible_match").alias("rule"), F.lit(True).alias("removes"))
    return by_row.unionByName(by_match).select("Id", "rule", "matchId", "removes")


def match_integrity(curated: DataFrame) -> DataFrame:
    """Per match, how far its rows disagree on facts that hold for a whole match or team.

    Distinct values, teams and supplied ranks are each reduced before they are
    grouped by match, so one huge match is spread over many tasks.
    """
    mode = F.translate(F.lower(F.trim("matchType")), "_", "-")
    facts = curated.groupBy("matchId").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_distinct("matchDuration").alias("durations"),
        F.count_distinct("maxPlace").alias("max_places"),
        F.count_distinct("numGroups").alias("team_counts"),
        F.count_distinct(mode).alias("modes"),
        F.max("maxPlace").alias("last_place"),
    )
    label = nan_to_null(schemas.LABEL)
    teams = curated.groupBy("matchId", "groupId").agg(
        F.count(F.lit(1)).alias("size"), F.min(label).alias("low"), F.max(label).alias("high")
    )
    shared = teams.groupBy("groupId").agg((F.count(F.lit(1)) > 1).alias("shared")).where("shared")
    per_match = teams.join(shared, "groupId", "left").groupBy("matchId").agg(
        F.count(F.lit(1)).alias("teams"),
        F.count_if(holds(F.col("low") < F.col("high"))).alias("split_teams"),
        F.count_if(holds(F.col("shared"))).alias("shared_teams"),
        F.count_if(F.col("size") > LARGEST_TEAM).alias("large_teams"),
    )
    places = curated.where("killPlace IS NOT NULL").groupBy("matchId", "killPlace").agg(F.count(F.lit(1)).alias("n"))
    repeated = places.where("n > 1").groupBy("matchId").agg(F.count(F.lit(1)).alias("repeated_kill_places"))
    report = (
        facts.join(per_match, "matchId")
        .join(repeated, "matchId", "left")
        .withColumns({
            "repeated_kill_places": F.coalesce("repeated_kill_places", F.lit(0).cast("long")),
            "unplaced_teams": F.coalesce(F.greatest(F.col("teams") - F.col("last_place"), F.lit(0)), F.lit(0)).cast("long"),
        })
    )
    alike = ["durations", "max_places", "team_counts", "modes"]
    faults = ["split_teams", "repeated_kill_places", "shared_teams", "large_teams", "unplaced_teams"]
    consistent = (F.greatest(*alike) <= 1) & (F.greatest(*faults) == 0)
    return report.select("matchId", "players", "teams", *alike, *faults, consistent.alias("consistent"))
