"""Cleaning of labelled player rows: completeness, outliers, impossible
matches, game-mode flags and team-count repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.functions.columns import contains_any, flag, holds
from matchlens.operators.groups import with_group_stats
from matchlens.operators.rows import drop_missing, filter_isin

# Substrings that flag a game mode. Matching is case-sensitive.
MODE_SUBSTRINGS = {
    "solo": ["solo"],
    "duo": ["duo"],
    "squad": ["squad"],
    "event": ["normal", "crash", "flare"],
}


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no missing value in any column."""
    return drop_missing(df)


def standard_mode_rows(df: DataFrame) -> DataFrame:
    """Rows of the six standard game modes, matched exactly."""
    return filter_isin(df, "matchType", schemas.STANDARD_MODES)


def with_totals(df: DataFrame) -> DataFrame:
    """Item, distance and skill totals; a NULL operand gives NULL."""
    return df.withColumns(
        {
            "total_item": F.col("boosts") + F.col("heals"),
            "total_distance": F.col("rideDistance") + F.col("walkDistance") + F.col("swimDistance"),
        }
    )


def outlier_rules() -> dict[str, Column]:
    """The eleven outlier rules, by name; they read ``total_item`` and ``total_distance``."""
    c, y = F.col, F.col(schemas.LABEL)
    return {
        "R1": (c("boosts") > 22) & (y < 0.2),
        "R2": (y == 0) & (c("total_item") > 10),
        "R3": (y == 1) & (c("total_distance") == 0),
        "R4": (c("kills") >= 2) & (c("total_distance") == 0),
        "R5": c("weaponsAcquired") > 30,
        "R6": (c("weaponsAcquired") == 0) & (y == 1),
        "R7": (c("rideDistance") == 0) & (c("roadKills") > 0),
        "R8": (c("damageDealt") == 0) & (c("kills") > 0),
        "R9": (c("kills") > 15) | (c("headshotKills") > 7) | (c("killStreaks") > 5) | (c("longestKill") > 500),
        "R10": c("DBNOs") > 6,
        "R11": c("revives") > 3,
    }


def any_outlier(rules: dict[str, Column] | None = None) -> Column:
    rules = rules or outlier_rules()
    out = None
    for r in rules.values():
        out = holds(r) if out is None else (out | holds(r))
    return out


def remove_outliers(df: DataFrame) -> DataFrame:
    """Rows breaking no outlier rule, with ``total_item`` and ``total_distance`` added.

    Rules are row-local, so Catalyst merges them into one filter next to the scan.
    """
    return with_totals(df).where(~any_outlier())


def outlier_rule_counts(df: DataFrame) -> DataFrame:
    """Rows meeting each rule, plus ``any`` and ``kept``, in one aggregation."""
    rules = outlier_rules()
    t = with_totals(df)
    aggs = [F.count_if(holds(r)).alias(n) for n, r in rules.items()]
    aggs.append(F.count_if(any_outlier(rules)).alias("any"))
    aggs.append(F.count_if(~any_outlier(rules)).alias("kept"))
    names = list(rules) + ["any", "kept"]
    return t.agg(*aggs).unpivot([], names, "rule", "rows").select("rule", F.col("rows").cast("long"))


def match_type_flags(df: DataFrame, column: str = "matchType") -> DataFrame:
    """``solo``, ``duo``, ``squad`` and ``event`` 0/1 flags from the mode text."""
    return df.withColumns({k: flag(contains_any(column, v)) for k, v in MODE_SUBSTRINGS.items()})


def drop_impossible_matches(df: DataFrame, match: str = "matchId", team: str = "groupId") -> DataFrame:
    """Keep a match only when its row count ``num`` exceeds its highest kills ``max``."""
    sized = with_group_stats(df, [match], {"num": F.count(F.lit(1)), "max": F.max("kills")}, spread=[team])
    return sized.where(holds(F.col("num") > F.col("max")))


def team_count_gap(df: DataFrame) -> DataFrame:
    """Expected team counts ``numDuo``, ``numSquad`` and the ``Gap`` to ``numGroups``.

    Needs ``num`` and the mode flags.
    """
    num = F.col("num").cast("long")
    with_expected = df.withColumns(
        {"numDuo": F.floor(num / 2).cast("long"), "numSquad": F.floor(num / 4).cast("long")}
    )
    ng = F.col("numGroups").cast("long")
    gap = (
        F.when(F.col("squad") == 1, F.abs(F.col("numSquad") - ng))
        .when(F.col("duo") == 1, F.abs(F.col("numDuo") - ng))
        .otherwise(F.abs(num - ng))
    )
    return with_expected.withColumn("Gap", gap)


def repair_team_counts(df: DataFrame) -> DataFrame:
    """Overwrite ``maxPlace`` and ``numGroups`` when the gap is too large for the mode.

    Steps apply in order (other, duo, squad) on the original ``Gap``; results
    are not clamped. ``repaired`` names the last rule applied.
    """
    gap = F.col("Gap")
    other = holds((F.col("duo") == 0) & (F.col("squad") == 0) & (gap > 9))
    duo = holds(F.col("matchType").contains("duo") & (gap >= 5))
    squad = holds(F.col("matchType").contains("squad") & (gap >= 8))
    value = (
        F.when(squad, F.col("numSquad") - 4)
        .when(duo, F.col("numDuo") - 1)
        .when(other, F.col("num") - 3)
    ).cast("int")
    repaired = F.when(squad, F.lit("squad")).when(duo, F.lit("duo")).when(other, F.lit("other"))
    return df.withColumns(
        {
            "maxPlace": F.coalesce(value, F.col("maxPlace")),
            "numGroups": F.coalesce(value, F.col("numGroups")),
            "repaired": repaired,
        }
    )


def repair_place_gap(df: DataFrame) -> DataFrame:
    """``GrpError = maxPlace - numGroups``; when it is 7 or more, ``numGroups = maxPlace - 2``."""
    err = F.col("maxPlace").cast("long") - F.col("numGroups").cast("long")
    fix = holds(err >= 7)
    return df.withColumns(
        {
            "GrpError": err,
            "numGroups": F.when(fix, F.col("maxPlace") - 2).otherwise(F.col("numGroups")),
            "place_repaired": fix,
        }
    )


def repaired_rows(kept: DataFrame) -> DataFrame:
    """Flags, gap and both repairs over the kept rows of a cleaned table."""
    return repair_place_gap(repair_team_counts(team_count_gap(match_type_flags(kept))))
