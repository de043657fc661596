"""Player, team and match features.

Team statistics are computed once per (match, team) with ``groupBy`` and
match statistics once per match; the ranks of team aggregates are computed
inside each match, and for very large matches on a long team table (one row per
team and feature), so the number of sorts over rows does not grow with the
number of features. Player rows stay beside their team meanwhile; only those of very
large matches are joined to it on (match, team).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.functions.columns import exact_mean, flag, safe_divide
from matchlens.operators.groups import with_group_stats
from matchlens.operators.ranks import average_rank
from matchlens.workspace import materialize

MATCH, TEAM = "matchId", "groupId"

# The 19 base statistics of the team-relative feature family, in order.
FAMILY_BASES = [
    "assists", "boosts", "damageDealt", "DBNOs", "headshotKills", "heals",
    "killPlace", "kills", "killStreaks", "longestKill", "matchDuration",
    "numGroups", "revives", "rideDistance", "roadKills", "swimDistance",
    "vehicleDestroys", "walkDistance", "weaponsAcquired",
]

# Columns the team family and the size-scaled statistics read.
FAMILY_INPUT_COLUMNS = ["Id", "matchId", "groupId", *FAMILY_BASES, "teamKills", "num", "map"]

# Large map: matches lasting at least this many seconds.
LARGE_MAP_SECONDS = 1625

# Matches of more player rows are ranked by many tasks; others are one row while their teams are ranked.
LARGE_MATCH_PLAYERS = 1_000

# Players whose teams one task ranks, about; it holds a few kilobytes for each.
PLAYERS_PER_TASK = 20_000

# Inclusive ranges of the crawling profile.
CRAWLING_RANGES = {"boosts": (8, 10), "damageDealt": (302, 779), "longestKill": (53, 239)}

# Label cut-offs of the skill tiers: superior above, beginner below (strict).
SUPERIOR_CUT = 0.9143
BEGINNER_CUT = 0.0635


def with_skill(df: DataFrame) -> DataFrame:
    return df.withColumn("skill", F.col("headshotKills") + F.col("roadKills"))


def total_features(df: DataFrame) -> DataFrame:
    """``total_item``, ``total_distance`` and ``skill``; a NULL operand gives NULL."""
    from matchlens.plans.cleaning import with_totals

    return with_skill(with_totals(df))


# Names of the ratio features, in build order.
RATIO_NAMES = [
    "Distance_over_heals", "Distance_over_weapon", "Distance_over_kills", "sniper",
    "killStreakRate", "headshotrate", "skillRate", "kill_per_matchnum",
]

# Names of the size-scaled statistics, in build order.
SIZE_ADJUSTED_NAMES = [
    "killPlace_per", "kills_per", "killStreaks_value", "roadKills_value", "rideDistance_value",
    "swimDistance_value", "walkDistance_value", "weaponsAcquired_value", "revives_per",
    "teamKills_per", "vehicleDestroys_per",
]


def ratio_expressions(zero_value: float | None = 0.0) -> dict[str, Column]:
    """Distance, kill and sniper ratios; a zero divisor gives ``zero_value``.

    Needs ``total_item``, ``total_distance``, ``skill`` and ``num``.
    """
    c = F.col
    return {
        "Distance_over_heals": safe_divide(c("total_distance"), c("total_item"), zero_value),
        "Distance_over_weapon": safe_divide(c("total_distance"), c("weaponsAcquired"), zero_value),
        "Distance_over_kills": safe_divide(c("total_distance"), c("kills"), zero_value),
        "sniper": c("longestKill") / 100 * c("weaponsAcquired"),
        "killStreakRate": safe_divide(c("killStreaks"), c("kills"), zero_value),
        "headshotrate": safe_divide(c("kills"), c("headshotKills"), zero_value),
        "skillRate": safe_divide(c("skill"), c("kills"), zero_value),
        "kill_per_matchnum": safe_divide(c("kills"), c("num"), zero_value),
    }


def ratio_features(df: DataFrame, zero_value: float | None = 0.0) -> DataFrame:
    if "skill" not in df.columns:
        df = with_skill(df)
    return df.withColumns(ratio_expressions(zero_value))


def team_best_features(df: DataFrame) -> DataFrame:
    """Team maxima of kills, total distance and the supplied kill rank on every row."""
    return with_group_stats(
        df,
        [MATCH, TEAM],
        {
            "maxGrp_kills": F.max("kills"),
            "maxGrp_totalDistance": F.max("total_distance"),
            "maxGrp_killPlace": F.max("killPlace"),
        },
    )


def rebuild_kill_place(df: DataFrame, **rank_options) -> DataFrame:
    """Replace ``killPlace`` by the average descending rank of ``kills`` in the match."""
    ranked = average_rank(df, [MATCH], "kills", "_kill_rank", **rank_options)
    return ranked.withColumn("killPlace", F.col("_kill_rank")).drop("_kill_rank")


def map_size_flag(df: DataFrame) -> DataFrame:
    """``map`` is 1 on the large map, 0 otherwise, NULL when the duration is NULL."""
    return df.withColumn("map", (F.col("matchDuration") >= LARGE_MAP_SECONDS).cast("int"))


def crawling_flag(df: DataFrame) -> DataFrame:
    """``crawling`` is 1 when every profile column lies in its range; never NULL."""
    cond = None
    for c, (lo, hi) in CRAWLING_RANGES.items():
        term = F.col(c).between(lo, hi)
        cond = term if cond is None else cond & term
    return df.withColumn("crawling", flag(cond))


def skill_tiers(df: DataFrame, superior_cut: float = SUPERIOR_CUT, beginner_cut: float = BEGINNER_CUT) -> DataFrame:
    """``superior`` and ``beginner`` flags from the label; analysis only, never features."""
    y = F.col(schemas.LABEL)
    return df.withColumns({"superior": flag(y > superior_cut), "beginner": flag(y < beginner_cut)})


def group_context(df: DataFrame) -> DataFrame:
    """Match size, team size and team mean and maximum kills on every row."""
    sized = with_group_stats(df, [MATCH], {"match_size": F.count(F.lit(1))}, spread=[TEAM])
    return with_group_stats(
        sized,
        [MATCH, TEAM],
        {"team_size": F.count(F.lit(1)), "team_mean_kills": F.avg("kills"), "team_max_kills": F.max("kills")},
    )


def size_adjusted_expressions() -> dict[str, Column]:
    """Statistics scaled by match size ``num``, team size ``team_size`` or map size ``map``."""
    c = F.col
    num = c("num").cast("double")
    return {
        "killPlace_per": safe_divide(c("killPlace"), num),
        "kills_per": safe_divide(c("kills"), num),
        "killStreaks_value": safe_divide(c("killStreaks"), num),
        "roadKills_value": safe_divide(c("roadKills"), num),
        "rideDistance_value": c("rideDistance") * num,
        "swimDistance_value": c("swimDistance") * num,
        "walkDistance_value": c("walkDistance") * num,
        "weaponsAcquired_value": c("weaponsAcquired") * num,
        "revives_per": safe_divide(c("revives"), c("team_size")),
        "teamKills_per": safe_divide(c("teamKills"), c("team_size")),
        "vehicleDestroys_per": safe_divide(c("vehicleDestroys"), c("map") + 1),
    }


# Ratios of step 4 that replace ``f / match mean`` for their base statistic,
# as (divisor column, table the divisor lives in).
PER_OVERRIDES = {
    "killPlace": "num",
    "kills": "num",
    "revives": "team_size",
    "vehicleDestroys": "map_plus_one",
}


def _team_table(df: DataFrame, bases: Sequence[str], team_extra: dict[str, Column] | None = None) -> DataFrame:
    return df.groupBy(MATCH, TEAM).agg(
        F.count(F.lit(1)).alias("team_size"),
        *[c.alias(n) for n, c in (team_extra or {}).items()],
        *[exact_mean(f, df.schema[f].dataType).alias(f"{f}_mean") for f in bases],
        *[F.max(f).cast("double").alias(f"{f}_max") for f in bases],
    )


def _match_table(df: DataFrame, bases: Sequence[str]) -> DataFrame:
    return df.groupBy(MATCH).agg(
        F.count(F.lit(1)).alias("num"),
        F.max(F.col("map")).alias("_map") if "map" in df.columns else F.lit(None).cast("int").alias("_map"),
        *[exact_mean(f, df.schema[f].dataType).alias(f"{f}_match_mean") for f in bases],
    )


def _divisor(f: str) -> Column:
    kind = PER_OVERRIDES.get(f)
    if kind == "num":
        return F.col("num").cast("double")
    if kind == "team_size":
        return F.col("team_size").cast("double")
    if kind == "map_plus_one":
        return F.col("_map").cast("double") + 1
    return F.col(f"{f}_match_mean")


# Team aggregates that get a rank, by suffix of the output column.
RANKED_KINDS = ("_mean", "_max", "_per_mean")


def _ranks_inside_matches(teams: DataFrame, ranked: Sequence[str]) -> DataFrame:
    """``teams`` with ``places``, one per ranked column, for matches small enough to be one row each.

    A team takes as many positions as it has players. With the values of all players
    of a match sorted both ways, the first positions of a value give its average rank.
    """
    value = lambda c: F.when(~F.isnan(c), F.col(c).cast("double"))
    packed = teams.withColumn("_values", F.array(*map(value, ranked)))
    matches = packed.groupBy(MATCH).agg(F.collect_list(F.struct(*[c for c in packed.columns if c != MATCH])).alias("_teams"))

    def of_players(i: int) -> Column:
        repeated = F.transform("_teams", lambda t: F.array_repeat(t["_values"][i], t["team_size"].cast("int")))
        return F.sort_array(F.array_compact(F.flatten(repeated)))

    rising = matches.withColumn("_rising", F.array(*[of_players(i) for i in range(len(ranked))]))
    both = rising.withColumn("_falling", F.transform("_rising", F.reverse))

    def place(own: Column, i: Column) -> Column:
        up, down = F.get("_rising", i), F.get("_falling", i)
        return (F.array_position(down, own) + F.size(up) + 1 - F.array_position(up, own)) / F.lit(2.0)

    # Inside the row of the match, so that its sorted values are not copied for every team.
    placed = F.transform("_teams", lambda t: F.struct(t.alias("_team"), F.transform(t["_values"], place).alias("_places")))
    return both.select(MATCH, F.inline(placed)).select(MATCH, "_team.*", "_places").select(
        *teams.columns, *[F.col("_places")[i].alias(f"{c}_place") for i, c in enumerate(ranked)])


def _ranks_across_tasks(teams: DataFrame, ranked: Sequence[str], **rank_options) -> DataFrame:
    """The same for matches of any size: all ranked columns go into one long table, whose ranks many tasks share."""
    columns = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(ranked)])
    long = average_rank(teams.select(MATCH, TEAM, "team_size", F.inline(columns)), [MATCH, "column"], "value", "place", weight="team_size", **rank_options)
    places = long.groupBy(MATCH, TEAM).agg(F.map_from_entries(F.collect_list(F.struct("column", "place"))).alias("_places"))
    return teams.join(places, on=[MATCH, TEAM], how="left").select(
        *teams.columns, *[F.col("_places")[i].alias(f"{c}_place") for i, c in enumerate(ranked)])


def with_team_family(
    df: DataFrame,
    bases: Sequence[str] = FAMILY_BASES,
    kinds: Sequence[str] = RANKED_KINDS,
    team_extra: dict[str, Column] | None = None,
    large_match: int = LARGE_MATCH_PLAYERS,
    **rank_options,
) -> DataFrame:
    """Player rows with the sizes, match means and statistics of their team.

    Adds ``num``, ``team_size`` and for each base ``f``: ``f_match_mean``, ``f_mean``,
    ``f_max``, ``f_per_mean`` (team mean of the final ``f_per``) and, for each suffix in
    ``kinds``, the weighted average rank ``f<suffix>_place`` of the team over the match's
    player rows. Columns that ``df`` has stay as they are. Rows with a NULL key get NULL.

    ``f_per_mean`` is the team mean divided by the per-match or per-team
    divisor of ``f_per``, so mathematically equal teams tie exactly.

    Players are brought together by match once. They stay with their team while it is
    ranked there, so neither they nor the wide team rows are shuffled again for a join, and
    a task gets a bounded number of players. Only matches of more than ``large_match``
    players, too large for one row, are ranked in a long table by many tasks. There
    are few of them, so a broadcast tells them apart and none meets in one task.
    """
    bases = list(bases)
    match = materialize(_match_table(df, bases), "match-means")
    ranked = [f"{f}{k}" for f in bases for k in kinds]
    large = match.where(F.col("num") > large_match)
    tasks = (match.agg(F.sum("num")).first()[0] or 0) // PLAYERS_PER_TASK + 1

    def teams(players: DataFrame, matches: DataFrame, extra: dict[str, Column]) -> DataFrame:
        tm = _team_table(players, bases, extra).join(matches, on=[MATCH])
        return tm.withColumns({f"{f}_per_mean": safe_divide(F.col(f"{f}_mean"), _divisor(f)) for f in bases})

    def players(how: str) -> DataFrame:
        return df.join(F.broadcast(large.select(MATCH)), on=[MATCH], how=how).select(df.columns)

    extra = team_extra or {}
    members = F.collect_list(F.struct(*[F.col(c) for c in df.columns]))
    ordinary = _ranks_inside_matches(
        teams(players("left_anti").where(F.col(MATCH).isNotNull()).repartition(tasks, MATCH),
              match.where(F.col("num") <= large_match), {**extra, "_members": members}), ranked)
    keep = [c for c in ordinary.columns if c not in (MATCH, TEAM, "_members") and c not in df.columns]
    of_team = F.when(F.col(TEAM).isNotNull(), F.struct(*keep)).alias("_team")
    ordinary = ordinary.select(of_team, F.inline("_members")).select(*df.columns, "_team.*")
    few = players("left_semi")
    table = _ranks_across_tasks(teams(few, F.broadcast(large), extra), ranked, **rank_options)
    spread = few.join(table.select(MATCH, TEAM, *keep), on=[MATCH, TEAM], how="left").select(*df.columns, *keep)
    return ordinary.unionByName(spread).unionByName(df.where(F.col(MATCH).isNull()), allowMissingColumns=True)


def family_long(df: DataFrame, bases: Sequence[str] = FAMILY_BASES, **rank_options) -> DataFrame:
    """Long form of the team family: one row per (Id, feature).

    ``f_per`` here is ``f`` over its match mean (before the step-4 overrides).
    """
    wide = with_team_family(df, bases, ("_mean", "_max"), **rank_options)
    return wide.select(
        "Id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f"{f}_mean").cast("double").alias("f_mean"),
                        F.col(f"{f}_max").cast("double").alias("f_max"),
                        safe_divide(F.col(f), F.col(f"{f}_match_mean")).alias("f_per"),
                        F.col(f"{f}_mean_place").alias("f_mean_place"),
                        F.col(f"{f}_max_place").alias("f_max_place"),
                    )
                    for f in bases
                ]
            )
        ),
    )


def relative_long(df: DataFrame, bases: Sequence[str] = FAMILY_BASES, **rank_options) -> DataFrame:
    """Team mean of each final ``f_per`` and its rank, one row per (Id, feature)."""
    wide = with_team_family(df, bases, ("_per_mean",), **rank_options)
    return wide.select(
        "Id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f"{f}_per_mean").cast("double").alias("f_per_mean"),
                        F.col(f"{f}_per_mean_place").alias("f_per_mean_place"),
                    )
                    for f in bases
                ]
            )
        ),
    )


def prepared_for_family(repaired: DataFrame, **rank_options) -> DataFrame:
    """Repaired kept rows with ``killPlace`` rebuilt and the ``map`` flag, ready for the family."""
    return map_size_flag(rebuild_kill_place(repaired, **rank_options))


def size_adjusted_features(df: DataFrame) -> DataFrame:
    """The eleven size-scaled statistics; needs ``num``, ``team_size`` and ``map``."""
    return df.withColumns(size_adjusted_expressions())

def with_team_size(df: DataFrame) -> DataFrame:
    """Rows of each (match, team) on every row as ``team_size``."""
    return with_group_stats(df, [MATCH, TEAM], {"team_size": F.count(F.lit(1))})


def ratio_to_match_mean(df: DataFrame) -> DataFrame:
    """``kills_per`` and ``damageDealt_per``: the value over its match mean, NULL for a zero mean."""
    means = with_group_stats(df, [MATCH], {"_kills_mean": F.avg("kills"), "_damage_mean": F.avg("damageDealt")})
    return means.withColumns(
        {
            "kills_per": safe_divide(F.col("kills"), F.col("_kills_mean")),
            "damageDealt_per": safe_divide(F.col("damageDealt"), F.col("_damage_mean")),
        }
    ).drop("_kills_mean", "_damage_mean")


def share_of_match_total(df: DataFrame) -> DataFrame:
    """``damage_share`` and ``kill_share`` of the match totals; 0 when the total is 0."""
    sums = with_group_stats(df, [MATCH], {"_damage_sum": F.sum("damageDealt"), "_kills_sum": F.sum("kills")})

    def share(v: str, total: str) -> Column:
        return F.when(F.col(v).isNotNull(), F.coalesce(safe_divide(F.col(v), F.col(total)), F.lit(0.0)))

    return sums.withColumns(
        {"damage_share": share("damageDealt", "_damage_sum"), "kill_share": share("kills", "_kills_sum")}
    ).drop("_damage_sum", "_kills_sum")


def team_kill_rank(df: DataFrame, **rank_options) -> DataFrame:
    """Team mean kills and its average rank over the match's player rows.

    The rank is computed on the team table with the team size as weight, so
    a team of n players takes n positions without ranking player rows.
    """
    teams = df.groupBy(MATCH, TEAM).agg(
        F.count(F.lit(1)).alias("_n"), exact_mean("kills", df.schema["kills"].dataType).alias("kills_mean")
    )
    ranked = average_rank(teams, [MATCH], "kills_mean", "kills_mean_place", weight="_n", **rank_options)
    return df.select("Id", MATCH, TEAM).join(ranked.drop("_n"), on=[MATCH, TEAM], how="left").select(
        "Id", MATCH, TEAM, "kills_mean", "kills_mean_place"
    )


def cuts_beyond(values: DataFrame, column: str, quantiles: DataFrame) -> DataFrame:
    """One row: ``p90``, ``p10`` from ``quantiles`` and the nearest values strictly beyond them.

    The two quantiles enter the aggregation as scalar subqueries, so the
    values are scanned once with no join.
    """
    p90 = quantiles.select("p90").scalar()
    p10 = quantiles.select("p10").scalar()
    y = F.col(column)
    return values.agg(
        F.min(F.when(y > p90, y)).alias("upper_cut"), F.max(F.when(y < p10, y)).alias("lower_cut")
    ).select(p90.alias("p90"), p10.alias("p10"), "upper_cut", "lower_cut")
