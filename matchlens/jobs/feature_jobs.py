"""Feature jobs: totals, ratios, flags, group context and the team-relative family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.jobs import common
from matchlens.jobs.common import CURATED_ROWS_SQL, KEPT_ROWS_SQL, PLACE_REPAIRED_ROWS_SQL, PLAYER_COLUMNS
from matchlens.operators.rows import fill_non_finite as fill_columns
from matchlens.operators.stats import exact_quantiles
from matchlens.plans import features
from matchlens.schemas import DISTANCE_COLUMNS, INT_COLUMNS, LABEL
from matchlens.workspace import materialize


def total_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item, distance and skill totals of each curated row."""
    return features.total_features(common.curated(spark, data_dir)).select(
        "Id", "total_item", "total_distance", "skill"
    )


TOTAL_FEATURES_SQL = f"""
SELECT Id, boosts + heals AS total_item, rideDistance + walkDistance + swimDistance AS total_distance,
       headshotKills + roadKills AS skill
FROM ({CURATED_ROWS_SQL}) c
"""


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, kill and sniper ratios of each kept row; a zero divisor gives 0."""
    out = features.ratio_features(common.kept(spark, data_dir))
    return out.select("Id", *features.RATIO_NAMES)


RATIO_FEATURES_SQL = f"""
SELECT Id,
  coalesce(total_distance / nullif(total_item, 0), 0) AS Distance_over_heals,
  coalesce(total_distance / nullif(weaponsAcquired, 0), 0) AS Distance_over_weapon,
  coalesce(total_distance / nullif(kills, 0), 0) AS Distance_over_kills,
  longestKill / 100 * weaponsAcquired AS sniper,
  coalesce(killStreaks / nullif(kills, 0), 0) AS killStreakRate,
  coalesce(kills / nullif(headshotKills, 0), 0) AS headshotrate,
  coalesce((headshotKills + roadKills) / nullif(kills, 0), 0) AS skillRate,
  coalesce(kills / nullif(num, 0), 0) AS kill_per_matchnum
FROM ({KEPT_ROWS_SQL}) k
"""


def fill_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows with missing and infinite statistics replaced by zero."""
    return fill_columns(common.curated(spark, data_dir), INT_COLUMNS + DISTANCE_COLUMNS)


def _filled(c: str) -> str:
    if c in INT_COLUMNS:
        return f"coalesce({c}, 0) AS {c}"
    if c in DISTANCE_COLUMNS:
        return f"CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN 0.0 ELSE {c} END AS {c}"
    return c


FILL_NON_FINITE_SQL = f"SELECT {', '.join(_filled(c) for c in PLAYER_COLUMNS)} FROM ({CURATED_ROWS_SQL}) c"


def team_best_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team maxima of kills, total distance and the supplied kill rank on every kept row."""
    return features.team_best_features(common.kept(spark, data_dir)).select(
        "Id", "matchId", "groupId", "maxGrp_kills", "maxGrp_totalDistance", "maxGrp_killPlace"
    )


TEAM_BEST_FEATURES_SQL = f"""
SELECT Id, matchId, groupId,
  max(kills) OVER t AS maxGrp_kills, max(total_distance) OVER t AS maxGrp_totalDistance,
  max(killPlace) OVER t AS maxGrp_killPlace
FROM ({KEPT_ROWS_SQL}) k WINDOW t AS (PARTITION BY matchId, groupId)
"""


def rebuild_kill_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average descending rank of kills within each match, replacing the supplied rank."""
    return features.rebuild_kill_place(common.kept(spark, data_dir)).select(
        "Id", "matchId", "kills", "killPlace"
    )


REBUILD_KILL_PLACE_SQL = f"""
SELECT Id, matchId, kills,
  CASE WHEN kills IS NULL THEN NULL ELSE
    rank() OVER (PARTITION BY matchId ORDER BY kills DESC NULLS LAST)
    + (count(*) OVER (PARTITION BY matchId, kills) - 1) / 2.0 END AS killPlace
FROM ({KEPT_ROWS_SQL}) k
"""


def map_size_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large-map flag of each curated row from the match duration."""
    return features.map_size_flag(common.curated(spark, data_dir)).select("Id", "matchDuration", "map")


MAP_SIZE_FLAG_SQL = f"""
SELECT Id, matchDuration, CAST(matchDuration >= 1625 AS INT) AS map FROM ({CURATED_ROWS_SQL}) c
"""


def crawling_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag of kept rows whose boosts, damage and longest kill all lie in the profile ranges."""
    return features.crawling_flag(common.kept(spark, data_dir)).select("Id", "crawling")


CRAWLING_FLAG_SQL = f"""
SELECT Id, CAST(coalesce(boosts BETWEEN 8 AND 10 AND damageDealt BETWEEN 302 AND 779
                         AND longestKill BETWEEN 53 AND 239, false) AS INT) AS crawling
FROM ({KEPT_ROWS_SQL}) k
"""


def skill_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Superior and beginner flags of kept rows from the label."""
    return features.skill_tiers(common.kept(spark, data_dir)).select("Id", LABEL, "superior", "beginner")


SKILL_TIERS_SQL = f"""
SELECT Id, winPlacePerc, CAST(coalesce(winPlacePerc > 0.9143, false) AS INT) AS superior,
       CAST(coalesce(winPlacePerc < 0.0635, false) AS INT) AS beginner
FROM ({KEPT_ROWS_SQL}) k
"""


def skill_tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 90th and 10th label percentiles and the nearest labels beyond them.

    The percentiles come from the distinct-label table weighted by frequency,
    which has at most 10,001 rows because labels have four decimals.
    """
    labels = common.kept(spark, data_dir).select(LABEL).where(F.col(LABEL).isNotNull())
    qs = exact_quantiles(labels, LABEL, [0.9, 0.1])
    return features.cuts_beyond(labels, LABEL, qs.select(F.col("q_0").alias("p90"), F.col("q_1").alias("p10")))


SKILL_TIER_CUTOFFS_SQL = f"""
WITH k AS (SELECT winPlacePerc AS y FROM ({KEPT_ROWS_SQL}) x WHERE winPlacePerc IS NOT NULL),
q AS (SELECT quantile_cont(y, 0.9) AS p90, quantile_cont(y, 0.1) AS p10 FROM k)
SELECT p90, p10, (SELECT min(y) FROM k WHERE y > p90) AS upper_cut,
       (SELECT max(y) FROM k WHERE y < p10) AS lower_cut FROM q
"""


def approx_skill_tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 90th and 10th label percentiles, from mergeable sketches, and the labels beyond them."""
    labels = common.kept(spark, data_dir).select(LABEL).where(F.col(LABEL).isNotNull())
    qs = labels.agg(
        F.percentile_approx(LABEL, 0.9, 10_000).alias("p90"),
        F.percentile_approx(LABEL, 0.1, 10_000).alias("p10"),
    )
    return features.cuts_beyond(labels, LABEL, qs)


def group_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match size, team size and team kill mean and maximum on every kept row."""
    return features.group_context(common.kept(spark, data_dir)).select(
        "Id", "matchId", "groupId", "match_size", "team_size", "team_mean_kills", "team_max_kills"
    )


GROUP_CONTEXT_SQL = f"""
SELECT Id, matchId, groupId, count(*) OVER (PARTITION BY matchId) AS match_size,
  count(*) OVER t AS team_size, avg(kills) OVER t AS team_mean_kills, max(kills) OVER t AS team_max_kills
FROM ({KEPT_ROWS_SQL}) k WINDOW t AS (PARTITION BY matchId, groupId)
"""


def ratio_to_match_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kills and damage of each kept row over the mean of its match."""
    return features.ratio_to_match_mean(common.kept(spark, data_dir)).select("Id", "kills_per", "damageDealt_per")


RATIO_TO_MATCH_MEAN_SQL = f"""
SELECT Id, kills / nullif(avg(kills) OVER m, 0) AS kills_per,
       damageDealt / nullif(avg(damageDealt) OVER m, 0) AS damageDealt_per
FROM ({KEPT_ROWS_SQL}) k WINDOW m AS (PARTITION BY matchId)
"""


def share_of_match_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row's share of its match's total damage and kills."""
    return features.share_of_match_total(common.kept(spark, data_dir)).select("Id", "damage_share", "kill_share")


SHARE_OF_MATCH_TOTAL_SQL = f"""
SELECT Id,
  CASE WHEN damageDealt IS NULL THEN NULL ELSE coalesce(damageDealt / nullif(sum(damageDealt) OVER m, 0), 0) END AS damage_share,
  CASE WHEN kills IS NULL THEN NULL ELSE coalesce(kills / nullif(sum(kills) OVER m, 0), 0) END AS kill_share
FROM ({KEPT_ROWS_SQL}) k WINDOW m AS (PARTITION BY matchId)
"""


def cleaned_team_kill_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """After cleaning, each team's mean kills and its average rank over the match's player rows."""
    return features.team_kill_rank(common.kept(spark, data_dir))


CLEANED_TEAM_KILL_RANK_SQL = f"""
WITH t AS (
  SELECT Id, matchId, groupId, avg(kills) OVER (PARTITION BY matchId, groupId) AS kills_mean
  FROM ({KEPT_ROWS_SQL}) k
)
SELECT Id, matchId, groupId, kills_mean,
  CASE WHEN kills_mean IS NULL THEN NULL ELSE
    rank() OVER (PARTITION BY matchId ORDER BY kills_mean DESC NULLS LAST)
    + (count(*) OVER (PARTITION BY matchId, kills_mean) - 1) / 2.0 END AS kills_mean_place
FROM t
"""


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired kept rows with the rebuilt kill rank and map flag, written once.

    The table feeds the team table, the match table and the join back to the
    players, so it is materialised rather than recomputed per branch.
    """
    rows = features.prepared_for_family(common.repaired(spark, data_dir))
    return materialize(rows.select(*features.FAMILY_INPUT_COLUMNS), "family-input")


def group_feature_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team mean, maximum, ratio to the match mean and the two team ranks, per row and base statistic."""
    return features.family_long(_prepared(spark, data_dir))


def size_adjusted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven statistics scaled by match size, team size or map size."""
    prepared = features.with_team_size(_prepared(spark, data_dir))
    out = features.size_adjusted_features(prepared)
    return out.select("Id", *features.SIZE_ADJUSTED_NAMES)


def relative_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team mean of each final ratio feature and its rank in the match."""
    return features.relative_long(_prepared(spark, data_dir))


# Input of the family: repaired kept rows with the rebuilt kill rank and the map flag.
_FAMILY_INPUT_SQL = f"""
SELECT * REPLACE (
    CASE WHEN kills IS NULL THEN NULL ELSE
      rank() OVER (PARTITION BY matchId ORDER BY kills DESC NULLS LAST)
      + (count(*) OVER (PARTITION BY matchId, kills) - 1) / 2.0 END AS killPlace),
  CAST(matchDuration >= 1625 AS INT) AS map,
  count(*) OVER (PARTITION BY matchId, groupId) AS team_size
FROM ({PLACE_REPAIRED_ROWS_SQL}) p
"""


# Double statistics of the family, averaged through exact decimal sums.
_DOUBLE_BASES = {"damageDealt", "longestKill", "rideDistance", "swimDistance", "walkDistance"}


def _mean_sql(f: str, window: str) -> str:
    if f in _DOUBLE_BASES:
        return f"CAST(avg(CAST({f} AS DECIMAL(38,10))) OVER {window} AS DOUBLE)"
    return f"avg({f}) OVER {window}"


def _avg_rank_sql(value: str) -> str:
    return (
        f"CASE WHEN {value} IS NULL THEN NULL ELSE "
        f"rank() OVER (PARTITION BY matchId ORDER BY {value} DESC NULLS LAST) "
        f"+ (count(*) OVER (PARTITION BY matchId, {value}) - 1) / 2.0 END"
    )


def _family_sql() -> str:
    bases = features.FAMILY_BASES
    means = ", ".join(
        f"{_mean_sql(f, 't')} AS {f}_mean, CAST(max({f}) OVER t AS DOUBLE) AS {f}_max, "
        f"{f} / nullif({_mean_sql(f, 'm')}, 0) AS {f}_per"
        for f in bases
    )
    places = ", ".join(
        f"{_avg_rank_sql(f + '_mean')} AS {f}_mean_place, {_avg_rank_sql(f + '_max')} AS {f}_max_place"
        for f in bases
    )
    unions = "\nUNION ALL ".join(
        f"SELECT Id, '{f}' AS feature, {f}_mean AS f_mean, {f}_max AS f_max, {f}_per AS f_per, "
        f"{f}_mean_place AS f_mean_place, {f}_max_place AS f_max_place FROM r"
        for f in bases
    )
    return f"""
WITH a AS (SELECT Id, matchId, {means}
           FROM ({_FAMILY_INPUT_SQL}) x
           WINDOW t AS (PARTITION BY matchId, groupId), m AS (PARTITION BY matchId)),
r AS (SELECT *, {places} FROM a)
{unions}
"""


GROUP_FEATURE_FAMILY_SQL = _family_sql()

SIZE_ADJUSTED_FEATURES_SQL = f"""
SELECT Id, killPlace / num AS killPlace_per, kills / num AS kills_per,
  killStreaks / num AS killStreaks_value, roadKills / num AS roadKills_value,
  rideDistance * num AS rideDistance_value, swimDistance * num AS swimDistance_value,
  walkDistance * num AS walkDistance_value, weaponsAcquired * num AS weaponsAcquired_value,
  revives / team_size AS revives_per, teamKills / team_size AS teamKills_per,
  vehicleDestroys / (map + 1) AS vehicleDestroys_per
FROM ({_FAMILY_INPUT_SQL}) x
"""


def _relative_sql() -> str:
    # The team mean of f / c, with c constant over the team, is computed as
    # (team mean of f) / c so that teams with equal means tie exactly.
    bases = features.FAMILY_BASES
    divisor = {
        "killPlace": "num",
        "kills": "num",
        "revives": "team_size",
        "vehicleDestroys": "(map + 1)",
    }
    team_means = ", ".join(
        f"{_mean_sql(f, 't')} / nullif({divisor.get(f, _mean_sql(f, 'm'))}, 0) AS {f}_per_mean" for f in bases
    )
    places = ", ".join(f"{_avg_rank_sql(f + '_per_mean')} AS {f}_per_mean_place" for f in bases)
    unions = "\nUNION ALL ".join(
        f"SELECT Id, '{f}' AS feature, {f}_per_mean AS f_per_mean, {f}_per_mean_place AS f_per_mean_place FROM r"
        for f in bases
    )
    return f"""
WITH a AS (SELECT Id, matchId, {team_means} FROM ({_FAMILY_INPUT_SQL}) x
           WINDOW t AS (PARTITION BY matchId, groupId), m AS (PARTITION BY matchId)),
r AS (SELECT *, {places} FROM a)
{unions}
"""


RELATIVE_TEAM_FEATURES_SQL = _relative_sql()
