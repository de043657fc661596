"""Shared stages of the jobs: curated, complete, cleaned and repaired rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.plans import cleaning
from matchlens.sources.curation import curated_players
from matchlens.sources.tables import read_table
from matchlens.workspace import materialize

PLAYER_COLUMNS = [
    "Id", "groupId", "matchId", "assists", "boosts", "damageDealt", "DBNOs",
    "headshotKills", "heals", "killPlace", "killPoints", "kills", "killStreaks",
    "longestKill", "matchDuration", "matchType", "maxPlace", "numGroups",
    "rankPoints", "revives", "rideDistance", "roadKills", "swimDistance",
    "teamKills", "vehicleDestroys", "walkDistance", "weaponsAcquired",
    "winPoints", "winPlacePerc", "ingested_at",
]


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_players")


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_players(spark, data_dir)


def complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.complete_rows(curated(spark, data_dir))


def no_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_outliers(complete(spark, data_dir))


def curated_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows written once to the shared folder and read back.

    Jobs that read the curated rows in several branches (group statistics
    joined back, ranks, team tables) would otherwise repeat the scan and the
    curation shuffle per branch, since differently pruned branches do not
    share exchanges.
    """
    return materialize(curated(spark, data_dir), "curated")


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``drop_impossible_matches``: complete, no outliers, possible matches."""
    rows = cleaning.remove_outliers(cleaning.complete_rows(curated_written(spark, data_dir)))
    return cleaning.drop_impossible_matches(rows)


def repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with mode flags, the team-count gap and both repairs."""
    return cleaning.repaired_rows(kept(spark, data_dir))


# DuckDB SQL for the shared stages, used as common table expressions.
GOOD_ROWS_SQL = """
SELECT * FROM match_players
WHERE NOT (
    Id IS NULL OR trim(Id) = '' OR groupId IS NULL OR trim(groupId) = ''
    OR matchId IS NULL OR trim(matchId) = ''
    OR coalesce(assists < 0 OR boosts < 0 OR DBNOs < 0 OR headshotKills < 0 OR heals < 0
        OR killPlace < 0 OR killPoints < 0 OR kills < 0 OR killStreaks < 0
        OR matchDuration < 0 OR maxPlace < 0 OR numGroups < 0 OR revives < 0
        OR roadKills < 0 OR teamKills < 0 OR vehicleDestroys < 0
        OR weaponsAcquired < 0 OR winPoints < 0, false)
    OR coalesce(damageDealt < 0, false) OR coalesce(longestKill < 0, false)
    OR coalesce(rideDistance < 0, false) OR coalesce(swimDistance < 0, false)
    OR coalesce(walkDistance < 0, false)
    OR coalesce(NOT isnan(winPlacePerc) AND (winPlacePerc < 0 OR winPlacePerc > 1), false)
)
"""

CURATED_ROWS_SQL = f"""
{GOOD_ROWS_SQL}
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC) = 1
"""

COMPLETE_ROWS_SQL = f"""
SELECT * FROM ({CURATED_ROWS_SQL}) c
WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(damageDealt) AND NOT isnan(longestKill) AND NOT isnan(rideDistance)
  AND NOT isnan(swimDistance) AND NOT isnan(walkDistance) AND NOT isnan(winPlacePerc)
"""

NO_OUTLIER_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, boosts + heals AS total_item,
         rideDistance + walkDistance + swimDistance AS total_distance
  FROM ({COMPLETE_ROWS_SQL}) x
) t
WHERE NOT (
   (boosts > 22 AND winPlacePerc < 0.2)
OR (winPlacePerc = 0 AND total_item > 10)
OR (winPlacePerc = 1 AND total_distance = 0)
OR (kills >= 2 AND total_distance = 0)
OR (weaponsAcquired > 30)
OR (weaponsAcquired = 0 AND winPlacePerc = 1)
OR (rideDistance = 0 AND roadKills > 0)
OR (damageDealt = 0 AND kills > 0)
OR (kills > 15 OR headshotKills > 7 OR killStreaks > 5 OR longestKill > 500)
OR (DBNOs > 6)
OR (revives > 3)
)
"""

KEPT_ROWS_SQL = f"""
SELECT * FROM (
  SELECT n.*, count(*) OVER (PARTITION BY matchId) AS num,
         max(kills) OVER (PARTITION BY matchId) AS "max"
  FROM ({NO_OUTLIER_ROWS_SQL}) n
) k
WHERE num > "max"
"""

GAP_ROWS_SQL = f"""
SELECT *,
  CASE WHEN squad = 1 THEN abs(numSquad - numGroups)
       WHEN duo = 1 THEN abs(numDuo - numGroups)
       ELSE abs(num - numGroups) END AS Gap
FROM (
  SELECT *,
    CAST(contains(matchType, 'solo') AS INT) AS solo,
    CAST(contains(matchType, 'duo') AS INT) AS duo,
    CAST(contains(matchType, 'squad') AS INT) AS squad,
    CAST(contains(matchType, 'normal') OR contains(matchType, 'crash')
         OR contains(matchType, 'flare') AS INT) AS event,
    CAST(floor(num / 2) AS BIGINT) AS numDuo,
    CAST(floor(num / 4) AS BIGINT) AS numSquad
  FROM ({KEPT_ROWS_SQL}) k
) f
"""

TEAM_REPAIRED_ROWS_SQL = f"""
SELECT * REPLACE (
    CAST(CASE WHEN r = 'squad' THEN numSquad - 4 WHEN r = 'duo' THEN numDuo - 1
              WHEN r = 'other' THEN num - 3 ELSE maxPlace END AS INT) AS maxPlace,
    CAST(CASE WHEN r = 'squad' THEN numSquad - 4 WHEN r = 'duo' THEN numDuo - 1
              WHEN r = 'other' THEN num - 3 ELSE numGroups END AS INT) AS numGroups),
  r AS repaired
FROM (
  SELECT *,
    CASE WHEN contains(matchType, 'squad') AND Gap >= 8 THEN 'squad'
         WHEN contains(matchType, 'duo') AND Gap >= 5 THEN 'duo'
         WHEN duo = 0 AND squad = 0 AND Gap > 9 THEN 'other' END AS r
  FROM ({GAP_ROWS_SQL}) g
) x
"""

PLACE_REPAIRED_ROWS_SQL = f"""
SELECT * REPLACE (CASE WHEN GrpError >= 7 THEN maxPlace - 2 ELSE numGroups END AS numGroups),
       GrpError >= 7 AS place_repaired
FROM (
  SELECT *, CAST(maxPlace AS BIGINT) - CAST(numGroups AS BIGINT) AS GrpError
  FROM ({TEAM_REPAIRED_ROWS_SQL}) t
) p
"""
