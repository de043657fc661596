"""Cleaning jobs over labelled player results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from matchlens.jobs import common
from matchlens.jobs.common import (
    COMPLETE_ROWS_SQL, CURATED_ROWS_SQL, GAP_ROWS_SQL, KEPT_ROWS_SQL,
    NO_OUTLIER_ROWS_SQL, PLACE_REPAIRED_ROWS_SQL, PLAYER_COLUMNS, TEAM_REPAIRED_ROWS_SQL,
)
from matchlens.operators.rows import missing_rows
from matchlens.plans import cleaning, reports


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows with no missing value in any column."""
    return common.complete(spark, data_dir)


DROP_INCOMPLETE_ROWS_SQL = f"SELECT {', '.join(PLAYER_COLUMNS)} FROM ({COMPLETE_ROWS_SQL}) x"


def standard_mode_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows of the six standard game modes, matched exactly."""
    return cleaning.standard_mode_rows(common.complete(spark, data_dir))


STANDARD_MODE_FILTER_SQL = f"""
SELECT {', '.join(PLAYER_COLUMNS)} FROM ({COMPLETE_ROWS_SQL}) x
WHERE matchType IN ('solo', 'solo-fpp', 'duo', 'duo-fpp', 'squad', 'squad-fpp')
"""


def missing_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows whose label is NULL or NaN."""
    return missing_rows(common.curated(spark, data_dir), "winPlacePerc")


MISSING_LABEL_ROWS_SQL = f"""
SELECT {', '.join(PLAYER_COLUMNS)} FROM ({CURATED_ROWS_SQL}) x
WHERE winPlacePerc IS NULL OR isnan(winPlacePerc)
"""


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows breaking none of the outlier rules, with item and distance totals."""
    return common.no_outliers(spark, data_dir)


REMOVE_OUTLIERS_SQL = f"""
SELECT {', '.join(PLAYER_COLUMNS)}, total_item, total_distance FROM ({NO_OUTLIER_ROWS_SQL}) x
"""


def outlier_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows meeting each outlier rule, rows meeting any, and rows kept."""
    return cleaning.outlier_rule_counts(common.complete(spark, data_dir))


OUTLIER_RULE_COUNTS_SQL = f"""
WITH t AS (
  SELECT *, boosts + heals AS total_item,
         rideDistance + walkDistance + swimDistance AS total_distance
  FROM ({COMPLETE_ROWS_SQL}) x
), r AS (
  SELECT
    (boosts > 22 AND winPlacePerc < 0.2) AS R1,
    (winPlacePerc = 0 AND total_item > 10) AS R2,
    (winPlacePerc = 1 AND total_distance = 0) AS R3,
    (kills >= 2 AND total_distance = 0) AS R4,
    (weaponsAcquired > 30) AS R5,
    (weaponsAcquired = 0 AND winPlacePerc = 1) AS R6,
    (rideDistance = 0 AND roadKills > 0) AS R7,
    (damageDealt = 0 AND kills > 0) AS R8,
    (kills > 15 OR headshotKills > 7 OR killStreaks > 5 OR longestKill > 500) AS R9,
    (DBNOs > 6) AS R10,
    (revives > 3) AS R11
  FROM t
), a AS (SELECT *, (R1 OR R2 OR R3 OR R4 OR R5 OR R6 OR R7 OR R8 OR R9 OR R10 OR R11) AS any_rule FROM r)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'R1' AS rule, count_if(R1) AS rows FROM a UNION ALL
  SELECT 'R2', count_if(R2) FROM a UNION ALL SELECT 'R3', count_if(R3) FROM a UNION ALL
  SELECT 'R4', count_if(R4) FROM a UNION ALL SELECT 'R5', count_if(R5) FROM a UNION ALL
  SELECT 'R6', count_if(R6) FROM a UNION ALL SELECT 'R7', count_if(R7) FROM a UNION ALL
  SELECT 'R8', count_if(R8) FROM a UNION ALL SELECT 'R9', count_if(R9) FROM a UNION ALL
  SELECT 'R10', count_if(R10) FROM a UNION ALL SELECT 'R11', count_if(R11) FROM a UNION ALL
  SELECT 'any', count_if(any_rule) FROM a UNION ALL
  SELECT 'kept', count_if(NOT any_rule) FROM a
) u
"""


def match_type_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solo, duo, squad and event flags of each complete row."""
    flagged = cleaning.match_type_flags(common.complete(spark, data_dir))
    return flagged.select("Id", "matchType", "solo", "duo", "squad", "event")


MATCH_TYPE_FLAGS_SQL = f"""
SELECT Id, matchType,
  CAST(contains(matchType, 'solo') AS INT) AS solo,
  CAST(contains(matchType, 'duo') AS INT) AS duo,
  CAST(contains(matchType, 'squad') AS INT) AS squad,
  CAST(contains(matchType, 'normal') OR contains(matchType, 'crash') OR contains(matchType, 'flare') AS INT) AS event
FROM ({COMPLETE_ROWS_SQL}) x
"""


def drop_impossible_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of matches whose size after outlier removal exceeds their highest kills."""
    return common.kept(spark, data_dir)


DROP_IMPOSSIBLE_MATCHES_SQL = f"""
SELECT {', '.join(PLAYER_COLUMNS)}, total_item, total_distance, num, "max" FROM ({KEPT_ROWS_SQL}) x
"""


def team_count_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected team counts and the gap to the recorded count, per kept row."""
    gap = cleaning.team_count_gap(cleaning.match_type_flags(common.kept(spark, data_dir)))
    return gap.select("Id", "matchId", "matchType", "num", "numDuo", "numSquad", "numGroups", "maxPlace", "Gap")


TEAM_COUNT_GAP_SQL = f"""
SELECT Id, matchId, matchType, num, numDuo, numSquad, numGroups, maxPlace, CAST(Gap AS BIGINT) AS Gap
FROM ({GAP_ROWS_SQL}) g
"""


def repair_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team counts after the per-mode repair, and which repair applied."""
    fixed = cleaning.repair_team_counts(
        cleaning.team_count_gap(cleaning.match_type_flags(common.kept(spark, data_dir)))
    )
    return fixed.select("Id", "Gap", "maxPlace", "numGroups", "repaired")


REPAIR_TEAM_COUNTS_SQL = f"""
SELECT Id, CAST(Gap AS BIGINT) AS Gap, maxPlace, numGroups, repaired FROM ({TEAM_REPAIRED_ROWS_SQL}) t
"""


def repair_place_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place gap before the change, final counts, and whether the change applied."""
    return common.repaired(spark, data_dir).select(
        "Id", "GrpError", "maxPlace", "numGroups", "place_repaired"
    )


REPAIR_PLACE_GAP_SQL = f"""
SELECT Id, GrpError, maxPlace, numGroups, place_repaired FROM ({PLACE_REPAIRED_ROWS_SQL}) p
"""


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and matches changed by each team-count repair."""
    return reports.repair_audit(common.repaired(spark, data_dir))


REPAIR_AUDIT_SQL = f"""
WITH p AS ({PLACE_REPAIRED_ROWS_SQL})
SELECT k.repair, count(p.Id) AS rows, count(DISTINCT p.matchId) AS matches
FROM (VALUES ('other'), ('duo'), ('squad'), ('place')) k(repair)
LEFT JOIN p ON (k.repair = p.repaired) OR (k.repair = 'place' AND p.place_repaired)
GROUP BY k.repair
"""


def gap_counts_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per remaining team-count gap in non-event matches, after all repairs."""
    return reports.gap_counts_by_value(common.repaired(spark, data_dir))


GAP_COUNTS_BY_VALUE_SQL = f"""
SELECT CAST(g AS BIGINT) AS Gap, count(*) AS rows FROM (
  SELECT CASE WHEN squad = 1 THEN abs(numSquad - numGroups)
              WHEN duo = 1 THEN abs(numDuo - numGroups)
              ELSE abs(num - numGroups) END AS g, event
  FROM ({PLACE_REPAIRED_ROWS_SQL}) p
) x WHERE event = 0 GROUP BY g ORDER BY g
"""


def place_gap_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place-gap values beyond their 99th percentile after the team-count repair."""
    fixed = cleaning.repair_team_counts(
        cleaning.team_count_gap(cleaning.match_type_flags(common.kept(spark, data_dir)))
    )
    return reports.place_gap_tail(fixed)


PLACE_GAP_TAIL_SQL = f"""
WITH t AS (SELECT CAST(maxPlace AS BIGINT) - CAST(numGroups AS BIGINT) AS GrpError FROM ({TEAM_REPAIRED_ROWS_SQL}) r),
s AS (SELECT quantile_cont(GrpError, 0.99) AS p99, avg(GrpError) AS mean_gap FROM t)
SELECT GrpError, count(*) AS rows, any_value(p99) AS p99, any_value(mean_gap) AS mean_gap
FROM t, s WHERE GrpError > p99 GROUP BY GrpError
"""


def non_team_gap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of solo and event rows with a gap above nine, before repair."""
    gap = cleaning.team_count_gap(cleaning.match_type_flags(common.kept(spark, data_dir)))
    return reports.non_team_gap_share(gap)


NON_TEAM_GAP_SHARE_SQL = f"""
SELECT count(*) AS rows, count_if(Gap > 9) AS over_gap,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count_if(Gap > 9) / count(*) END AS percent
FROM ({GAP_ROWS_SQL}) g WHERE duo = 0 AND squad = 0
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and matches left after each cleaning stage."""
    return reports.cleaning_funnel(common.raw(spark, data_dir), common.curated(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
SELECT 'raw' AS stage, count(*) AS rows, count(DISTINCT matchId) AS matches FROM match_players
UNION ALL SELECT 'curated', count(*), count(DISTINCT matchId) FROM ({CURATED_ROWS_SQL}) a
UNION ALL SELECT 'complete', count(*), count(DISTINCT matchId) FROM ({COMPLETE_ROWS_SQL}) b
UNION ALL SELECT 'no_outliers', count(*), count(DISTINCT matchId) FROM ({NO_OUTLIER_ROWS_SQL}) c
UNION ALL SELECT 'possible', count(*), count(DISTINCT matchId) FROM ({KEPT_ROWS_SQL}) d
"""


def match_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: rows surviving each stage, impossibility and repaired rows."""
    return reports.match_quality(common.curated_written(spark, data_dir))


MATCH_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT matchId, count(*) AS n FROM ({CURATED_ROWS_SQL}) x GROUP BY matchId),
     k AS (SELECT matchId, count(*) AS n FROM ({COMPLETE_ROWS_SQL}) x GROUP BY matchId),
     o AS (SELECT matchId, count(*) AS n, max(kills) AS mk FROM ({NO_OUTLIER_ROWS_SQL}) x GROUP BY matchId),
     p AS (SELECT matchId, count(*) AS n,
                  count_if(repaired IS NOT NULL OR place_repaired) AS r
           FROM ({PLACE_REPAIRED_ROWS_SQL}) x GROUP BY matchId)
SELECT c.matchId, c.n AS curated, coalesce(k.n, 0) AS complete, coalesce(o.n, 0) AS no_outliers,
       coalesce(p.n, 0) AS possible, o.mk AS max_kills,
       coalesce(o.n, 0) > 0 AND coalesce(p.n, 0) = 0 AS impossible,
       coalesce(p.r, 0) AS repaired_rows
FROM c LEFT JOIN k USING (matchId) LEFT JOIN o USING (matchId) LEFT JOIN p USING (matchId)
"""


