"""The four feature tables: full training, scoring, compact training and exploration.

Each is a chain of the cleaning and feature plans. Order matters: a group
statistic sees only the rows that earlier filters kept. Row-level steps are
plain projections that Catalyst fuses; each table needs one grouping per
(match, team), one per match and one rank pipeline for all team ranks. The
player table is written once before the team family, because several branches
(match means, ordinary and very large matches) read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens import schemas
from matchlens.functions.columns import nan_to_null, safe_divide
from matchlens.operators.groups import with_group_stats
from matchlens.operators.rows import drop_missing, fill_non_finite
from matchlens.plans import cleaning, features
from matchlens.plans.features import FAMILY_BASES, MATCH, TEAM
from matchlens.workspace import materialize

KEYS = ["Id", "matchId", "groupId"]

# Helpers, keys and unused inputs removed from the full tables.
HELPER_COLUMNS = [
    "num", "max", "numDuo", "numSquad", "Gap", "GrpError", "matchType", "Id", "matchId", "groupId",
    "rankPoints", "winPoints", "killPoints", "teamKills", "killPlace",
]

# Features left out of the full tables.
PRUNED_COLUMNS = [
    "assists", "boosts", "headshotKills", "revives", "weaponsAcquired", "assists_mean", "headshotKills_mean",
    "revives_mean", "assists_max", "DBNOs_max", "headshotKills_max", "swimDistance_max",
    "weaponsAcquired_max", "headshotKills_mean_place", "swimDistance_mean_place", "headshotKills_max_place",
    "revives_max_place", "roadKills_max_place", "assists_per_mean_place", "revives_per_mean_place",
    "roadKills_per", "swimDistance_value",
]

# Columns of our tables that are neither features nor in the original data.
BOOKKEEPING = ["ingested_at", "repaired", "place_repaired", "team_size"]

RATIO_COLUMNS = features.RATIO_NAMES


def _family_columns() -> list[str]:
    out = []
    for f in FAMILY_BASES:
        out += [f"{f}_mean", f"{f}_per", f"{f}_max", f"{f}_mean_place", f"{f}_max_place"]
    for f in FAMILY_BASES:
        out += [f"{f}_per_mean", f"{f}_per_mean_place"]
    return out


SIZE_ONLY_COLUMNS = [
    "killStreaks_value", "roadKills_value", "rideDistance_value", "swimDistance_value",
    "walkDistance_value", "weaponsAcquired_value", "teamKills_per",
]


def full_feature_names(with_label: bool) -> list[str]:
    """The 156 features of the full tables, in build order (the label last when asked)."""
    built = (
        [c for c in schemas.MATCH_PLAYERS.fieldNames() if c not in (schemas.LABEL, "ingested_at")]
        + ["total_item", "total_distance", "solo", "duo", "squad", "event", "num", "max",
           "numDuo", "numSquad", "Gap", "GrpError", "skill", *RATIO_COLUMNS,
           "maxGrp_kills", "maxGrp_totalDistance", "map"]
        + _family_columns()
        + SIZE_ONLY_COLUMNS
        + ["crawling"]
    )
    gone = {c.lower() for c in HELPER_COLUMNS + PRUNED_COLUMNS}
    names = [c for c in dict.fromkeys(built) if c.lower() not in gone]
    return names + ([schemas.LABEL] if with_label else [])


def _nan_to_null_doubles(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: nan_to_null(c) for c in doubles})


def _row_features(df: DataFrame) -> DataFrame:
    """Ratios (undefined stays NULL until the final fill) and the large-map flag."""
    return features.map_size_flag(features.ratio_features(df, zero_value=None))


def _family_and_size(rows: DataFrame) -> DataFrame:
    """Team family, team maxima, size-scaled statistics and final ratios."""
    extra = {"maxGrp_kills": F.max("kills"), "maxGrp_totalDistance": F.max("total_distance")}
    wide = features.with_team_family(rows, FAMILY_BASES, features.RANKED_KINDS, extra)
    pers = {f"{f}_per": safe_divide(F.col(f), F.col(f"{f}_match_mean")) for f in FAMILY_BASES}
    wide = wide.withColumns(pers)
    return wide.withColumns(features.size_adjusted_expressions())


def _finish(df: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    numeric = [c for c in names if c != schemas.LABEL]
    out = df.select(*keys, *[F.col(c) for c in names])
    return fill_non_finite(out, numeric)


def training_features(curated: DataFrame) -> DataFrame:
    """Full training table: keys, 156 features and the label.

    Complete rows, outlier removal, the possible-match filter (sizes counted
    after outlier removal), mode flags, team-count repairs, ratios, rebuilt
    kill rank, team family, size-scaled statistics, the crawling flag, then
    the zero fill last, so a ratio undefined for a whole match ranks as NULL
    before it becomes 0.
    """
    rows = cleaning.repaired_rows(cleaning.drop_impossible_matches(cleaning.remove_outliers(drop_missing(curated))))
    rows = features.crawling_flag(features.rebuild_kill_place(_row_features(rows)))
    rows = materialize(rows, "training-rows")
    return _finish(_family_and_size(rows), full_feature_names(True), KEYS)


def derived_feature_names() -> list[str]:
    """The 148 features derived from player rows: ratios, team family and size-scaled statistics."""
    family = [f"{f}{k}" for f in FAMILY_BASES for k in ("_mean", "_max", "_per", "_mean_place", "_max_place", "_per_mean", "_per_mean_place")]
    return list(dict.fromkeys([*features.RATIO_NAMES, *features.SIZE_ADJUSTED_NAMES, *family]))


def derived_features(repaired: DataFrame) -> DataFrame:
    """``Id``, the derived features and the label of repaired rows; ranks average over ties."""
    rows = features.prepared_for_family(features.ratio_features(repaired))
    keep = dict.fromkeys([*features.FAMILY_INPUT_COLUMNS, "total_distance", *features.RATIO_NAMES, schemas.LABEL])
    return _family_and_size(materialize(rows.select(*keep), "derived-rows")).select("Id", *derived_feature_names(), schemas.LABEL)


def scoring_features(scoring: DataFrame) -> DataFrame:
    """The same 156 features for every scoring row; no row is removed.

    NaN becomes NULL on entry, match size and highest kills are counted over
    all rows, and repairs still apply.
    """
    rows = cleaning.with_totals(_nan_to_null_doubles(scoring))
    rows = with_group_stats(rows, [MATCH], {"num": F.count(F.lit(1)), "max": F.max("kills")})
    rows = cleaning.repair_place_gap(cleaning.repair_team_counts(cleaning.team_count_gap(cleaning.match_type_flags(rows))))
    rows = features.crawling_flag(features.rebuild_kill_place(_row_features(rows)))
    rows = materialize(rows, "scoring-rows")
    return _finish(_family_and_size(rows), full_feature_names(False), KEYS)


# Compact table: derived columns after the raw ones.
COMPACT_DERIVED = [
    "total_item", "total_distance", "solo", "duo", "squad", "event", "num",
    "healthitems", "totalDistance", "skill",
    "Distance_over_heals", "Distance_over_weapon", "maxGrp_kills", "maxGrp_totalDistance",
    "sniper", "killStreakRate", "headshotrate", "Distance_over_kills", "skillRate", "kill_per_matchnum",
]


def compact_feature_names(with_label: bool = True) -> list[str]:
    raw = [c for c in schemas.NUMERIC_COLUMNS if c != "teamKills"]
    return raw + COMPACT_DERIVED + ([schemas.LABEL] if with_label else [])


def compact_features(curated: DataFrame) -> DataFrame:
    """Smaller training table: keys, 43 features and the label.

    Keeps the supplied kill rank and the ratings; no team family.
    """
    rows = cleaning.repaired_rows(cleaning.drop_impossible_matches(cleaning.remove_outliers(drop_missing(curated))))
    rows = rows.withColumns(
        {
            "healthitems": F.col("heals") + F.col("boosts"),
            "totalDistance": F.col("rideDistance") + F.col("walkDistance") + F.col("swimDistance"),
        }
    )
    rows = features.ratio_features(rows, zero_value=None)
    rows = with_group_stats(
        rows, [MATCH, TEAM], {"maxGrp_kills": F.max("kills"), "maxGrp_totalDistance": F.max("totalDistance")}
    )
    return _finish(rows, compact_feature_names(True), KEYS)


EXPLORATION_RATIOS = ["sniper", "headshotRate", "killStreakRate", "killsPerDistance", "kill_per"]


def exploration_feature_names() -> list[str]:
    originals = [c for c in schemas.MATCH_PLAYERS.fieldNames() if c != "ingested_at"]
    return originals + [
        "solo", "duo", "squad", "event", "maxGrp_killPlace", "maxGrp_kills", "maxGrp_totalDistance",
        *EXPLORATION_RATIOS, "healthitems", "totalDistance", "skill", "superior", "beginner",
    ]


def exploration_features(curated: DataFrame) -> DataFrame:
    """Analysis table of 46 columns with ratios, team best values and skill tiers.

    Match size is counted before outlier removal; only three outlier rules
    apply, after the repairs. Undefined ratios are NULL except
    ``headshotRate``, which is 0. The tiers are built from the label and are
    for exploration, never features.
    """
    rows = drop_missing(curated)
    rows = cleaning.drop_impossible_matches(rows)
    rows = cleaning.repair_place_gap(cleaning.repair_team_counts(cleaning.team_count_gap(cleaning.match_type_flags(rows))))
    rules = cleaning.outlier_rules()
    rows = rows.where(~(F.coalesce(rules["R7"], F.lit(False)) | F.coalesce(rules["R8"], F.lit(False))
                        | F.coalesce(rules["R9"], F.lit(False))))
    rows = rows.withColumns(
        {
            "healthitems": F.col("heals") + F.col("boosts"),
            "totalDistance": F.col("rideDistance") + F.col("walkDistance") + F.col("swimDistance"),
            "skill": F.col("headshotKills") + F.col("roadKills"),
        }
    )
    rows = with_group_stats(
        rows,
        [MATCH, TEAM],
        {
            "maxGrp_killPlace": F.max("killPlace"),
            "maxGrp_kills": F.max("kills"),
            "maxGrp_totalDistance": F.max("totalDistance"),
        },
    )
    rows = rows.withColumns(
        {
            "sniper": F.col("longestKill") / 100 * F.col("weaponsAcquired"),
            "headshotRate": safe_divide("headshotKills", "kills", 0.0),
            "killStreakRate": safe_divide("killStreaks", "kills"),
            "killsPerDistance": safe_divide("totalDistance", "kills"),
            "kill_per": safe_divide("kills", "num"),
        }
    )
    rows = features.skill_tiers(rows)
    return rows.select(*exploration_feature_names())
