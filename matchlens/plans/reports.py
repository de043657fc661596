"""Data-quality reports over the cleaning stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.functions.columns import holds, is_missing
from matchlens.operators.rows import any_missing
from matchlens.operators.stats import condition_share, tail_counts
from matchlens.plans import cleaning, features

REPAIRS = ["other", "duo", "squad", "place"]


def match_stages(curated: DataFrame) -> DataFrame:
    """Per match, its rows at each cleaning stage and the highest kills after outlier removal."""
    whole = ~any_missing(curated)
    clean = whole & ~cleaning.any_outlier()
    stages = cleaning.with_totals(curated).groupBy("matchId").agg(
        F.count(F.lit(1)).alias("curated"),
        F.count_if(whole).alias("complete"),
        F.count_if(clean).alias("no_outliers"),
        F.max(F.when(clean, F.col("kills"))).alias("max_kills"),
    )
    possible = F.when(F.col("no_outliers") > F.col("max_kills"), F.col("no_outliers")).otherwise(0)
    return stages.withColumn("possible", possible.cast("long"))


def cleaning_funnel(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Rows and distinct matches left after each cleaning stage; one pass over each table."""
    names = ["curated", "complete", "no_outliers", "possible"]
    totals = match_stages(curated).agg(
        *[F.struct(F.lit(c).alias("stage"), F.coalesce(F.sum(c), F.lit(0)).alias("rows"), F.count_if(F.col(c) > 0).alias("matches")).alias(c) for c in names]
    )
    loaded = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("matchId").alias("matches"))
    return loaded.select(F.lit("raw").alias("stage"), "rows", "matches").unionByName(totals.select(F.inline(F.array(*names))))


def repair_audit(repaired: DataFrame) -> DataFrame:
    """Rows and distinct matches changed by each repair (other, duo, squad, place)."""
    tagged = repaired.select(
        "matchId",
        F.explode(
            F.array_compact(
                F.array(F.col("repaired"), F.when(F.col("place_repaired"), F.lit("place")))
            )
        ).alias("repair"),
    )
    counts = tagged.groupBy("repair").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("matchId").alias("matches")
    )
    names = repaired.sparkSession.createDataFrame([(r,) for r in REPAIRS], "repair string")
    return names.join(counts, on="repair", how="left").select(
        "repair", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("matches", F.lit(0)).alias("matches")
    )


def gap_counts_by_value(repaired: DataFrame) -> DataFrame:
    """Gap recomputed with the final ``numGroups``; rows per value in non-event matches."""
    regap = cleaning.team_count_gap(repaired.drop("Gap", "numDuo", "numSquad"))
    return (
        regap.where(F.col("event") == 0)
        .groupBy("Gap")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("Gap")
    )


def place_gap_tail(team_repaired: DataFrame) -> DataFrame:
    """``GrpError`` values above their 0.99 quantile, with counts, the quantile and the mean."""
    err = team_repaired.select(
        (F.col("maxPlace").cast("long") - F.col("numGroups").cast("long")).alias("GrpError")
    )
    tail = tail_counts(err, "GrpError", 0.99)
    return tail.select("GrpError", F.col("rows").cast("long"), F.col("_q").alias("p99"), F.col("_mean").alias("mean_gap"))


def non_team_gap_share(gap_rows: DataFrame) -> DataFrame:
    """Solo and event rows, those with ``Gap > 9``, and their percentage."""
    sub = gap_rows.where((F.col("duo") == 0) & (F.col("squad") == 0))
    return condition_share(sub, F.col("Gap") > 9).select(
        "rows", F.col("over").alias("over_gap"), "percent"
    )


def match_quality(curated: DataFrame) -> DataFrame:
    """Per match: rows at each stage, highest kills after outlier removal,
    whether it was dropped as impossible, and its repaired rows."""
    kept = cleaning.drop_impossible_matches(cleaning.remove_outliers(cleaning.complete_rows(curated)))
    changed = F.col("repaired").isNotNull() | holds(F.col("place_repaired"))
    repaired = cleaning.repaired_rows(kept).where(changed).groupBy("matchId").agg(F.count(F.lit(1)).alias("repaired_rows"))
    return match_stages(curated).join(repaired, "matchId", "left").select(
        "matchId", "curated", "complete", "no_outliers", "possible", "max_kills",
        ((F.col("no_outliers") > 0) & (F.col("possible") == 0)).alias("impossible"),
        F.coalesce("repaired_rows", F.lit(0)).cast("long").alias("repaired_rows"),
    )


def prediction_errors(players: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Errors of predictions by game mode, map size, team size and skill tier, and over all rows.

    ``players`` holds whole teams; rows without a label or prediction count
    for the team size only.
    """
    label = F.col(schemas.LABEL)
    sized = features.with_team_size(
        features.map_size_flag(players).select("matchId", "groupId", "matchType", "map", schemas.LABEL, prediction)
    )
    mode = F.lit("other")
    for name in ("squad", "duo", "solo"):
        mode = F.when(F.col("matchType").contains(name), name).otherwise(mode)
    tier = F.when(label > features.SUPERIOR_CUT, "superior").when(label < features.BEGINNER_CUT, "beginner").otherwise("middle")
    segments = {
        "all": F.lit("all"),
        "mode": mode,
        "map": F.coalesce(F.col("map").cast("string"), F.lit("unknown")),
        "team_size": F.col("team_size").cast("string"),
        "tier": tier,
    }
    cells = [F.struct(F.lit(g).alias("grouping"), s.alias("segment")) for g, s in segments.items()]
    error = label - F.col(prediction)
    return (
        sized.where(~is_missing(label) & ~is_missing(prediction))
        .select(F.inline(F.array(*cells)), schemas.LABEL, prediction)
        .groupBy("grouping", "segment")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(label).alias("mean_label"),
            F.avg(prediction).alias("mean_prediction"),
        )
    )


def rating_outcomes(standard: DataFrame, width: int = 100) -> DataFrame:
    """Finishing places and combat means per band of the newer rating, ``width`` points wide.

    Quartiles are exact: labels have four decimals, so each band keeps at most 10,001 counters.
    """
    label = F.col(schemas.LABEL)
    band = (F.floor(F.col("rankPoints") / width) * width).cast("int")
    quartiles = F.percentile(label, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    means = [F.avg(c).alias(f"mean_{c}") for c in ("kills", "killStreaks", "damageDealt", "longestKill")]
    rated = standard.where("rankPoints > 0").groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(label == 1).alias("wins"),
        F.avg(label).alias("mean_place"),
        quartiles.alias("q"),
        *means,
    )
    return rated.select(
        "band", "players", "wins", "mean_place", *[F.col("q")[i].alias(f"q{n}_place") for i, n in enumerate((25, 50, 75))],
        "mean_kills", "mean_killStreaks", "mean_damageDealt", "mean_longestKill",
    )
