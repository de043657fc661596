"""Results over time: versions of each player's row, and ranks that a later batch changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.plans.cleaning import complete_rows, drop_impossible_matches, remove_outliers
from matchlens.plans.features import team_kill_rank
from matchlens.sources.curation import latest_per_key, split_valid
from matchlens.workspace import materialize


def result_versions(deliveries: DataFrame, key: str = "Id", time: str = "ingested_at") -> DataFrame:
    """Every version of each ``key`` with the span in which it held and the columns that changed.

    A delivery opens a version when it differs from the one before it, so
    copies open none. ``valid_to`` is NULL for the version that still holds.
    """
    values = [c for c in deliveries.columns if c not in (key, time)]
    in_time = Window.partitionBy(key).orderBy(time)
    before = F.lag(F.struct(*values)).over(in_time)
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in values])
    )
    opened = (
        deliveries.withColumn("_before", before)
        .withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(differing))
        .where(F.col("_before").isNull() | (F.size("changed") > 0))
    )
    return opened.select(
        key,
        F.row_number().over(in_time).alias("version"),
        F.col(time).alias("valid_from"),
        F.lead(time).over(in_time).alias("valid_to"),
        "changed",
        *values,
    )


def team_rank_changes(loaded: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows whose team rank by mean kills appears, changes or vanishes when ``batch`` follows ``loaded``.

    Ranks depend on one match only. So they are computed, before and after,
    just for matches that the batch writes to and for matches that a player
    sent again was in before.
    """
    old, _ = split_valid(loaded)
    new, _ = split_valid(batch)
    resent = old.join(new.select("Id"), "Id", "left_semi")
    touched = new.select("matchId").unionByName(resent.select("matchId")).distinct()

    def ranks(rows: DataFrame) -> DataFrame:
        current = latest_per_key(rows).join(touched, "matchId", "left_semi")
        written = materialize(current, "touched-matches")
        return team_kill_rank(drop_impossible_matches(remove_outliers(complete_rows(written))))

    facts = ["matchId", "groupId", "kills_mean", "kills_mean_place"]
    was = ranks(old).select("Id", F.struct(*facts).alias("was"))
    now = ranks(old.unionByName(new)).select("Id", F.struct(*facts).alias("now"))
    change = (
        F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    )
    return (
        was.join(now, "Id", "full_outer")
        .where(~F.col("was").eqNullSafe(F.col("now")))
        .select("Id", change.alias("change"), F.coalesce("now", "was").alias("row"))
        .select("Id", "change", "row.*")
    )
