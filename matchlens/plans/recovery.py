"""Restore missing match facts and labels from the other rows of a match or team.

Every row of a match should agree on the match's mode, duration and team counts,
and team mates share one finishing percentile. A missing value is taken from the
rows that know it, provided that they all agree. Only matches and teams that lack
something and have it elsewhere enter the joins, so these stay small when most rows
are whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.functions.columns import nan_to_null

MATCH_FACTS = ["matchType", "matchDuration", "maxPlace", "numGroups"]


def unified_mode(mode: str | Column) -> Column:
    """A game mode in lower case, without outer spaces, with ``-`` for ``_``; NULL if nothing is left."""
    return F.nullif(F.translate(F.trim(F.lower(mode)), "_", "-"), F.lit(""))


def _agreed(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For each group that lacks a value: what all its known values agree on, as ``agreed_<column>``."""
    sums = rows.groupBy(*keys).agg(*[
        F.when((F.min(c) == F.max(c)) & (F.count(c) < F.count(F.lit(1))), F.min(c)).alias(f"agreed_{c}") for c in columns])
    return sums.where(F.coalesce(*[F.col(f"agreed_{c}").cast("string") for c in columns]).isNotNull())


def recover_missing_facts(curated: DataFrame) -> DataFrame:
    """``Id``, the match facts, the label, and in ``filled`` the names of the columns restored in the row.

    Known values stay even where rows contradict each other, and a value that they
    disagree on stays missing. Applied to its own output, this changes nothing.
    """
    columns = [*MATCH_FACTS, schemas.LABEL]
    rows = curated.select("Id", "matchId", "groupId", *columns).withColumns(
        {"matchType": unified_mode("matchType"), schemas.LABEL: nan_to_null(schemas.LABEL)})
    joined = rows.join(_agreed(rows, ["matchId"], MATCH_FACTS), "matchId", "left").join(
        _agreed(rows, ["matchId", "groupId"], [schemas.LABEL]), ["matchId", "groupId"], "left")
    filled = [F.when(F.col(c).isNull() & F.col(f"agreed_{c}").isNotNull(), F.lit(c)) for c in columns]
    return joined.select(
        "Id", *[F.coalesce(c, f"agreed_{c}").alias(c) for c in columns], F.array_compact(F.array(*filled)).alias("filled"))
