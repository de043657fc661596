"""Group statistics placed on every row of the group.

Statistics are computed with ``groupBy`` and joined back rather than with a
window over the group: the aggregate is combined on the map side, and the
join of a hot key is split by adaptive execution, whereas a window would send
a whole group, however large, to one task. Rows with a NULL key get NULL
statistics and are never pooled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_stats(df: DataFrame, by: Sequence[str], stats: Mapping[str, Column]) -> DataFrame:
    """One row per group of ``by`` with the named aggregate columns."""
    return df.groupBy(*by).agg(*[c.alias(n) for n, c in stats.items()])


def with_group_stats(df: DataFrame, by: Sequence[str], stats: Mapping[str, Column],
                     spread: Sequence[str] = ()) -> DataFrame:
    """``df`` with each named aggregate of its group appended to every row.

    ``spread`` names finer keys, such as the teams of a match. The statistics
    are then joined by ``by`` and ``spread`` together, so that one huge group
    is spread over many tasks, here and in later groupings by these keys.
    """
    agg = group_stats(df, by, stats)
    if spread:
        agg = df.select(*by, *spread).distinct().join(agg, on=list(by))
    joined = df.join(agg, on=[*by, *spread], how="left")
    return joined.select(*[F.col(c) for c in df.columns], *[F.col(n) for n in stats])
