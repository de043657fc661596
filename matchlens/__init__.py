"""matchlens: analytics for grouped match results on Spark.

Players sit inside teams (``groupId``) inside matches (``matchId``). The library
loads and curates such tables, removes and repairs bad records by rule, derives
team- and match-level features with tie-aware average ranks, profiles columns,
computes correlations, and trains, evaluates and applies regression models with
``pyspark.ml``. Every operator is a ``DataFrame -> DataFrame`` function built on
Spark's own relational operators, so Catalyst plans and distributes the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
