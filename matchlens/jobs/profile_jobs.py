"""Profiling and exploratory jobs over player results and the league table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.columns import holds, nan_to_null
from matchlens.jobs import common
from matchlens.jobs.common import CURATED_ROWS_SQL, PLAYER_COLUMNS
from matchlens.operators import profile
from matchlens.operators.rows import drop_columns as drop_named, select_positions
from matchlens.operators.stats import correlation_long, population_moments
from matchlens.plans.audits import sentinel_rules
from matchlens.schemas import DISTANCE_COLUMNS, INT_COLUMNS, LABEL, NUMERIC_COLUMNS
from matchlens.sources.tables import read_table
from matchlens.workspace import new_folder

# Numeric player columns with the label, in table order.
NUMERIC_WITH_LABEL = NUMERIC_COLUMNS + [LABEL]

RATING_COLUMNS = ["killPoints", "winPoints", "rankPoints"]


def _curated(spark: SparkSession, data_dir: str, cur: DataFrame | None) -> DataFrame:
    """The curated rows ``cur`` if a caller has them already, else those of the folder."""
    return common.curated(spark, data_dir) if cur is None else cur


def match_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per game-mode text as delivered, most frequent first."""
    return profile.value_counts(common.raw(spark, data_dir), "matchType")


MATCH_TYPE_COUNTS_SQL = """
SELECT matchType, count(*) AS rows FROM match_players WHERE matchType IS NOT NULL
GROUP BY matchType ORDER BY rows DESC, matchType
"""


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of each rating column in curated rows, overall and among ranked rows.

    One scan: each row is exploded into its (column, scope, value) triples and
    counted in a single partial-aggregated grouping.
    """
    cur = common.curated(spark, data_dir)
    triples = [F.struct(F.lit(c).alias("column"), F.lit("all").alias("scope"), F.col(c).alias("value")) for c in RATING_COLUMNS]
    triples.append(
        F.struct(
            F.lit("rankPoints").alias("column"),
            F.lit("ranked").alias("scope"),
            F.when(F.col("rankPoints") > 0, F.col("rankPoints")).alias("value"),
        )
    )
    long = cur.select(F.inline(F.array(*triples))).where(F.col("value").isNotNull())
    return (
        long.groupBy("column", "scope", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("column", "scope", F.col("rows").desc(), "value")
    )


RATING_VALUE_COUNTS_SQL = f"""
WITH c AS ({CURATED_ROWS_SQL}),
l AS (
  SELECT 'killPoints' AS "column", 'all' AS scope, killPoints AS value FROM c
  UNION ALL SELECT 'winPoints', 'all', winPoints FROM c
  UNION ALL SELECT 'rankPoints', 'all', rankPoints FROM c
  UNION ALL SELECT 'rankPoints', 'ranked', rankPoints FROM c WHERE rankPoints > 0
)
SELECT "column", scope, value, count(*) AS rows FROM l WHERE value IS NOT NULL
GROUP BY ALL ORDER BY "column", scope, rows DESC, value
"""


def oversized_teams(spark: SparkSession, data_dir: str, cur: DataFrame | None = None) -> DataFrame:
    """Team keys with more than four players, with the number of matches they appear in."""
    cur = _curated(spark, data_dir, cur)
    # Curated rows hold one row per Id, so the row count is the distinct Id count.
    teams = cur.groupBy("groupId").agg(
        F.count(F.lit(1)).alias("members"), F.count_distinct("matchId").alias("matches")
    )
    return teams.where(F.col("members") > 4)


OVERSIZED_TEAMS_SQL = f"""
SELECT groupId, count(DISTINCT Id) AS members, count(DISTINCT matchId) AS matches
FROM ({CURATED_ROWS_SQL}) c GROUP BY groupId HAVING count(DISTINCT Id) > 4
"""


def match_max_kills(spark: SparkSession, data_dir: str, cur: DataFrame | None = None) -> DataFrame:
    """Highest kills and player rows of each match."""
    return _curated(spark, data_dir, cur).groupBy("matchId").agg(
        F.max("kills").alias("max_kills"), F.count(F.lit(1)).alias("players")
    )


MATCH_MAX_KILLS_SQL = f"""
SELECT matchId, max(kills) AS max_kills, count(*) AS players FROM ({CURATED_ROWS_SQL}) c GROUP BY matchId
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw player table."""
    return profile.null_counts(common.raw(spark, data_dir))


def _missing_sql(c: str) -> str:
    if c in DISTANCE_COLUMNS or c == LABEL:
        return f"count_if({c} IS NULL OR isnan({c}))"
    return f"count_if({c} IS NULL)"


NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_missing_sql(c)} AS missing, count(*) AS rows FROM match_players"
    for c in PLAYER_COLUMNS
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column types and non-NULL counts of the raw player table."""
    return profile.table_profile(common.raw(spark, data_dir))


def _spark_type(c: str) -> str:
    if c in INT_COLUMNS:
        return "int"
    if c in DISTANCE_COLUMNS or c == LABEL:
        return "double"
    if c == "ingested_at":
        return "timestamp"
    return "string"


TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, '{_spark_type(c)}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS rows FROM match_players"
    for i, c in enumerate(PLAYER_COLUMNS)
)


RATING_SCOPES_SQL = {"points": "killPoints > 0 AND winPoints > 0", "ranked": "rankPoints > 0"}


def describe_ratings(spark: SparkSession, data_dir: str, cur: DataFrame | None = None) -> DataFrame:
    """Summary of the three rating columns on the old and the new rating system."""
    cur = _curated(spark, data_dir, cur)
    scopes = {
        "points": (F.col("killPoints") > 0) & (F.col("winPoints") > 0),
        "ranked": F.col("rankPoints") > 0,
    }
    return profile.describe(cur, ["rankPoints", "killPoints", "winPoints"], scopes)


DESCRIBE_RATINGS_SQL = f"WITH c AS ({CURATED_ROWS_SQL})\n" + "\nUNION ALL ".join(
    f"SELECT '{s}' AS scope, '{col}' AS \"column\", count({col}) AS count, avg({col}) AS mean, "
    f"stddev_samp({col}) AS std, CAST(min({col}) AS DOUBLE) AS min, quantile_cont({col}, 0.25) AS q25, "
    f"quantile_cont({col}, 0.5) AS q50, quantile_cont({col}, 0.75) AS q75, CAST(max({col}) AS DOUBLE) AS max "
    f"FROM c WHERE {cond}"
    for s, cond in RATING_SCOPES_SQL.items()
    for col in ["rankPoints", "killPoints", "winPoints"]
)


def column_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean of every numeric curated column."""
    return profile.column_extents(common.curated(spark, data_dir), NUMERIC_WITH_LABEL)


def _present_sql(c: str) -> str:
    if c in DISTANCE_COLUMNS or c == LABEL:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    return c


COLUMN_EXTENTS_SQL = f"WITH c AS ({CURATED_ROWS_SQL})\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(min({_present_sql(c)}) AS DOUBLE) AS min_value, "
    f"CAST(max({_present_sql(c)}) AS DOUBLE) AS max_value, avg({_present_sql(c)}) AS mean_value, "
    f"count({_present_sql(c)}) AS present FROM c"
    for c in NUMERIC_WITH_LABEL
)


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric columns and the label, in long form."""
    return correlation_long(common.curated(spark, data_dir), NUMERIC_WITH_LABEL)


def _finite_sql(c: str) -> str:
    return f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"


def _pair_sql(x: str, y: str, label: str = "x") -> str:
    fx, fy = _finite_sql(x), _finite_sql(y)
    r = (
        f"CASE WHEN regr_count({fy}, {fx}) >= 2 AND regr_sxx({fy}, {fx}) > 0 AND regr_syy({fy}, {fx}) > 0 "
        f"THEN regr_sxy({fy}, {fx}) / sqrt(regr_sxx({fy}, {fx}) * regr_syy({fy}, {fx})) END"
    )
    if x == y:
        r = f"CASE WHEN ({r}) IS NULL THEN NULL ELSE 1.0 END"
    head = f"'{x}' AS x, '{y}' AS y" if label == "x" else f"'{x}' AS \"column\""
    return f"SELECT {head}, regr_count({fy}, {fx}) AS pairs, {r} AS r FROM c"


CORR_MATRIX_SQL = f"WITH c AS ({CURATED_ROWS_SQL})\n" + "\nUNION ALL ".join(
    _pair_sql(x, y) for x in NUMERIC_WITH_LABEL for y in NUMERIC_WITH_LABEL
)


def corr_with_target(spark: SparkSession, data_dir: str, cur: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of each numeric column with the label."""
    long = correlation_long(_curated(spark, data_dir, cur), NUMERIC_COLUMNS, [LABEL])
    return long.select(F.col("x").alias("column"), "pairs", "r")


CORR_WITH_TARGET_SQL = f"WITH c AS ({CURATED_ROWS_SQL})\n" + "\nUNION ALL ".join(
    _pair_sql(x, LABEL, "column") for x in NUMERIC_COLUMNS
)


def _league(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league table with exact copies of a row counted once."""
    return read_table(spark, data_dir, "league_table").distinct()


def league_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of goals for and against with points, and r squared to two places."""
    long = correlation_long(_league(spark, data_dir), ["gf", "ga"], ["points"])
    return long.select(F.col("x").alias("column"), "r", F.bround(F.col("r") * F.col("r"), 2).alias("r2"))


LEAGUE_CORRELATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM league_table)
SELECT 'gf' AS "column", corr(points, gf) AS r, round_even(corr(points, gf) ^ 2, 2) AS r2 FROM l
UNION ALL SELECT 'ga', corr(points, ga), round_even(corr(points, ga) ^ 2, 2) FROM l
"""


def league_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population variance, std and covariance with points of the league columns."""
    return population_moments(_league(spark, data_dir), ["gf", "ga", "points"], "points")


LEAGUE_MOMENTS_SQL = "WITH l AS (SELECT DISTINCT * FROM league_table)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg({c}) AS mean, var_pop({c}) AS var_pop, stddev_pop({c}) AS std_pop, "
    f"covar_pop({c}, points) AS covar_points FROM l"
    for c in ["gf", "ga", "points"]
)


def sentinel_violations(df: DataFrame) -> DataFrame:
    """The rows breaking each rule, with the rule name; a row may appear once per rule."""
    names = F.array_compact(F.array(*[F.when(holds(r), F.lit(n)) for n, r in sentinel_rules().items()]))
    return df.withColumn("rule", F.explode(names))


def sentinel_audit(spark: SparkSession, data_dir: str, cur: DataFrame | None = None) -> DataFrame:
    """Curated rows breaking each rating-exclusion rule, counted; the rows themselves are written beside other outputs."""
    cur = common.curated_written(spark, data_dir) if cur is None else cur
    sentinel_violations(cur).write.parquet(new_folder(spark, "rating-violations"))
    rules = sentinel_rules()
    one = cur.agg(*[F.count_if(holds(r)).alias(n) for n, r in rules.items()])
    return one.unpivot([], list(rules), "rule", "violations").select("rule", F.col("violations").cast("long"))


SENTINEL_AUDIT_SQL = f"""
WITH c AS ({CURATED_ROWS_SQL})
SELECT 'kill_zero_rank_none' AS rule, count_if(killPoints = 0 AND rankPoints = -1) AS violations FROM c
UNION ALL SELECT 'win_zero_rank_none', count_if(winPoints = 0 AND rankPoints = -1) FROM c
UNION ALL SELECT 'kill_set_rank_set', count_if(killPoints <> 0 AND rankPoints > 0) FROM c
UNION ALL SELECT 'win_set_rank_set', count_if(winPoints <> 0 AND rankPoints > 0) FROM c
"""


def match_size_distribution(spark: SparkSession, data_dir: str, cur: DataFrame | None = None) -> DataFrame:
    """Histogram of match size over matches and over player rows."""
    sizes = _curated(spark, data_dir, cur).groupBy("matchId").agg(F.count(F.lit(1)).alias("match_size"))
    return sizes.groupBy("match_size").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("match_size").cast("long").alias("player_rows")
    )


MATCH_SIZE_DISTRIBUTION_SQL = f"""
SELECT match_size, count(*) AS matches, CAST(sum(match_size) AS BIGINT) AS player_rows
FROM (SELECT matchId, count(*) AS match_size FROM ({CURATED_ROWS_SQL}) c GROUP BY matchId) m
GROUP BY match_size
"""


def max_kills_distribution(spark: SparkSession, data_dir: str, cur: DataFrame | None = None) -> DataFrame:
    """Histogram of each match's highest kills over matches and over player rows."""
    per_match = match_max_kills(spark, data_dir, cur).where(F.col("max_kills").isNotNull())
    return per_match.groupBy("max_kills").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("players").cast("long").alias("player_rows")
    )


MAX_KILLS_DISTRIBUTION_SQL = f"""
SELECT max_kills, count(*) AS matches, CAST(sum(players) AS BIGINT) AS player_rows
FROM ({MATCH_MAX_KILLS_SQL}) m WHERE max_kills IS NOT NULL GROUP BY max_kills
"""

# (x, y, bin width of y) pairs of the rating scatter; x bins are 50 wide.
SCATTER_PAIRS = [
    (x, y, w)
    for x in ("killPoints", "winPoints")
    for y, w in (("kills", 1), ("killStreaks", 1), ("damageDealt", 50), ("longestKill", 25))
] + [("killPoints", "winPoints", 50)]
SCATTER_X_WIDTH = 50


def rating_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned joint distribution of old ratings against combat statistics, in one grouping."""
    cur = common.curated(spark, data_dir).where((F.col("killPoints") > 0) & (F.col("winPoints") > 0))

    def binned(c: str, w: int) -> Column:
        v = nan_to_null(F.col(c).cast("double"))
        return (F.floor(v / w) * w).cast("double")

    cells = [
        F.struct(
            F.lit(x).alias("x"),
            F.lit(y).alias("y"),
            binned(x, SCATTER_X_WIDTH).alias("x_bin"),
            binned(y, w).alias("y_bin"),
        )
        for x, y, w in SCATTER_PAIRS
    ]
    long = cur.select(F.inline(F.array(*cells))).where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return long.groupBy("x", "y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("rows"))


def _bin_sql(c: str, w: int) -> str:
    return f"CAST(floor(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END / {w}) * {w} AS DOUBLE)"


RATING_SCATTER_DENSITY_SQL = (
    f"WITH c AS (SELECT * FROM ({CURATED_ROWS_SQL}) q WHERE killPoints > 0 AND winPoints > 0), l AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{x}' AS x, '{y}' AS y, {_bin_sql(x, SCATTER_X_WIDTH)} AS x_bin, {_bin_sql(y, w)} AS y_bin FROM c"
        for x, y, w in SCATTER_PAIRS
    )
    + ")\nSELECT x, y, x_bin, y_bin, count(*) AS rows FROM l WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL GROUP BY ALL"
)


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` curated rows with the smallest ``Id``: a top-k, merged from per-partition tops."""
    return common.curated(spark, data_dir).orderBy("Id").limit(n)


HEAD_ROWS_SQL = f"SELECT * FROM ({CURATED_ROWS_SQL}) c ORDER BY Id LIMIT 5"


def league_columns_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals for, goals against and the last column, points, by position."""
    return select_positions(read_table(spark, data_dir, "league_table"), [1, 2, -1])


LEAGUE_COLUMNS_BY_POSITION_SQL = "SELECT gf, ga, points FROM league_table"


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowing cast chosen for each numeric curated column, with its range; the cast table is written too."""
    narrow, plan = profile.downcast(common.curated_written(spark, data_dir), NUMERIC_WITH_LABEL)
    narrow.write.parquet(new_folder(spark, "downcast"))
    return plan


def _downcast_sql(c: str) -> str:
    v = _present_sql(c)
    if c in INT_COLUMNS:
        to = (
            f"CASE WHEN min({v}) IS NULL THEN 'int' WHEN min({v}) > -128 AND max({v}) < 127 THEN 'tinyint' "
            f"WHEN min({v}) > -32768 AND max({v}) < 32767 THEN 'smallint' ELSE 'int' END"
        )
        frm = "int"
    else:
        to = (
            f"CASE WHEN min({v}) IS NULL THEN 'double' WHEN min({v}) > -3.4028235e38 "
            f"AND max({v}) < 3.4028235e38 THEN 'float' ELSE 'double' END"
        )
        frm = "double"
    return (
        f"SELECT '{c}' AS \"column\", '{frm}' AS from_type, {to} AS to_type, "
        f"CAST(min({v}) AS DOUBLE) AS min_value, CAST(max({v}) AS DOUBLE) AS max_value FROM c"
    )


DOWNCAST_NUMERIC_SQL = f"WITH c AS ({CURATED_ROWS_SQL})\n" + "\nUNION ALL ".join(
    _downcast_sql(c) for c in NUMERIC_WITH_LABEL
)

# Keys, text and rating columns removed before modelling.
DROPPED_FOR_MODELLING = [
    "matchType", "Id", "matchId", "groupId", "rankPoints", "winPoints", "killPoints", "teamKills", "killPlace",
]


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows without the key, text and rating columns; an unknown name fails."""
    return drop_named(common.curated(spark, data_dir), DROPPED_FOR_MODELLING)


DROP_COLUMNS_SQL = (
    f"SELECT {', '.join(c for c in PLAYER_COLUMNS if c not in DROPPED_FOR_MODELLING)} FROM ({CURATED_ROWS_SQL}) c"
)


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, exact mean, approximate quartiles, min and max of every numeric column.

    Quartiles come from mergeable quantile sketches, so memory does not grow
    with the number of distinct values.
    """
    described = profile.describe(common.curated(spark, data_dir), NUMERIC_WITH_LABEL, approximate=True)
    return described.select(
        "column", "count", "mean",
        F.col("min").cast("double").alias("min"),
        "q25", "q50", "q75",
        F.col("max").cast("double").alias("max"),
    )


def eda_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The exploratory report: a table for each section, and all of them as (section, item, metric, value).

    Sections: the table profile, missing values, game-mode counts, team
    sizes, match-size and max-kill histograms, correlations with the label,
    rating summaries and sentinel checks, each computed by its own job. Each is
    written as Parquet to ``folder/<section>``, by default under the shared folder.
    """
    sections = eda_sections(spark, data_dir)
    folder = folder or new_folder(spark, "report")
    out = None
    for name, (df, item, metrics) in sections.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        part = spark.read.schema(df.schema).parquet(f"{folder}/{name}").select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("section"),
                            F.concat_ws("/", *[F.col(i).cast("string") for i in item]).alias("item"),
                            F.lit(m).alias("metric"),
                            F.col(m).cast("double").alias("value"),
                        )
                        for m in metrics
                    ]
                )
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def eda_sections(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, list[str], list[str]]]:
    """Each section of the exploratory report: (table, item columns, metric columns).

    The curated rows are written once, and every section reads the columns it needs.
    """
    cur = common.curated_written(spark, data_dir)
    team_sizes = cur.groupBy("matchId", "groupId").agg(F.count(F.lit(1)).alias("team_size"))
    team_hist = team_sizes.groupBy("team_size").agg(F.count(F.lit(1)).alias("teams"))
    return {
        "table_profile": (table_profile(spark, data_dir), ["column", "data_type"], ["position", "non_null", "rows"]),
        "null_counts": (null_counts(spark, data_dir), ["column"], ["missing", "rows"]),
        "match_type_counts": (match_type_counts(spark, data_dir), ["matchType"], ["rows"]),
        "team_sizes": (team_hist, ["team_size"], ["teams"]),
        "oversized_teams": (oversized_teams(spark, data_dir, cur), ["groupId"], ["members", "matches"]),
        "match_size_distribution": (match_size_distribution(spark, data_dir, cur), ["match_size"], ["matches", "player_rows"]),
        "max_kills_distribution": (max_kills_distribution(spark, data_dir, cur), ["max_kills"], ["matches", "player_rows"]),
        "corr_with_target": (corr_with_target(spark, data_dir, cur), ["column"], ["pairs", "r"]),
        "describe_ratings": (
            describe_ratings(spark, data_dir, cur),
            ["scope", "column"],
            ["count", "mean", "std", "min", "q25", "q50", "q75", "max"],
        ),
        "sentinel_audit": (sentinel_audit(spark, data_dir, cur), ["rule"], ["violations"]),
    }
