"""Declared schemas of the tables the library reads.

Tables are always read with these schemas; a stored column that is missing or
of another type is an error, never a silent cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY_COLUMNS = ["Id", "groupId", "matchId"]

# Integer statistics of a player row, in table order.
INT_COLUMNS = [
    "assists", "boosts", "DBNOs", "headshotKills", "heals", "killPlace",
    "killPoints", "kills", "killStreaks", "matchDuration", "maxPlace",
    "numGroups", "rankPoints", "revives", "roadKills", "teamKills",
    "vehicleDestroys", "weaponsAcquired", "winPoints",
]

# Damage and distance columns: the doubles other than the label.
DISTANCE_COLUMNS = [
    "damageDealt", "longestKill", "rideDistance", "swimDistance", "walkDistance",
]

LABEL = "winPlacePerc"

_PLAYER_FIELDS = [
    ("Id", T.StringType()),
    ("groupId", T.StringType()),
    ("matchId", T.StringType()),
    ("assists", T.IntegerType()),
    ("boosts", T.IntegerType()),
    ("damageDealt", T.DoubleType()),
    ("DBNOs", T.IntegerType()),
    ("headshotKills", T.IntegerType()),
    ("heals", T.IntegerType()),
    ("killPlace", T.IntegerType()),
    ("killPoints", T.IntegerType()),
    ("kills", T.IntegerType()),
    ("killStreaks", T.IntegerType()),
    ("longestKill", T.DoubleType()),
    ("matchDuration", T.IntegerType()),
    ("matchType", T.StringType()),
    ("maxPlace", T.IntegerType()),
    ("numGroups", T.IntegerType()),
    ("rankPoints", T.IntegerType()),
    ("revives", T.IntegerType()),
    ("rideDistance", T.DoubleType()),
    ("roadKills", T.IntegerType()),
    ("swimDistance", T.DoubleType()),
    ("teamKills", T.IntegerType()),
    ("vehicleDestroys", T.IntegerType()),
    ("walkDistance", T.DoubleType()),
    ("weaponsAcquired", T.IntegerType()),
    ("winPoints", T.IntegerType()),
]

MATCH_PLAYERS = T.StructType(
    [T.StructField(n, t, True) for n, t in _PLAYER_FIELDS]
    + [
        T.StructField(LABEL, T.DoubleType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

SCORING_PLAYERS = T.StructType(
    [T.StructField(n, t, True) for n, t in _PLAYER_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType(), True)]
)

SUBMISSION_TEMPLATE = T.StructType(
    [
        T.StructField("Id", T.StringType(), True),
        T.StructField(LABEL, T.DoubleType(), True),
    ]
)

LEAGUE_TABLE = T.StructType(
    [
        T.StructField("club", T.StringType(), True),
        T.StructField("gf", T.IntegerType(), True),
        T.StructField("ga", T.IntegerType(), True),
        T.StructField("season", T.StringType(), True),
        T.StructField("played", T.IntegerType(), True),
        T.StructField("won", T.IntegerType(), True),
        T.StructField("drawn", T.IntegerType(), True),
        T.StructField("lost", T.IntegerType(), True),
        T.StructField("points", T.IntegerType(), True),
    ]
)

RUN_CONFIGS = T.StructType(
    [
        T.StructField("config_name", T.StringType(), True),
        T.StructField("model_family", T.StringType(), True),
        T.StructField("scaling", T.BooleanType(), True),
        T.StructField("text", T.BooleanType(), True),
        T.StructField("importance", T.BooleanType(), True),
        T.StructField("coefficient", T.BooleanType(), True),
        T.StructField(
            "params",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType(), True),
                        T.StructField("value", T.StringType(), True),
                    ]
                ),
                True,
            ),
            True,
        ),
    ]
)

TABLE_SCHEMAS = {
    "match_players": MATCH_PLAYERS,
    "scoring_players": SCORING_PLAYERS,
    "submission_template": SUBMISSION_TEMPLATE,
    "league_table": LEAGUE_TABLE,
    "run_configs": RUN_CONFIGS,
}

# The 24 numeric player statistics in table order: every INT column and the
# damage and distance doubles, without the label.
NUMERIC_COLUMNS = [
    n for n, t in _PLAYER_FIELDS if isinstance(t, (T.IntegerType, T.DoubleType))
]

# The six standard game modes, written exactly as stored.
STANDARD_MODES = ["solo", "solo-fpp", "duo", "duo-fpp", "squad", "squad-fpp"]
