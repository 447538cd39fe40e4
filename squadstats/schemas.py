"""Record shapes shared by every job: the provider's player record, the ranking
entry, the nested team statistics record (text values) and the stored table row
(numeric values).

Field order follows the provider's record and the team record; both are stated
once here and every other module derives its columns from these lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The provider's player record: 18 fields, in the provider's own order.
PLAYER_FIELDS = [
    "nationality",
    "fifaRanking",
    "nationalTeamKitSponsor",
    "position",
    "nationalTeamJerseyNumber",
    "playerDob",
    "club",
    "playerName",
    "appearances",
    "goalsScored",
    "assistsProvided",
    "dribblesPerNinety",
    "interceptionsPerNinety",
    "tacklesPerNinety",
    "totalDuelsWonPerNinety",
    "savePercentage",
    "cleanSheets",
    "brandSponsorAndUsed",
]
# Fields carried as 32-bit integers; every other player field is text.
PLAYER_INT_FIELDS = {"fifaRanking", "nationalTeamJerseyNumber"}
# The only player field that may hold a JSON null.
PLAYER_NULLABLE_FIELDS = {"nationalTeamJerseyNumber"}

PLAYER_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType() if name in PLAYER_INT_FIELDS else T.StringType(),
            name in PLAYER_NULLABLE_FIELDS,
        )
        for name in PLAYER_FIELDS
    ]
)

# A ranking entry: exact team name and its ranking, both required.
RANKING_FIELDS = ["teamName", "fifaRanking"]
RANKING_INT_FIELDS = {"fifaRanking"}

# The six-field player summary that every leaderboard lists.
SUMMARY_FIELDS = [
    "playerName",
    "playerDob",
    "position",
    "club",
    "brandSponsorAndUsed",
    "appearances",
]
# The goalkeeper summary: five texts of the chosen row.
KEEPER_FIELDS = ["playerName", "appearances", "savePercentage", "cleanSheets", "club"]

MISSING_MARKER = "-"


@dataclass(frozen=True)
class Metric:
    """One leaderboard: which player field it ranks and how the record names it."""

    record: str  # leaderboard column in the team record, e.g. topScorers
    source: str  # player field holding the metric text, e.g. goalsScored
    value: str  # name of the leader value inside the leaderboard struct
    kind: str  # "int" (whole number text) or "float" (32-bit decimal text)
    zero_lists_nobody: bool  # a leader value of exactly "0" gives an empty list


# The seven leaderboards, in the order they appear in the team record.
METRICS = [
    Metric("topScorers", "goalsScored", "goals", "int", True),
    Metric("bestPassers", "assistsProvided", "goalAssists", "int", True),
    Metric("bestDribblers", "dribblesPerNinety", "dribbles", "float", False),
    Metric("playersMostAppearances", "appearances", "appearances", "int", False),
    Metric("playersMostDuelsWon", "totalDuelsWonPerNinety", "duels", "float", False),
    Metric("playersMostInterception", "interceptionsPerNinety", "interceptions", "float", False),
    Metric("playersMostSuccessfulTackles", "tacklesPerNinety", "successfulTackles", "float", False),
]
METRIC_BY_RECORD = {m.record: m for m in METRICS}
METRIC_BY_SOURCE = {m.source: m for m in METRICS}

# Columns of the team record, in order; goalKeeper sits between the dribblers
# and the appearance leaderboard.
TEAM_COLUMNS = [
    "teamName",
    "teamTotalGoals",
    "fifaRanking",
    "nationalTeamKitSponsor",
    "topScorers",
    "bestPassers",
    "bestDribblers",
    "goalKeeper",
    "playersMostAppearances",
    "playersMostDuelsWon",
    "playersMostInterception",
    "playersMostSuccessfulTackles",
]


def summary_type(appearances_type: T.DataType = T.StringType()) -> T.StructType:
    return T.StructType(
        [
            T.StructField(f, appearances_type if f == "appearances" else T.StringType())
            for f in SUMMARY_FIELDS
        ]
    )


KEEPER_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in KEEPER_FIELDS])


def table_value_type(metric: Metric) -> T.DataType:
    return T.LongType() if metric.kind == "int" else T.DoubleType()


def stats_table_schema() -> T.StructType:
    """Stored row of the stats table, partition column last."""
    fields = [
        T.StructField("teamName", T.StringType()),
        T.StructField("teamTotalGoals", T.LongType()),
        T.StructField("fifaRanking", T.LongType()),
        T.StructField("nationalTeamKitSponsor", T.StringType()),
    ]
    for column in TEAM_COLUMNS[4:]:
        if column == "goalKeeper":
            fields.append(T.StructField("goalKeeper", KEEPER_TYPE))
            continue
        metric = METRIC_BY_RECORD[column]
        fields.append(
            T.StructField(
                column,
                T.StructType(
                    [
                        T.StructField("players", T.ArrayType(summary_type(T.LongType()))),
                        T.StructField(metric.value, table_value_type(metric)),
                    ]
                ),
            )
        )
    fields.append(T.StructField("ingestionDate", T.TimestampType()))
    fields.append(T.StructField("ingestionDay", T.DateType()))
    return T.StructType(fields)
