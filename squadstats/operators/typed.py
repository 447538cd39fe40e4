"""Typed views of the player record: parsed metrics and the player summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadstats.functions.numbers import float_value, int_value
from squadstats.schemas import SUMMARY_FIELDS


def typed_count_metrics(players: DataFrame, order: str = "row_ord") -> DataFrame:
    """The three count metrics as 32-bit integers, null where not whole numbers."""
    return players.select(
        order,
        int_value("appearances").alias("appearances_int"),
        int_value("goalsScored").alias("goals_int"),
        int_value("assistsProvided").alias("assists_int"),
    )


def typed_rate_metrics(players: DataFrame, order: str = "row_ord") -> DataFrame:
    """The four per-90 rates as 32-bit floats, null where not decimal text."""
    return players.select(
        order,
        float_value("dribblesPerNinety").alias("dribbles_float"),
        float_value("interceptionsPerNinety").alias("interceptions_float"),
        float_value("tacklesPerNinety").alias("tackles_float"),
        float_value("totalDuelsWonPerNinety").alias("duels_float"),
    )


def player_summary_col() -> Column:
    """The six-field summary that leaderboards list, texts unchanged."""
    return F.struct(*[F.col(f) for f in SUMMARY_FIELDS])


def player_summary(players: DataFrame, order: str = "row_ord") -> DataFrame:
    return players.select(order, player_summary_col().alias("player"))
