"""What changed on the leaderboards from one load of a team to its next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadstats.schemas import METRICS, Metric


def _board(metric: Metric) -> Column:
    """One leaderboard as its name, its value and its different players in order."""
    board = F.col(metric.record)
    players = F.transform(board["players"], lambda p: F.struct(p["playerName"], p["playerDob"]))
    return F.struct(
        F.lit(metric.record).alias("metric"),
        board[metric.value].cast("double").alias("new_value"),
        F.array_sort(F.array_distinct(players))
        .cast("array<struct<playerName:string,playerDob:string>>")
        .alias("new_players"),
    )


def leaderboard_changes(rows: DataFrame) -> DataFrame:
    """Leaderboards whose value or set of players differs from the team's previous load.

    ``rows`` are table rows with ``landing_day``, one per day and team. A
    team's first load has nothing to be compared with and gives no row. Each
    window holds one leaderboard of one team, with one row for each of its days.
    """
    boards = rows.select("landing_day", "teamName", F.inline(F.array(*map(_board, METRICS))))
    loads = Window.partitionBy("teamName", "metric").orderBy("landing_day")
    compared = boards.select(
        "*",
        F.lag("landing_day").over(loads).alias("previous_day"),
        F.lag("new_value").over(loads).alias("old_value"),
        F.lag("new_players").over(loads).alias("old_players"),
    ).filter(F.col("previous_day").isNotNull())
    changed = ~F.col("new_value").eqNullSafe(F.col("old_value")) | (F.col("new_players") != F.col("old_players"))
    return compared.filter(changed).select(
        "landing_day",
        "teamName",
        "metric",
        "previous_day",
        "old_value",
        "new_value",
        F.array_except("new_players", "old_players").alias("entered"),
        F.array_except("old_players", "new_players").alias("left"),
    )
