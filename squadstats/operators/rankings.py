"""Ranking lookups: reduce the ranking entries, attach them to teams, and build
rankings from player records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadstats.operators.checks import guard
from squadstats.operators.small_tables import checked_broadcast

UNKNOWN_TEAM_MESSAGE = "Team ranking unknown for team "


def ranking_lookup(rankings: DataFrame, order: str = "rank_line") -> DataFrame:
    """One entry per exact team name: the ranking of its first entry."""
    return rankings.groupBy("teamName").agg(
        F.min_by("fifaRanking", order).alias("fifaRanking")
    )


def attach_ranking(
    teams: DataFrame,
    rankings: DataFrame,
    team_col: str = "teamName",
    order: str = "rank_line",
    out_col: str = "fifaRanking",
    strict: bool = True,
) -> DataFrame:
    """``teams`` with ``out_col`` looked up by exact name (first entry wins).

    Duplicate entries never add rows: the lookup is reduced to one entry per
    name before the join, and the reduced table is broadcast after a size
    check. With ``strict`` a team without an entry fails the query.
    """
    lookup = checked_broadcast(
        ranking_lookup(rankings, order).select(
            F.col("teamName").alias("_rank_team"), F.col("fifaRanking").alias("_rank")
        )
    )
    joined = teams.join(lookup, F.col(team_col) == F.col("_rank_team"), "left")
    if strict:
        unknown = F.concat(F.lit(UNKNOWN_TEAM_MESSAGE), F.coalesce(F.col(team_col), F.lit("null")))
        joined = joined.filter(guard(F.col("_rank").isNull(), unknown))
    return joined.withColumn(out_col, F.col("_rank")).drop("_rank_team", "_rank")


def team_rankings(players: DataFrame, rankings: DataFrame, order: str = "rank_line") -> DataFrame:
    """Each distinct nationality with its looked-up ranking; fails on an unknown team."""
    teams = players.select(F.col("nationality").alias("teamName")).distinct()
    return attach_ranking(teams, rankings, order=order).select("teamName", "fifaRanking")


def unranked_teams(players: DataFrame, rankings: DataFrame) -> DataFrame:
    """Teams with no ranking entry of exactly their name, with their row counts."""
    counts = players.groupBy(F.col("nationality").alias("teamName")).agg(
        F.count(F.lit(1)).alias("player_rows")
    )
    names = checked_broadcast(rankings.select("teamName").distinct())
    return counts.join(names, "teamName", "left_anti")


def derive_rankings(players: DataFrame, order: str = "row_ord") -> DataFrame:
    """Rankings built from player records: per team, the ranking copied into its
    first record."""
    return players.groupBy(F.col("nationality").alias("teamName")).agg(
        F.min_by("fifaRanking", order).alias("fifaRanking")
    )


def ranking_conflicts(rankings: DataFrame, order: str = "rank_line") -> DataFrame:
    """Names with two or more entries, their distinct rankings and the one used."""
    return (
        rankings.groupBy("teamName")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("fifaRanking").alias("distinct_rankings"),
            F.min_by("fifaRanking", order).alias("used_ranking"),
        )
        .filter(F.col("entries") >= 2)
    )
