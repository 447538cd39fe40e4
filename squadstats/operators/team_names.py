"""One name per national team, where player records and rankings spell it in several ways."""

from __future__ import annotations

import re
from unicodedata import normalize

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from squadstats.operators.checks import validate_players
from squadstats.operators.small_tables import checked_broadcast
from squadstats.scratch import stage

# The characters with Unicode's White_Space property.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def caseless_form(name: str) -> str:
    """Equal for names that differ only in case, canonical encoding and width of white space."""
    spaced = WHITE_SPACE.sub(" ", name).strip(" ")
    return normalize("NFD", normalize("NFD", spaced).casefold())


@F.pandas_udf(StringType())
def _caseless_forms(names: pd.Series) -> pd.Series:
    return names.map(caseless_form)


def team_spellings(players: DataFrame, rankings: DataFrame) -> DataFrame:
    """``(spelling, teamName, player_records, ranking_entries)`` for every exact name in use.

    ``teamName`` is the spelling of the same team with the most player records,
    then the most ranking entries, then the lowest in binary order. Fails on a
    null or empty nationality; ranking entries without a name name no team.
    Names are counted before they are compared, so the comparison sees each once.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    names = (
        validate_players(players)
        .select(F.col("nationality").alias("spelling"), one.alias("players"), none.alias("rankings"))
        .unionByName(
            rankings.where(F.col("teamName").isNotNull()).select(
                F.col("teamName").alias("spelling"), none.alias("players"), one.alias("rankings")
            )
        )
    )
    counted = names.groupBy("spelling").agg(
        F.sum("players").alias("player_records"), F.sum("rankings").alias("ranking_entries")
    )
    counted = stage(counted.withColumn("form", _caseless_forms("spelling")), "spellings")
    preferred = F.struct(-F.col("player_records"), -F.col("ranking_entries"), F.col("spelling").alias("name"))
    teams = counted.groupBy("form").agg(F.min(preferred)["name"].alias("teamName"))
    return counted.join(teams, "form").select("spelling", "teamName", "player_records", "ranking_entries")


def conform_team_names(players: DataFrame, rankings: DataFrame, players_path: str, rankings_path: str) -> DataFrame:
    """Writes both tables with every team under one name and returns ``team_spellings``.

    All rows and all other columns stay as they are, so the written tables can
    take the place of the given ones. Both paths must be free. Nothing is
    written when a nationality is empty.
    """
    spellings = stage(team_spellings(players, rankings), "team-names")
    other = spellings.where(F.col("spelling") != F.col("teamName"))
    renamed = checked_broadcast(other.select(F.col("spelling").alias("_spelling"), F.col("teamName").alias("_team")))
    for rows, column, path in ((players, "nationality", players_path), (rankings, "teamName", rankings_path)):
        named = rows.join(renamed, F.col(column) == F.col("_spelling"), "left")
        named.withColumn(column, F.coalesce("_team", column)).drop("_spelling", "_team").write.parquet(path)
    return spellings
