"""Team statistics and squad histories from squad export files as they are delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadstats.operators.checks import eligible_players
from squadstats.operators.small_tables import checked_broadcast
from squadstats.plans.team_stats import run_time, team_stats, to_table_rows
from squadstats.scratch import stage
from squadstats.sinks.stats_table import new_load, publish_loads, require_table, set_aside, write_load
from squadstats.sources.json_arrays import array_elements

FILE_KEY = ["file_id", "file_name", "exported_at"]


def split_exports(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(readable, broken)``: the players of valid files, and the files with anything
    but valid players of named teams, as ``file_id`` and ``file_name``."""
    elements = stage(array_elements(files, FILE_KEY), "squad-elements")
    bad = F.col("reason").isNotNull() | (F.col("nationality") == "")
    broken = checked_broadcast(elements.filter(bad).select("file_id", "file_name").distinct())
    return elements.join(broken, "file_id", "left_anti").drop("reason"), broken


def squad_history(files: DataFrame) -> DataFrame:
    """Every player's stays in a national squad, from all its exports.

    A stay is an unbroken run of the team's exports that list the player. It
    began with the first of them and ended with the team's next export after the
    last, if there is one. Broken files and empty ones say nothing about a team.
    A team's exports are put in order as one short row each, a player's as well.
    """
    readable, _ = split_exports(files)
    listed = readable.select(
        F.col("nationality").alias("teamName"), "playerName", "playerDob", "file_id", "exported_at"
    ).distinct()
    in_order = Window.partitionBy("teamName").orderBy("exported_at", "file_id")
    exports = (
        listed.select("teamName", "file_id", "exported_at")
        .distinct()
        .select(
            "teamName",
            "file_id",
            F.row_number().over(in_order).alias("place"),
            F.lead("exported_at").over(in_order).alias("next_export"),
        )
    )
    player = ["teamName", "playerName", "playerDob"]
    # Within a run, places and a player's own numbers rise together.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*player).orderBy("place"))
    return (
        listed.join(exports, ["teamName", "file_id"])
        .withColumn("run", run)
        .groupBy(*player, "run")
        .agg(
            F.min_by("file_id", "place").alias("first_file_id"),
            F.min_by("exported_at", "place").alias("joined_at"),
            F.max_by("next_export", "place").alias("left_at"),
            F.count("*").alias("exports"),
        )
        .drop("run")
    )


def latest_squads_load(
    spark: SparkSession,
    files: DataFrame,
    rankings: DataFrame,
    table: str,
    broken_path: str,
    ingestion_time: dt.datetime | str | None = None,
) -> DataFrame:
    """Appends the statistics of every team's latest squad to ``table``.

    A file with anything but valid players of named teams is broken: it is set
    aside below ``broken_path`` (``file_id``, ``file_name``) and counts for no
    team. Of the others, each team's squad is what the latest one that names it
    holds. Fails like ``team_stats``. A run that fails or stops appends nothing
    and sets nothing aside (see ``rows_set_aside``). Returns the appended rows with
    ``exported_at`` of the file used.
    """
    require_table(spark, table)
    now, load = run_time(ingestion_time), new_load()
    readable, broken = split_exports(files)
    latest = checked_broadcast(
        readable.groupBy("nationality")
        .agg(F.max(F.struct("exported_at", "file_id")).alias("file"))
        .select("nationality", "file.exported_at", "file.file_id")
    )
    squads = readable.join(latest.drop("exported_at"), ["nationality", "file_id"], "left_semi")
    records = team_stats(eligible_players(squads), rankings, order="element_pos")
    rows = stage(to_table_rows(records, now), "team-rows")
    set_aside(broken, broken_path, load)
    publish_loads(spark, table, write_load(spark, rows, table, load, now.date()))
    exports = latest.select(F.col("nationality").alias("teamName"), "exported_at")
    return rows.join(exports, "teamName").select("teamName", "exported_at", *rows.columns[1:])
