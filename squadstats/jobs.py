"""Entry points that run each job on the stored tables of a data folder.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the job's result as a DataFrame.
Jobs that write (the stats table, quarantine, JSON export, stream state) use
fresh folders under the session's shared checkpoint folder, and create the
stats table there first when the job itself must not create it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadstats.operators import checks, competition, percentiles, quality, rankings, team_names, typed
from squadstats.plans import batch_job, leaders_flat, squad_exports, team_stats as ts
from squadstats.plans.leaderboard_changes import leaderboard_changes as changes_between_loads
from squadstats.scratch import new_folder, stage
from squadstats.sinks import json_export, stats_table
from squadstats.sources import json_arrays, json_lines
from squadstats.sources.tables import read_table
from squadstats.streaming import team_stats_stream

# Fixed load instants for jobs that take an ingestion time, so repeated runs
# give the same rows: one day of loads and the day after it.
LOAD_TIME = "2026-07-31 18:00:00"
LATER_LOAD_TIME = "2026-08-01 06:30:00"
SAME_DAY_LATER_TIME = "2026-07-31 21:45:00"

# Files of player lines that the stream takes up in one batch.
STREAM_BATCH_BYTES = 256 * 2**20


def _players(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "players")


def _rankings(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "team_rankings")


def new_stats_table(spark: SparkSession) -> str:
    name = f"team_stats_{uuid.uuid4().hex[:12]}"
    stats_table.create_stats_table(spark, name, new_folder(spark, name))
    return name


# Batch jobs over raw lines


def team_stats_job(spark: SparkSession, d: str) -> DataFrame:
    table = new_stats_table(spark)
    return batch_job.team_stats_job(
        spark, read_table(spark, d, "player_lines", spread=True), read_table(spark, d, "ranking_lines"), table, LOAD_TIME
    )


def team_stats_job_quarantine(spark: SparkSession, d: str) -> DataFrame:
    table = new_stats_table(spark)
    return batch_job.team_stats_job_quarantine(
        spark,
        read_table(spark, d, "player_lines", spread=True),
        read_table(spark, d, "ranking_lines"),
        table,
        new_folder(spark, "quarantine"),
        LOAD_TIME,
    )


def daily_team_stats_loads(spark: SparkSession, d: str) -> DataFrame:
    table = new_stats_table(spark)
    rows, _failed_days = batch_job.daily_team_stats_loads(
        spark,
        read_table(spark, d, "player_lines", spread=True),
        read_table(spark, d, "ranking_lines"),
        table,
        new_folder(spark, "quarantine"),
        new_folder(spark, "failed-days"),
        LOAD_TIME,
    )
    return rows


def leaderboard_changes(spark: SparkSession, d: str) -> DataFrame:
    return changes_between_loads(daily_team_stats_loads(spark, d))


def latest_squads_load(spark: SparkSession, d: str) -> DataFrame:
    return squad_exports.latest_squads_load(
        spark,
        read_table(spark, d, "team_files", spread=True),
        _rankings(spark, d),
        new_stats_table(spark),
        new_folder(spark, "broken-exports"),
        LOAD_TIME,
    )


def squad_history(spark: SparkSession, d: str) -> DataFrame:
    return squad_exports.squad_history(read_table(spark, d, "team_files", spread=True))


def load_day_problems(spark: SparkSession, d: str) -> DataFrame:
    return batch_job.load_day_problems(
        spark, read_table(spark, d, "player_lines", spread=True), read_table(spark, d, "ranking_lines")
    )


def stream_team_stats(spark: SparkSession, d: str) -> DataFrame:
    # As a pattern, the path may be one file or a folder of files.
    stream = (
        spark.readStream.schema(read_table(spark, d, "player_lines").schema)
        .option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
        .parquet(f"{d.rstrip('/')}/player_lines.parque[t]")
    )
    state = new_folder(spark, "stream")
    query = team_stats_stream.start_team_stats_stream(
        spark, stream, read_table(spark, d, "ranking_lines"), state
    )
    query.awaitTermination()
    return team_stats_stream.current_team_stats(spark, state)


# Line and file decoding


def scan_players(spark: SparkSession, d: str) -> DataFrame:
    return json_lines.scan_players(read_table(spark, d, "player_lines", spread=True))


def decode_players_lenient(spark: SparkSession, d: str) -> DataFrame:
    return json_lines.scan_players(read_table(spark, d, "player_lines", spread=True), unknown_keys="ignore")


def bad_player_lines(spark: SparkSession, d: str) -> DataFrame:
    return json_lines.bad_player_lines(read_table(spark, d, "player_lines", spread=True))


def scan_rankings(spark: SparkSession, d: str) -> DataFrame:
    return json_lines.scan_rankings(read_table(spark, d, "ranking_lines"))


def scan_json_array(spark: SparkSession, d: str) -> DataFrame:
    return json_arrays.scan_json_array(read_table(spark, d, "team_files", spread=True))


def team_stats_from_array_files(spark: SparkSession, d: str) -> DataFrame:
    players = json_arrays.scan_json_array(read_table(spark, d, "team_files", spread=True))
    return ts.team_stats(players, _rankings(spark, d), order=["file_name", "element_pos"])


# Row checks and typed views


def validate_players(spark: SparkSession, d: str) -> DataFrame:
    return checks.validate_players(_players(spark, d))


def filter_kit_sponsor(spark: SparkSession, d: str) -> DataFrame:
    return checks.filter_kit_sponsor(_players(spark, d))


def filter_position(spark: SparkSession, d: str) -> DataFrame:
    return checks.filter_position(_players(spark, d))


def eligible_players(spark: SparkSession, d: str) -> DataFrame:
    return checks.eligible_players(_players(spark, d))


def typed_count_metrics(spark: SparkSession, d: str) -> DataFrame:
    return typed.typed_count_metrics(_players(spark, d))


def typed_rate_metrics(spark: SparkSession, d: str) -> DataFrame:
    return typed.typed_rate_metrics(_players(spark, d))


def player_summary(spark: SparkSession, d: str) -> DataFrame:
    return typed.player_summary(_players(spark, d))


# Per-team aggregates


def team_player_counts(spark: SparkSession, d: str) -> DataFrame:
    return ts.team_player_counts(_players(spark, d))


def team_total_goals(spark: SparkSession, d: str) -> DataFrame:
    return ts.team_total_goals(_players(spark, d))


def top_scorers(spark: SparkSession, d: str) -> DataFrame:
    return ts.single_leaderboard(_players(spark, d), "topScorers")


def best_passers(spark: SparkSession, d: str) -> DataFrame:
    return ts.single_leaderboard(_players(spark, d), "bestPassers")


def best_dribblers(spark: SparkSession, d: str) -> DataFrame:
    return ts.single_leaderboard(_players(spark, d), "bestDribblers")


def most_appearances(spark: SparkSession, d: str) -> DataFrame:
    return ts.single_leaderboard(_players(spark, d), "playersMostAppearances")


def most_duels_won(spark: SparkSession, d: str) -> DataFrame:
    return ts.single_leaderboard(_players(spark, d), "playersMostDuelsWon")


def most_interceptions(spark: SparkSession, d: str) -> DataFrame:
    return ts.single_leaderboard(_players(spark, d), "playersMostInterception")


def most_tackles(spark: SparkSession, d: str) -> DataFrame:
    return ts.single_leaderboard(_players(spark, d), "playersMostSuccessfulTackles")


def team_goalkeeper(spark: SparkSession, d: str) -> DataFrame:
    return ts.team_goalkeeper(_players(spark, d))


def team_kit_sponsor(spark: SparkSession, d: str) -> DataFrame:
    return ts.team_kit_sponsor(_players(spark, d))


def team_leaders_flat(spark: SparkSession, d: str) -> DataFrame:
    return leaders_flat.team_leaders_flat(_players(spark, d))


def competition_leaders(spark: SparkSession, d: str) -> DataFrame:
    return competition.competition_leaders(_players(spark, d))


def player_percentiles(spark: SparkSession, d: str) -> DataFrame:
    return percentiles.player_percentiles(_players(spark, d))


# Rankings


def ranking_lookup(spark: SparkSession, d: str) -> DataFrame:
    return rankings.ranking_lookup(_rankings(spark, d))


def attach_ranking(spark: SparkSession, d: str) -> DataFrame:
    return rankings.team_rankings(_players(spark, d), _rankings(spark, d))


def unranked_teams(spark: SparkSession, d: str) -> DataFrame:
    return rankings.unranked_teams(_players(spark, d), _rankings(spark, d))


def ranking_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return rankings.ranking_conflicts(_rankings(spark, d))


def derive_rankings(spark: SparkSession, d: str) -> DataFrame:
    return rankings.derive_rankings(_players(spark, d))


def derive_rankings_runs(spark: SparkSession, d: str) -> DataFrame:
    return leaders_flat.derive_rankings_runs(_players(spark, d))


def conform_team_names(spark: SparkSession, d: str) -> DataFrame:
    return team_names.conform_team_names(
        _players(spark, d), _rankings(spark, d), new_folder(spark, "named-players"), new_folder(spark, "named-rankings")
    )


# Team records and their shapes


def team_stats(spark: SparkSession, d: str) -> DataFrame:
    return ts.team_stats(_players(spark, d), _rankings(spark, d))


def team_stats_unranked(spark: SparkSession, d: str) -> DataFrame:
    return ts.team_stats_unranked(_players(spark, d))


def stamp_ingestion(spark: SparkSession, d: str) -> DataFrame:
    return ts.stamp_ingestion(ts.team_stats(_players(spark, d), _rankings(spark, d)), LOAD_TIME)


def to_table_rows(spark: SparkSession, d: str) -> DataFrame:
    return ts.to_table_rows(ts.team_stats(_players(spark, d), _rankings(spark, d)), LOAD_TIME)


def team_stats_table_rows(spark: SparkSession, d: str) -> DataFrame:
    return ts.team_stats_table_rows(_players(spark, d), _rankings(spark, d), LOAD_TIME)


def team_scoring_summary(spark: SparkSession, d: str) -> DataFrame:
    return ts.team_scoring_summary(_players(spark, d), _rankings(spark, d))


def team_stats_flat(spark: SparkSession, d: str) -> DataFrame:
    return ts.team_stats_flat(ts.team_stats_table_rows(_players(spark, d), _rankings(spark, d), LOAD_TIME))


def export_team_json(spark: SparkSession, d: str) -> DataFrame:
    records = ts.team_stats(_players(spark, d), _rankings(spark, d))
    path = new_folder(spark, "team-json")
    json_export.export_team_json(records, path)
    return spark.read.text(path).select(
        F.get_json_object("value", "$.teamName").alias("teamName"), F.col("value").alias("json")
    )


# Data quality


def team_stats_preflight(spark: SparkSession, d: str) -> DataFrame:
    return quality.team_stats_preflight(_players(spark, d), _rankings(spark, d))


def ranking_drift(spark: SparkSession, d: str) -> DataFrame:
    return quality.ranking_drift(_players(spark, d), _rankings(spark, d))


def leader_spelling_splits(spark: SparkSession, d: str) -> DataFrame:
    return quality.leader_spelling_splits(_players(spark, d))


def metric_parse_failures(spark: SparkSession, d: str) -> DataFrame:
    return quality.metric_parse_failures(_players(spark, d))


def team_stats_dq_summary(spark: SparkSession, d: str) -> DataFrame:
    return quality.team_stats_dq_summary(read_table(spark, d, "player_lines", spread=True), _players(spark, d))


# The stats table


def _table_rows_at(spark: SparkSession, d: str, when: str) -> DataFrame:
    return ts.team_stats_table_rows(_players(spark, d), _rankings(spark, d), when)


def append_stats_table(spark: SparkSession, d: str) -> DataFrame:
    table = new_stats_table(spark)
    stats_table.append_stats_table(spark, _table_rows_at(spark, d, LOAD_TIME), table)
    return stats_table.read_stats_table(spark, table)


def latest_team_stats(spark: SparkSession, d: str) -> DataFrame:
    table = new_stats_table(spark)
    stats_table.append_stats_table(spark, _table_rows_at(spark, d, LOAD_TIME), table)
    stats_table.append_stats_table(spark, _table_rows_at(spark, d, LATER_LOAD_TIME), table)
    return stats_table.latest_team_stats(stats_table.read_stats_table(spark, table))


def upsert_team_stats(spark: SparkSession, d: str) -> DataFrame:
    table = new_stats_table(spark)
    first = stage(_table_rows_at(spark, d, LOAD_TIME), "first-load")
    stats_table.append_stats_table(spark, first, table)
    stats_table.append_stats_table(spark, first, table)
    rerun = _table_rows_at(spark, d, SAME_DAY_LATER_TIME)
    stats_table.upsert_team_stats(spark, rerun, table)
    return stats_table.read_stats_table(spark, table)


def stats_for_day(spark: SparkSession, d: str) -> DataFrame:
    table = new_stats_table(spark)
    stats_table.append_stats_table(spark, _table_rows_at(spark, d, LOAD_TIME), table)
    stats_table.append_stats_table(spark, _table_rows_at(spark, d, LATER_LOAD_TIME), table)
    return stats_table.stats_for_day(spark, table, LOAD_TIME[:10])
