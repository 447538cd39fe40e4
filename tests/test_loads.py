"""Loads from files, days that fail, stopped loads, and files that arrive between two runs."""

import datetime as dt
import json
import os
import shutil
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from squadstats import jobs
from squadstats.plans import landing_days, squad_exports, team_stats as ts
from squadstats.schemas import PLAYER_FIELDS
from tests.conftest import DEFAULT_PLAYER, make_players, make_rankings

KEEPER = {"savePercentage": "50.00%", "cleanSheets": "10%"}


def player_json(**changes):
    record = DEFAULT_PLAYER | KEEPER | changes
    return json.dumps({field: record[field] for field in PLAYER_FIELDS})


def ranking_json(team, ranking):
    return json.dumps({"teamName": team, "fifaRanking": ranking})


def line_tables(spark, files, teams):
    """Player lines from ``{file name: lines}`` and ranking lines of ``teams``."""
    lines = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    players = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    ranked = [(i + 1, ranking_json(team, i + 1)) for i, team in enumerate(teams)]
    return players, spark.createDataFrame(ranked, "line_no bigint, line string")


def test_second_run_sees_files_that_arrived_since(spark, tmp_folder):
    def store(name, df, part):
        df.coalesce(1).write.parquet(f"{tmp_folder}/staged-{name}-{part}")
        os.makedirs(f"{tmp_folder}/{name}.parquet", exist_ok=True)
        for file in os.listdir(f"{tmp_folder}/staged-{name}-{part}"):
            if file.startswith("part-"):
                shutil.copy(f"{tmp_folder}/staged-{name}-{part}/{file}", f"{tmp_folder}/{name}.parquet/{part}.parquet")

    store("players", make_players(spark, [{"nationality": "A", "goalsScored": "4", **KEEPER}]), 1)
    store("team_rankings", make_rankings(spark, [("A", 3)]), 1)
    assert jobs.team_stats(spark, tmp_folder).first()["teamTotalGoals"] == 4
    assert [r.teamName for r in jobs.top_scorers(spark, tmp_folder).collect()] == ["A"]
    assert jobs.unranked_teams(spark, tmp_folder).isEmpty()

    more = make_players(spark, [{"nationality": t, "goalsScored": "9", **KEEPER} for t in ("A", "B")])
    store("players", more.withColumn("row_ord", F.col("row_ord") + 10), 2)
    assert [r.teamName for r in jobs.unranked_teams(spark, tmp_folder).collect()] == ["B"]
    store("team_rankings", make_rankings(spark, [("B", 5)]).withColumn("rank_line", F.lit(9).cast("bigint")), 2)
    totals = {r.teamName: (r.teamTotalGoals, r.topScorers.goals) for r in jobs.team_stats(spark, tmp_folder).collect()}
    assert totals == {"A": (13, "9"), "B": (9, "9")}
    assert {r.teamName for r in jobs.top_scorers(spark, tmp_folder).collect()} == {"A", "B"}
    assert {r.teamName: r.fifaRanking for r in jobs.attach_ranking(spark, tmp_folder).collect()} == {"A": 3, "B": 5}


@pytest.mark.parametrize(
    "player, ranked", [(KEEPER, "other"), ({}, "Team A"), ({**KEEPER, "goalsScored": "-"}, "Team A")]
)
def test_incomplete_team_fails_a_mere_count(spark, player, ranked):
    with pytest.raises(PySparkException):
        ts.team_stats(make_players(spark, [player]), make_rankings(spark, [(ranked, 1)])).count()


def test_zero_goal_team_keeps_one_row_per_metric(spark):
    players = make_players(spark, [{"goalsScored": "0", "appearances": str(i), **KEEPER} for i in range(5)])
    record = ts.team_stats(players, make_rankings(spark, [("Team A", 1)])).first()
    assert (record.topScorers.goals, record.topScorers.players) == ("0", [])
    first_spelled_otherwise = make_players(spark, [{"goalsScored": g, **KEEPER} for g in ("00", "0", "00")])
    record = ts.team_stats(first_spelled_otherwise, make_rankings(spark, [("Team A", 1)])).first()
    assert record.topScorers.goals == "00"
    assert [p.playerName for p in record.topScorers.players] == ["P0", "P2"]


def test_load_time_text_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stamped = ts.stamp_ingestion(spark.range(1), "2026-07-31 23:00:00")
        assert stamped.select(F.unix_seconds("ingestionDate")).first()[0] == 1785538800
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def squads_job(spark, players, rankings, name, folder):
    players = players.withColumns({"file_id": F.col("line_no"), "exported_at": F.lit(0).cast("timestamp")})
    files = players.withColumn("body", F.when(F.col("line") == "bad", "bad").otherwise(F.concat(F.lit("["), "line", F.lit("]"))))
    squad_exports.latest_squads_load(spark, files, make_rankings(spark, [("Team A", 1)]), name, f"{folder}/aside")


def test_replay_recovers_lines_with_added_fields(spark, tmp_folder):
    table, quarantine = (f"{name}_{uuid.uuid4().hex[:10]}" for name in ("stats", "quarantine"))
    landing_days.create_landing_day_tables(spark, table, quarantine, f"{tmp_folder}/days")
    extended = player_json(goalsScored="7")[:-1] + ', "shirtSize": "M"}'
    files = {
        "day=2026-07-01/a": [player_json(), extended],
        "day=2026-07-02/a": [player_json(), extended, "bad"],
        "day=2026-07-03/a": [player_json(), "bad"],
        # Without the longer line this day has no player, and with it an unranked team.
        "day=2026-07-04/a": [extended.replace("Team A", "Unranked")],
    }
    players, rankings = line_tables(spark, files, ["Team A"])
    args = (spark, players, rankings, table, quarantine, f"{tmp_folder}/failed")

    def state():
        rows = {(r.landing_day.day, r.teamTotalGoals, r.ingestionDate.day) for r in spark.table(table).collect()}
        return rows, sorted((r.landing_day.day, r.reason) for r in spark.table(quarantine).collect())

    landing_days.load_landing_days(*args, "2026-08-01 12:00:00")
    first = [(1, "unknown_key"), (2, "malformed"), (2, "unknown_key"), (3, "malformed"), (4, "unknown_key")]
    assert state() == ({(1, 1, 1), (2, 1, 1), (3, 1, 1)}, first)
    for _ in range(2):
        landing_days.replay_quarantine(*args, "2026-08-02 12:00:00")
        assert state() == ({(1, 8, 2), (2, 8, 2), (3, 1, 1)}, [(2, "malformed"), (3, "malformed"), (4, "unknown_key")])
    assert {r.landing_day.day for r in spark.read.parquet(f"{tmp_folder}/failed").collect()} == {4}
