"""Reports and loads over a few rows with written-out results. All players and lines are made up for these tests."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from squadstats.operators import competition, quality
from squadstats.plans import landing_days, team_stats as ts
from squadstats.plans.leaderboard_changes import leaderboard_changes
from tests.conftest import make_players, make_rankings
from tests.test_loads import KEEPER, line_tables, player_json

IDLE = {
    "appearances": "0",
    "assistsProvided": "0",
    "dribblesPerNinety": "0.00",
    "interceptionsPerNinety": "0.00",
    "tacklesPerNinety": "0.00",
    "totalDuelsWonPerNinety": "0.00",
}


def instant(day):
    return dt.datetime(2026, 7, day, tzinfo=dt.timezone.utc)


def test_competition_places_are_shared_by_ties(spark):
    goals = ["5", "7", "07", "-", "0", "4"]
    players = make_players(spark, [{"goalsScored": g, "dribblesPerNinety": f"{g}.24"} for g in goals])
    found = competition.competition_leaders(players.unionByName(players), places=3).collect()
    scorers = {(r.playerName, r.place, r.value) for r in found if r.metric == "goalsScored"}
    assert scorers == {("P1", 1, 7.0), ("P2", 1, 7.0), ("P0", 3, 5.0)}
    assert ("P1", 7.24) in {(r.playerName, r.value) for r in found if r.metric == "dribblesPerNinety"}


def test_dq_summary_counts_lines_by_the_team_they_name(spark):
    unknown_key = json.dumps(json.loads(player_json()) | {"more": 1})
    lines, _ = line_tables(spark, {"f": [player_json(), unknown_key, "{", player_json(nationality=""), '{"nationality": 3}']}, [])
    found = quality.team_stats_dq_summary(lines, make_players(spark, [{"goalsScored": "-"}, {"nationality": "B"}]))
    assert {tuple(r) for r in found.collect()} == {("Team A", 1, 1 / 7), ("B", 0, 0.0), ("", 1, None), (None, 2, None)}


def test_leaderboard_changes_compare_with_the_load_before(spark):
    first = {"goalsScored": "2", **KEEPER}
    loads = {1: [first], 3: [first, {"goalsScored": "2", **IDLE}], 4: [first | {"goalsScored": "3"}], 9: [first | {"goalsScored": "3"}]}
    rows = None
    for day, players in loads.items():
        load = ts.team_stats_table_rows(make_players(spark, players), make_rankings(spark, [("Team A", 1)]), instant(day))
        load = load.withColumn("landing_day", F.lit(instant(day).date()))
        rows = load if rows is None else rows.unionByName(load)
    found = [
        (r.landing_day.day, r.metric, r.previous_day.day, r.old_value, r.new_value, [p.playerName for p in r.entered], [p.playerName for p in r.left])
        for r in leaderboard_changes(rows).orderBy("landing_day").collect()
    ]
    assert found == [(3, "topScorers", 1, 2.0, 2.0, ["P1"], []), (4, "topScorers", 3, 2.0, 3.0, [], ["P1"])]


def test_reload_replaces_days_with_late_lines(spark, tmp_folder):
    landed = [
        (1, 1, player_json(goalsScored="1")),
        (1, 9, player_json(goalsScored="3")),
        (1, 9, "bad"),
        (2, 2, player_json()),
        (3, 3, player_json()),
        (3, 9, player_json(nationality="Unranked")),
    ]
    lines = spark.createDataFrame(
        [(f"day=2026-07-0{day}/f", i, instant(came), line) for i, (day, came, line) in enumerate(landed)],
        "file_name string, line_no bigint, ingest_time timestamp, line string",
    )
    _, rankings = line_tables(spark, {"f": ["unused"]}, ["Team A"])
    stats, quarantine = (f"{name}_{uuid.uuid4().hex[:10]}" for name in ("days", "bad"))
    landing_days.create_landing_day_tables(spark, stats, quarantine, tmp_folder)
    targets = (stats, quarantine, f"{tmp_folder}/failed")
    early = lines.filter(F.col("ingest_time") <= F.lit(instant(5)))
    landing_days.load_landing_days(spark, early, rankings, *targets, instant(5))
    assert spark.table(stats).count() == 3 and spark.table(quarantine).isEmpty()
    for _ in range(2):
        landing_days.reload_late_days(spark, lines, rankings, instant(5), *targets, instant(10))
        rows = {(r.landing_day.day, r.teamTotalGoals, r.ingestionDate.day) for r in spark.table(stats).collect()}
        assert rows == {(1, 4, 10), (2, 1, 5), (3, 1, 5)}
        assert [(r.landing_day.day, r.line) for r in spark.table(quarantine).collect()] == [(1, "bad")]
    assert {r.landing_day.day for r in spark.read.parquet(targets[2]).collect()} == {3}


def test_preflight_lists_every_problem(spark):
    players = make_players(spark, [{"goalsScored": "-"}, {"nationality": "B", **KEEPER}, {"nationality": ""}])
    found = quality.team_stats_preflight(players, make_rankings(spark, [("B", 1), ("", 2)])).collect()
    problems = {("Team A", "unranked"), ("Team A", "no_keeper"), ("Team A", "no_goalsScored")}
    assert problems | {("", "empty_nationality")} <= {tuple(r) for r in found}
    assert not [r for r in found if r.teamName == "B"]


def test_spellings_of_one_best_value(spark):
    tackles = ("2.1", "2.10", "2.1", "1.9", "-")
    goals = ("00", "0", "-0", "x", "00")
    duels = ("1.0", "NaN", "+NaN", " NaN", "Infinity")
    zeros = ("-0.0", "0.0", "-1", "-0", "-")
    rows = [
        {"tacklesPerNinety": t, "goalsScored": g, "totalDuelsWonPerNinety": d, "dribblesPerNinety": z}
        for t, g, d, z in zip(tackles, goals, duels, zeros)
    ]
    players = make_players(spark, [*rows, {"nationality": "B", "tacklesPerNinety": "2.10"}])
    found = quality.leader_spelling_splits(players).collect()
    # 0.0 is greater than -0.0, so the dribbles have one spelling.
    assert {tuple(r) for r in found} == {
        ("Team A", "tacklesPerNinety", "2.1", 2, 1),
        ("Team A", "goalsScored", "00", 3, 2),
        ("Team A", "totalDuelsWonPerNinety", "NaN", 3, 2),
    }


def test_summary_and_flat_rows(spark):
    players = make_players(spark, [{"goalsScored": g, **KEEPER} for g in ("2", "3", "3")] + [{"position": "", "goalsScored": "9"}])
    rankings = make_rankings(spark, [("Team A", 4)])
    summary = ts.team_scoring_summary(players, rankings).first()
    assert (summary.teamTotalGoals, summary.fifaRanking, summary.goals) == (8, 4, "3")
    assert [p.playerName for p in summary.players] == ["P1", "P2"]
    flat = ts.team_stats_flat(ts.team_stats_table_rows(players, rankings, instant(1))).first()
    assert (flat.goals, flat.top_scorer_count, flat.passer_count, flat.keeper_name) == (3, 2, 3, "P0")
