"""Team names in several spellings. All names are made up or deliberately misspelt for these tests."""

import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from squadstats.operators.rankings import unranked_teams
from squadstats.operators.team_names import conform_team_names
from tests.conftest import make_players, make_rankings

SAME = [
    ["Côte Straße", "côte  STRASSE", "　CÔTE strasse\n"],
    ["Cote Strasse"],
    ["Team-A", "TEAM-A", "team-a"],
    ["Team A", "team \ta"],
    ["ᾳx", "αιX"],
    # A separator control is not white space.
    ["Team\x1fA"],
    [" ", ""],
]


def test_every_team_gets_its_commonest_spelling(spark, tmp_folder):
    named = [SAME[0][1]] * 2 + [SAME[0][0]] + SAME[1] + ["team-a", "TEAM-A"] + [SAME[3][1]] + [SAME[4][1]] + SAME[5] + [" "]
    ranked = [SAME[0][2]] * 3 + SAME[1] + ["Team-A", "team-a", "TEAM-A"] + [SAME[3][0]] * 2 + SAME[4] + SAME[5] + ["", None]
    players = make_players(spark, [{"nationality": n} for n in named])
    rankings = make_rankings(spark, [(n, i) for i, n in enumerate(ranked)])
    paths = [f"{tmp_folder}/players", f"{tmp_folder}/rankings"]
    found = {r.spelling: (r.teamName, r.player_records, r.ranking_entries) for r in conform_team_names(players, rankings, *paths).collect()}

    in_players, in_rankings = Counter(named), Counter(n for n in ranked if n is not None)
    expected = {}
    for team in SAME:
        chosen = min(team, key=lambda n: (-in_players[n], -in_rankings[n], n.encode()))
        expected |= {n: (chosen, in_players[n], in_rankings[n]) for n in team if in_players[n] + in_rankings[n]}
    assert found == expected
    assert found["Team-A"][0] == "TEAM-A"

    new_players, new_rankings = map(spark.read.parquet, paths)
    assert new_players.columns == players.columns and new_rankings.columns == rankings.columns
    for old, new, column in ((players, new_players, "nationality"), (rankings, new_rankings, "teamName")):
        renamed = [r.asDict() | {column: expected[r[column]][0] if r[column] is not None else None} for r in old.collect()]
        key = old.columns[0]
        assert sorted((r.asDict() for r in new.collect()), key=lambda r: r[key]) == sorted(renamed, key=lambda r: r[key])
    assert not unranked_teams(players, rankings).isEmpty() and unranked_teams(new_players, new_rankings).isEmpty()
    again = conform_team_names(new_players, new_rankings, f"{tmp_folder}/p", f"{tmp_folder}/r")
    assert again.where("spelling != teamName").isEmpty()


def test_empty_nationality_writes_nothing(spark, tmp_folder):
    players, paths = make_players(spark, [{}, {"nationality": ""}]), [f"{tmp_folder}/players", f"{tmp_folder}/rankings"]
    with pytest.raises(PySparkException):
        conform_team_names(players, make_rankings(spark, [("Team A", 1)]), *paths)
    assert not any(map(os.path.exists, paths))
    assert conform_team_names(players.limit(0), make_rankings(spark, [("Team A", 1)]).limit(0), *paths).isEmpty()
