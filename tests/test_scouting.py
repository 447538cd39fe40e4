"""Percentiles and squad histories against plain counting."""

import datetime as dt
import json
import math

from squadstats.operators.percentiles import player_percentiles
from squadstats.plans.squad_exports import squad_history
from squadstats.schemas import PLAYER_FIELDS
from tests.conftest import DEFAULT_PLAYER, make_players


def test_percentiles_count_lower_values_in_the_position(spark):
    values = [("MF", "2.1"), ("MF", "2.10"), ("MF", "NaN"), ("MF", "-"), ("MF", "-0.0"), ("MF", "0.0"), ("DF", "9"), ("", "99")]
    rows = [{"position": p, "dribblesPerNinety": v} for p, v in values]
    players = make_players(spark, [*rows, *rows[:1]])
    # The last row is an earlier player's, with a lower value that doesn't count.
    players = players.replace({"P8": "P0"}, subset=["playerName"])
    found = {r.playerName: r for r in player_percentiles(players).filter("metric = 'dribblesPerNinety'").collect()}
    assert {name: (r.peers, r.percentile) for name, r in found.items()} == {
        "P0": (5, 40.0),
        "P1": (5, 40.0),
        "P2": (5, 80.0),
        "P4": (5, 0.0),
        "P5": (5, 0.0),
        "P6": (1, 0.0),
    }
    assert found["P0"].value == 2.1 and math.isnan(found["P2"].value)
    assert player_percentiles(players.limit(0)).isEmpty()


def test_squad_history_finds_unbroken_stays(spark):
    def body(*names, team="A"):
        return json.dumps([{f: (DEFAULT_PLAYER | {"nationality": team, "playerName": n})[f] for f in PLAYER_FIELDS} for n in names])

    # Made-up exports by day, given out of order: X leaves and comes back, Y stays, Z comes last.
    files = {3: body("X", "Y"), 1: body("X", "X", "Y"), 2: body("Y"), 5: "[]", 4: body("Y", "Z"), 6: "broken", 7: body("B", team="B")}
    day = lambda d: dt.datetime(2026, 7, d)
    table = spark.createDataFrame(
        [(d, f"{d}.json", day(d), text) for d, text in files.items()], "file_id bigint, file_name string, exported_at timestamp, body string"
    )
    found = sorted(tuple(r) for r in squad_history(table).drop("playerDob", "teamName").collect())
    assert found == [
        ("B", 7, day(7), None, 1),
        ("X", 1, day(1), day(2), 1),
        ("X", 3, day(3), day(4), 1),
        ("Y", 1, day(1), None, 4),
        ("Z", 4, day(4), None, 1),
    ]
