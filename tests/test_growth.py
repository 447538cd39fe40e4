"""Work and memory that must not grow faster than the input."""

import json
import random

from pyspark.sql import functions as F
from squadstats.functions.json_records import _with_plain_records
from squadstats.operators.competition import competition_leaders
from squadstats.operators.leaderboards import best_values, with_order
from squadstats.operators.percentiles import player_percentiles
from squadstats.plans.landing_days import may_have_more_fields
from squadstats.schemas import METRICS, PLAYER_FIELDS, PLAYER_INT_FIELDS, PLAYER_NULLABLE_FIELDS
from tests.conftest import DEFAULT_PLAYER, make_players


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_best_values_by_file_and_line_need_no_sort_of_all_rows(spark):
    players = make_players(spark, [{"goalsScored": g, "savePercentage": s} for g, s in [("0", "-"), ("2", "-"), ("0", "5%"), ("2", "7%")]])
    lines = players.withColumn("file_name", F.when(F.col("row_ord") < 3, "b").otherwise("a")).withColumn(
        "line_no", F.when(F.col("row_ord") != 1, F.col("row_ord"))
    )
    best = best_values(with_order(lines, ["file_name", "line_no"]), ["nationality"], METRICS)
    assert " HashAggregate(keys=[nationality" in plan_of(best)
    row = best.first()
    assert tuple(row["_first_ord"]) == tuple(row["_keeper_ord"]) == ("a", 3)
    assert tuple(row["_zero_ord_topScorers"]) == ("b", 0)
    assert row["_best_topScorers"] == 2 and row["_total_goals"] == 4
    # A line without a number comes first in its file.
    in_b = best_values(with_order(lines.filter("file_name = 'b'"), ["file_name", "line_no"]), ["nationality"], METRICS)
    assert tuple(in_b.first()["_first_ord"]) == ("b", None)


def test_competition_leaders_group_only_players_that_may_lead(spark):
    draw = random.Random(5)
    rows = [{"nationality": f"T{i % 7}", "goalsScored": str(draw.randrange(-2, 90))} for i in range(600)]
    players = make_players(spark, rows).withColumn("playerName", F.concat(F.lit("P"), F.col("row_ord") % 400))
    found = competition_leaders(players)
    assert "hashpartitioning(nationality" not in plan_of(found)

    best = {}
    for r in players.collect():
        key = (r.nationality, r.playerName)
        best[key] = max(best.get(key, -9), int(r.goalsScored))
    places = {k: 1 + sum(other > v for other in best.values()) for k, v in best.items()}
    expected = {(places[k], *k, float(v)) for k, v in best.items() if v > 0 and places[k] <= 10}
    got = found.filter("metric = 'goalsScored'").select("place", "teamName", "playerName", "value").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_percentiles_bring_players_together_once(spark):
    # A question mark stands for null.
    rows = [("P0", "MF", "1.5"), ("P0", "MF", "2.5"), ("?", "MF", "0.5"), ("P1", "MF", "?"), ("P2", "?", "9")]
    named = [{"playerName": n, "position": p, "tacklesPerNinety": t} for n, p, t in rows]
    players = make_players(spark, named).replace("?", None)
    found = player_percentiles(players)
    assert "hashpartitioning(nationality" not in plan_of(found)
    tackles = found.filter("metric = 'tacklesPerNinety'").select("playerName", "value", "peers", "percentile").collect()
    assert {tuple(r) for r in tackles} == {("P0", 2.5, 2, 50.0), (None, 0.5, 2, 0.0)} and len(tackles) == 2


def test_plain_lines_are_read_without_a_variant(spark):
    # Made-up lines; the last four are no plain records.
    plain = [DEFAULT_PLAYER, DEFAULT_PLAYER | {"nationalTeamJerseyNumber": None}, DEFAULT_PLAYER | {"fifaRanking": "7", "club": 'a"é'}]
    texts = [json.dumps(p, separators=(",", ":")) for p in plain]
    first = texts[0]
    others = [
        first.replace('"nationalTeamJerseyNumber":10', '"club":"Twice"'),
        first.replace('"fifaRanking":7', '"fifaRanking":7.0'),
        first.replace('"Club"', '"\\ud800"'),
        first + "}",
    ]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts + others)], "n int, line string")
    read = _with_plain_records(lines, F.col("line"), PLAYER_FIELDS, set(PLAYER_INT_FIELDS), set(PLAYER_NULLABLE_FIELDS))
    rows = read.orderBy("n").collect()
    assert [r["_dplain"].asDict() for r in rows[:3]] == [plain[0], plain[1], plain[2] | {"fifaRanking": 7}]
    assert [r["_dtext"] for r in rows] == [None] * 3 + others


def test_only_longer_lines_are_looked_at_for_more_fields(spark):
    texts = [json.dumps(DEFAULT_PLAYER), json.dumps(DEFAULT_PLAYER | {"added": 1}), "{broken"]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    assert [r.line for r in lines.filter(may_have_more_fields()).collect()] == [texts[1]]
