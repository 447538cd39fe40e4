import random

from squadstats.operators.positions import number_rows, with_previous
from squadstats.plans.leaders_flat import derive_rankings_runs, team_leaders_flat
from squadstats.plans.team_stats import team_stats_unranked
from tests.conftest import make_players


def test_positions_match_brute_force_across_buckets(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), o) for o in rng.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "k string, o long").repartition(5)
    got = {(r.k, r.o): r.pos for r in number_rows(df, ["k"], "o", width=16).collect()}
    for key in "abc":
        orders = sorted(o for k, o in rows if k == key)
        for i, o in enumerate(orders):
            assert got[(key, o)] == i + 1


def test_previous_value_across_empty_buckets(spark):
    rng = random.Random(3)
    orders = sorted(rng.sample(range(5000), 200))
    rows = [(o, rng.choice("xy")) for o in orders]
    df = spark.createDataFrame(rows, "o long, v string").repartition(3)
    got = {r.o: r.previous for r in with_previous(df, "o", "v", width=8).collect()}
    assert got[orders[0]] is None
    for before, (o, _) in zip(rows, rows[1:]):
        assert got[o] == before[1]


def test_runs_follow_record_order(spark):
    teams = ["A", "A", "B", "A", "A", "C", "C", "A"]
    players = make_players(spark, [{"nationality": t, "fifaRanking": i} for i, t in enumerate(teams)])
    out = sorted(tuple(r) for r in derive_rankings_runs(players).collect())
    assert out == [(0, "A", 0), (2, "B", 2), (3, "A", 3), (5, "C", 5), (7, "A", 7)]


def test_flat_leaders_agree_with_nested_record(spark):
    rng = random.Random(11)
    rows = [
        {
            "nationality": rng.choice(["A", "B"]),
            "goalsScored": rng.choice(["0", "1", "2", "02", "-"]),
            "assistsProvided": rng.choice(["0", "-"]),
            "dribblesPerNinety": rng.choice(["1.0", "1.00", "0.5"]),
            "savePercentage": "1%",
        }
        for _ in range(80)
    ]
    players = make_players(spark, rows)
    nested = {r.teamName: r for r in team_stats_unranked(players).collect()}
    flat = team_leaders_flat(players).collect()
    for team, record in nested.items():
        for board, metric, value in [("topScorers", "goals", "goals"), ("bestPassers", "goalAssists", "goalAssists"),
                                     ("bestDribblers", "dribbles", "dribbles")]:
            listed = sorted((r for r in flat if r.teamName == team and r.metric == metric), key=lambda r: r.list_pos)
            names = [p.playerName for p in record[board].players]
            if names:
                assert [r.playerName for r in listed] == names
                assert [r.list_pos for r in listed] == list(range(1, len(names) + 1))
            else:
                assert [(r.list_pos, r.playerName) for r in listed] == [(0, None)]
            assert {r.value for r in listed} == {record[board][value]}
