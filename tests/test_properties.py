"""Properties of the team records on generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from squadstats.plans.team_stats import team_stats_unranked
from squadstats.schemas import METRICS
from tests.conftest import make_players

COUNTS = st.sampled_from(["0", "00", "1", "01", "+1", "7", "-", "", " 3", "2.0"])
RATES = st.sampled_from(["0.00", "0.0", "1.5", "1.50", "-0.0", "NaN", "-", "n/a", " 2.1", "2.10"])

ROW = st.fixed_dictionaries(
    {
        "nationality": st.sampled_from(["A", "A ", "b"]),
        "goalsScored": COUNTS,
        "assistsProvided": COUNTS,
        "appearances": COUNTS,
        "dribblesPerNinety": RATES,
        "interceptionsPerNinety": RATES,
        "tacklesPerNinety": RATES,
        "totalDuelsWonPerNinety": RATES,
        "savePercentage": st.sampled_from(["-", "", "50%"]),
    }
)
# Every team gets one row with a value for each metric and a keeper, so the
# generated teams never fail.
ANCHORS = [
    {"nationality": t, "goalsScored": "1", "assistsProvided": "1", "appearances": "1", "dribblesPerNinety": "1.0",
     "interceptionsPerNinety": "1.0", "tacklesPerNinety": "1.0", "totalDuelsWonPerNinety": "1.0", "savePercentage": "1%"}
    for t in ["A", "A ", "b"]
]


def as_plain(rows):
    return sorted((r.asDict(recursive=True) for r in rows), key=lambda r: r["teamName"])


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=40))
def test_partitioning_changes_nothing_and_leaders_hold_the_value(spark, rows):
    players = make_players(spark, ANCHORS + rows)
    by_row = {r.playerName: r for r in players.collect()}
    once = as_plain(team_stats_unranked(players).collect())
    spread = as_plain(team_stats_unranked(players.repartition(5)).collect())
    assert once == spread
    for record in once:
        for m in METRICS:
            board = record[m.record]
            for p in board["players"]:
                assert getattr(by_row[p["playerName"]], m.source) == board[m.value]
            if m.zero_lists_nobody and board[m.value] == "0":
                assert board["players"] == []
