"""The team statistics transform and the shapes derived from it.

``team_stats`` turns decoded player records and ranking entries into one
nested record per national team: total goals, ranking, kit sponsor, seven
tie-preserving leaderboards and a goalkeeper summary. Texts are compared
exactly; "first" means lowest value of the order column.

Plan shape (see ``operators.leaderboards``): scan, partial aggregate, one small
shuffle per team and split; broadcast of the per-team leader texts; a second
scan that shuffles only leaderboard rows; broadcast join of the reduced ranking
lookup. No step gathers a team's rows into one task except the leaderboard
lists that the record itself holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadstats.functions.numbers import table_number
from squadstats.operators.checks import eligible_players, validate_players
from squadstats.operators.leaderboards import (
    ORDER,
    complete,
    first_keeper_agg,
    leaderboard_struct,
    missing_parts,
    team_leaders,
    total_goals_agg,
    total_goals_value,
    team_record_groups,
    with_leader_lists,
    with_order,
)
from squadstats.operators.rankings import attach_ranking
from squadstats.schemas import METRIC_BY_RECORD, METRICS, SUMMARY_FIELDS, TEAM_COLUMNS

TEAM_KEY = "nationality"


def team_groups(
    players: DataFrame,
    order: str | Sequence[str] = "row_ord",
    keys: Sequence[str] = (TEAM_KEY,),
) -> DataFrame:
    """Per key: leader texts and lists of all seven metrics, goal total, first
    sponsor and first keeper (internal column names)."""
    return team_record_groups(with_order(players, order), keys, METRICS)


def assemble_team_record(
    groups: DataFrame,
    ranking: Column,
    keys_before: Sequence[str] = (),
    strict: bool = True,
) -> DataFrame:
    """The nested team record from ``team_groups`` output, with ``ranking`` as
    ``fifaRanking``. With ``strict`` a missing metric value, keeper or an
    out-of-range goal total fails the query."""
    team = F.col(TEAM_KEY)
    if strict:
        groups = complete(groups, missing_parts(team, METRICS, keeper=True, total=True))
    columns: list[Column] = [F.col(k) for k in keys_before]
    columns += [
        team.alias("teamName"),
        total_goals_value().alias("teamTotalGoals"),
        ranking.alias("fifaRanking"),
        F.col("_sponsor").alias("nationalTeamKitSponsor"),
    ]
    for name in TEAM_COLUMNS[4:]:
        if name == "goalKeeper":
            columns.append(F.col("_keeper").alias("goalKeeper"))
        else:
            columns.append(leaderboard_struct(METRIC_BY_RECORD[name]).alias(name))
    return groups.select(*columns)


def team_stats(
    players: DataFrame,
    rankings: DataFrame,
    order: str | Sequence[str] = "row_ord",
    rank_order: str = "rank_line",
) -> DataFrame:
    """One nested statistics record per exact nationality, over all rows.

    Fails on an empty nationality, a metric that never parses in a team, a
    team without a keeper, an unranked team or a goal total beyond 32 bits.
    """
    groups = team_groups(validate_players(players), order)
    ranked = attach_ranking(groups, rankings, team_col=TEAM_KEY, order=rank_order, out_col="_ranking")
    return assemble_team_record(ranked, F.col("_ranking"))


def team_stats_unranked(players: DataFrame, order: str | Sequence[str] = "row_ord") -> DataFrame:
    """``team_stats`` before the ranking lookup: ``fifaRanking`` is 0."""
    groups = team_groups(validate_players(players), order)
    return assemble_team_record(groups, F.lit(0))


def run_time(value: dt.datetime | str | None) -> dt.datetime:
    """One instant for a whole run, in UTC; by default the moment this is called.
    A time without a zone is UTC, whatever the session's time zone."""
    if value is None:
        value = dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def _timestamp(value: dt.datetime | str | None) -> Column:
    return F.lit(run_time(value)).cast("timestamp")


def stamp_ingestion(team_records: DataFrame, ingestion_time: dt.datetime | str | None = None) -> DataFrame:
    """Records unchanged plus ``ingestionDate``: one instant for the run."""
    return team_records.withColumn("ingestionDate", _timestamp(ingestion_time))


def _table_leaderboard(name: str) -> Column:
    metric = METRIC_BY_RECORD[name]
    players = F.transform(
        F.col(name)["players"],
        lambda p: F.struct(
            *[
                (table_number(p["appearances"], "int") if f == "appearances" else p[f]).alias(f)
                for f in SUMMARY_FIELDS
            ]
        ),
    )
    value = table_number(F.col(name)[metric.value], metric.kind)
    return F.struct(players.alias("players"), value.alias(metric.value)).alias(name)


def to_table_rows(
    team_records: DataFrame,
    ingestion_time: dt.datetime | str | None = None,
    keys_before: Sequence[str] = (),
) -> DataFrame:
    """The stored table shape: numbers widened to bigint, leaderboard values and
    listed appearances parsed (null where the text does not parse), rates
    stored as the double of their shortest decimal text, keeper left as text,
    and ``ingestionDate`` set to one instant for the run."""
    columns: list[Column] = [F.col(k) for k in keys_before]
    columns += [
        F.col("teamName"),
        F.col("teamTotalGoals").cast("long").alias("teamTotalGoals"),
        F.col("fifaRanking").cast("long").alias("fifaRanking"),
        F.col("nationalTeamKitSponsor"),
    ]
    for name in TEAM_COLUMNS[4:]:
        columns.append(F.col("goalKeeper") if name == "goalKeeper" else _table_leaderboard(name))
    columns.append(_timestamp(ingestion_time).alias("ingestionDate"))
    return team_records.select(*columns)


def team_stats_table_rows(
    players: DataFrame,
    rankings: DataFrame,
    ingestion_time: dt.datetime | str | None = None,
    order: str | Sequence[str] = "row_ord",
    rank_order: str = "rank_line",
) -> DataFrame:
    """What the batch job appends: nationality guard, sponsor and position
    filters, then ``team_stats`` in table shape."""
    records = team_stats(eligible_players(players), rankings, order, rank_order)
    return to_table_rows(records, ingestion_time)


def team_scoring_summary(
    players: DataFrame,
    rankings: DataFrame,
    order: str | Sequence[str] = "row_ord",
    rank_order: str = "rank_line",
) -> DataFrame:
    """Per team on the rows the batch job keeps: total goals, ranking and the
    top scorers leaderboard."""
    kept = eligible_players(players)
    scorers = METRIC_BY_RECORD["topScorers"]
    rows = with_order(kept, order)
    leaders = team_leaders(rows, [TEAM_KEY], [scorers], [total_goals_agg()])
    groups = with_leader_lists(rows, leaders, [TEAM_KEY], [scorers])
    ranked = attach_ranking(groups, rankings, team_col=TEAM_KEY, order=rank_order, out_col="_ranking")
    team = F.col(TEAM_KEY)
    board = leaderboard_struct(scorers)
    ranked = complete(ranked, missing_parts(team, [scorers], total=True))
    return ranked.select(
        team.alias("teamName"),
        total_goals_value().alias("teamTotalGoals"),
        F.col("_ranking").alias("fifaRanking"),
        board["goals"].alias("goals"),
        board["players"].alias("players"),
    )


def team_stats_flat(table_rows: DataFrame) -> DataFrame:
    """One flat row of scalars per team from table-shaped rows."""
    counts = {
        "topScorers": "top_scorer_count",
        "bestPassers": "passer_count",
        "bestDribblers": "dribbler_count",
        "playersMostAppearances": "appearance_count",
        "playersMostDuelsWon": "duel_count",
        "playersMostInterception": "interception_count",
        "playersMostSuccessfulTackles": "tackle_count",
    }
    flat_order = [
        "topScorers",
        "bestPassers",
        "bestDribblers",
        "playersMostAppearances",
        "playersMostDuelsWon",
        "playersMostInterception",
        "playersMostSuccessfulTackles",
    ]
    columns: list[Column] = [
        F.col("teamName"),
        F.col("teamTotalGoals"),
        F.col("fifaRanking"),
        F.col("nationalTeamKitSponsor"),
    ]
    for name in flat_order:
        metric = METRIC_BY_RECORD[name]
        columns.append(F.col(name)[metric.value].alias(metric.value))
        columns.append(F.size(F.col(name)["players"]).alias(counts[name]))
    columns.append(F.col("goalKeeper.playerName").alias("keeper_name"))
    columns.append(F.col("goalKeeper.savePercentage").alias("keeper_save"))
    return table_rows.select(*columns)


def single_leaderboard(
    players: DataFrame,
    record: str,
    order: str | Sequence[str] = "row_ord",
) -> DataFrame:
    """One leaderboard per exact nationality over all rows, unvalidated:
    ``(teamName, VALUE, players)``; fails where a team's metric never parses."""
    metric = METRIC_BY_RECORD[record]
    rows = with_order(players, order)
    leaders = team_leaders(rows, [TEAM_KEY], [metric])
    groups = with_leader_lists(rows, leaders, [TEAM_KEY], [metric])
    team = F.col(TEAM_KEY)
    board = leaderboard_struct(metric)
    return complete(groups, missing_parts(team, [metric])).select(
        team.alias("teamName"),
        board[metric.value].alias(metric.value),
        board["players"].alias("players"),
    )


def team_goalkeeper(players: DataFrame, order: str | Sequence[str] = "row_ord") -> DataFrame:
    """Per team, the first row whose save percentage is not the missing marker."""
    rows = with_order(players, order)
    team = F.col(TEAM_KEY)
    keeper = rows.groupBy(TEAM_KEY).agg(first_keeper_agg())
    k = F.col("_keeper")
    return complete(keeper, missing_parts(team, keeper=True)).select(
        team.alias("teamName"),
        *[k[f].alias(f) for f in ("playerName", "appearances", "savePercentage", "cleanSheets", "club")],
    )


def team_kit_sponsor(players: DataFrame, order: str | Sequence[str] = "row_ord") -> DataFrame:
    """Per team, the kit sponsor of its first row, unchanged."""
    rows = with_order(players, order)
    return rows.groupBy(F.col(TEAM_KEY).alias("teamName")).agg(
        F.min_by("nationalTeamKitSponsor", F.col(ORDER)).alias("nationalTeamKitSponsor")
    )


def team_total_goals(players: DataFrame) -> DataFrame:
    """Per team, the sum of whole-number goal counts; beyond 32 bits fails."""
    totals = players.groupBy(TEAM_KEY).agg(total_goals_agg())
    team = F.col(TEAM_KEY)
    totals = complete(totals, missing_parts(team, total=True))
    return totals.select(team.alias("teamName"), total_goals_value().alias("teamTotalGoals"))


def team_player_counts(players: DataFrame) -> DataFrame:
    """Rows per exact nationality, repeats included."""
    return players.groupBy(F.col(TEAM_KEY).alias("teamName")).agg(
        F.count(F.lit(1)).alias("player_rows")
    )

