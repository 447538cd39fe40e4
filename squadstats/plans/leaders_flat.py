"""Leaderboards and ranking runs as flat rows, for readers without nested types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadstats.operators.leaderboards import (
    ORDER,
    complete,
    lead_col,
    missing_parts,
    team_leaders,
    with_order,
)
from squadstats.operators.positions import number_rows, with_previous
from squadstats.operators.small_tables import checked_broadcast
from squadstats.schemas import METRICS, SUMMARY_FIELDS


def team_leaders_flat(players: DataFrame, order: str = "row_ord") -> DataFrame:
    """One row per team, leaderboard and listed player, with its 1-based place
    in the list; an empty list gives one row with place 0 and no player.

    Leader rows are numbered in order-value buckets, so a team that lists a
    large share of all rows is still spread over many tasks.
    """
    rows = with_order(players, order)
    leaders = team_leaders(rows, ["nationality"], METRICS)
    small = checked_broadcast(complete(leaders, missing_parts(F.col("nationality"), METRICS)))

    def hit(m):
        same = F.col(m.source) == F.col(lead_col(m))
        if m.zero_lists_nobody:
            same = same & (F.col(lead_col(m)) != "0")
        return same

    entries = F.array(
        *[
            F.when(hit(m), F.struct(F.lit(m.value).alias("metric"), F.col(lead_col(m)).alias("value")))
            for m in METRICS
        ]
    )
    listed = rows.join(small, "nationality").select(
        F.col("nationality").alias("teamName"),
        F.col(ORDER).alias("_o"),
        *SUMMARY_FIELDS,
        F.explode(F.array_compact(entries)).alias("_e"),
    ).select("teamName", "_e.metric", "_e.value", "_o", *SUMMARY_FIELDS)
    numbered = number_rows(listed, ["teamName", "metric"], "_o", out_col="list_pos").drop("_o")

    empty_lists = small.select(
        F.col("nationality").alias("teamName"),
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(
                            F.col(lead_col(m)) == "0",
                            F.struct(F.lit(m.value).alias("metric"), F.col(lead_col(m)).alias("value")),
                        )
                        for m in METRICS
                        if m.zero_lists_nobody
                    ]
                )
            )
        ).alias("_e"),
    ).select(
        "teamName",
        "_e.metric",
        "_e.value",
        F.lit(0).alias("list_pos"),
        *[F.lit(None).cast("string").alias(f) for f in SUMMARY_FIELDS],
    )
    columns = ["teamName", "metric", "value", "list_pos", *SUMMARY_FIELDS]
    return numbered.select(*columns).unionByName(empty_lists.select(*columns))


def derive_rankings_runs(players: DataFrame, order: str = "row_ord") -> DataFrame:
    """One ranking row per run of consecutive records (by ``order``) that share
    a nationality: the run's first record, its nationality and its ranking."""
    rows = players.select(order, "nationality", "fifaRanking")
    with_prev = with_previous(rows, order, "nationality", out_col="_prev")
    starts = with_prev.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("nationality")))
    return starts.select(
        F.col(order).cast("long").alias("run_start"),
        F.col("nationality").alias("teamName"),
        F.col("fifaRanking"),
    )
