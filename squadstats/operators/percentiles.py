"""How players compare with all others in their position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadstats.functions.numbers import parsed_value
from squadstats.operators.small_tables import checked_broadcast
from squadstats.schemas import METRICS
from squadstats.scratch import stage

PLAYER_KEY = ["nationality", "playerName", "playerDob", "position"]
RATES = [m for m in METRICS if m.kind == "float"]


def player_percentiles(players: DataFrame) -> DataFrame:
    """Per player and per-90 rate: the share of players in the same position with a lower one, in percent.

    A player counts with the greatest value of all their rows; rows without a
    position count for nobody. Ties share a percentile, 0.0 and -0.0 are equal, and
    NaN is above all numbers. Ranks are exact, yet no task sorts a position's
    players: only its different values are put in order, each with its number of
    players, and every player looks up their own. Players are brought together once
    and staged, since both the ranks and the result need them.
    """
    # Adding zero turns -0.0 into 0.0.
    best = [F.max(parsed_value(m.source, m.kind) + F.lit(0.0).cast("float")).alias(m.source) for m in RATES]
    values = F.array(*[F.struct(F.lit(m.source).alias("metric"), F.col(m.source).alias("value")) for m in RATES])
    merged = stage(players.filter(F.col("position") != "").groupBy(*PLAYER_KEY).agg(*best), "player-rates")
    rated = merged.select(*PLAYER_KEY, F.inline(values)).filter(F.col("value").isNotNull())
    group = Window.partitionBy("metric", "position")
    lower = group.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        rated.groupBy("metric", "position", "value")
        .agg(F.count("*").alias("n"))
        .select(
            "metric",
            "position",
            "value",
            F.sum("n").over(group).alias("peers"),
            F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("lower"),
        )
    )
    return rated.join(checked_broadcast(ranks), ["metric", "position", "value"]).select(
        "metric",
        "position",
        F.col("nationality").alias("teamName"),
        "playerName",
        "playerDob",
        # Rates are widened through their shortest text, so that 7.24 stays 7.24.
        F.col("value").cast("string").cast("double").alias("value"),
        "peers",
        (F.lit(100.0) * F.col("lower") / F.col("peers")).alias("percentile"),
    )
