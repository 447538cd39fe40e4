"""Leaders of the whole competition, across all teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadstats.functions.numbers import parsed_value
from squadstats.schemas import METRICS, Metric

PLAYER_KEY = ["nationality", "playerName", "playerDob"]


def _counting(metric: Metric) -> Column:
    """The metric's number in a row, null where it can take no place."""
    value = parsed_value(metric.source, metric.kind)
    return F.when(value > 0, value) if metric.zero_lists_nobody else value


def competition_leaders(players: DataFrame, places: int = 10) -> DataFrame:
    """The players in the first ``places`` places of each metric; ties share a place.

    A player counts with the greatest value of all their rows. Goals and assists of zero
    or less take no place. Only values that may take a place are grouped by player:
    all players are dealt into groups, and the best values of ``places`` groups
    belong to as many players, so a lower value takes none.
    """
    parsed = players.select(*PLAYER_KEY, *[_counting(m).alias(m.source) for m in METRICS])
    group = F.pmod(F.hash(*PLAYER_KEY), F.lit(100 * places))
    best_of_groups = parsed.groupBy(group.alias("group")).agg(*[F.max(m.source).alias(m.source) for m in METRICS])
    least = best_of_groups.agg(
        *[F.get(F.sort_array(F.collect_list(m.source), asc=False), F.lit(places - 1)).alias(f"least_{m.source}") for m in METRICS]
    )
    # Rates are widened through their shortest text, so that 7.24 stays 7.24.
    values = [
        F.struct(
            F.lit(m.source).alias("metric"),
            F.when(
                F.col(f"least_{m.source}").isNull() | (F.col(m.source) >= F.col(f"least_{m.source}")),
                F.col(m.source).cast("string").cast("double"),
            ).alias("value"),
        )
        for m in METRICS
    ]
    place = F.rank().over(Window.partitionBy("metric").orderBy(F.desc("value")))
    return (
        parsed.crossJoin(F.broadcast(least))
        .select(*PLAYER_KEY, F.inline(F.array(*values)))
        .filter(F.col("value").isNotNull())
        .groupBy("metric", *PLAYER_KEY)
        .agg(F.max("value").alias("value"))
        .withColumn("place", place)
        .filter(F.col("place") <= places)
        .select(
            "metric",
            F.col("place").cast("long").alias("place"),
            F.col("nationality").alias("teamName"),
            "playerName",
            "playerDob",
            "value",
        )
    )
