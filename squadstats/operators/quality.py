"""Data-quality reports over player records: parse failures per metric,
leaderboards whose best value is spelled several ways, and a preflight that
lists every condition that would fail the batch job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadstats.functions.numbers import parsed_value, text_rank
from squadstats.operators.checks import has_kit_sponsor, has_position
from squadstats.operators.leaderboards import ORDER, with_order
from squadstats.operators.small_tables import checked_broadcast
from squadstats.schemas import METRIC_BY_SOURCE, MISSING_MARKER
from squadstats.sources.json_lines import player_line_checks, with_nationality_check

# Metric fields in report order: the three counts, then the four rates.
REPORT_METRICS = [
    METRIC_BY_SOURCE[source]
    for source in (
        "goalsScored",
        "assistsProvided",
        "appearances",
        "dribblesPerNinety",
        "interceptionsPerNinety",
        "tacklesPerNinety",
        "totalDuelsWonPerNinety",
    )
]


def _unpivot(df: DataFrame, keys: list[str], per_metric: dict[str, list[Column]], names: list[str]) -> DataFrame:
    """One row per key and metric from per-metric columns laid side by side."""
    entries = F.array(
        *[
            F.struct(F.lit(metric).alias("metric"), *[c.alias(n) for c, n in zip(cols, names)])
            for metric, cols in per_metric.items()
        ]
    )
    return df.select(*keys, F.inline(entries))


def metric_parse_failures(players: DataFrame) -> DataFrame:
    """Per team and metric: rows, texts that do not parse, and missing markers."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for m in REPORT_METRICS:
        text = F.col(m.source)
        aggs.append(F.count_if(parsed_value(text, m.kind).isNull()).alias(f"_u_{m.source}"))
        aggs.append(F.count_if(text == MISSING_MARKER).alias(f"_d_{m.source}"))
    totals = players.groupBy(F.col("nationality").alias("teamName")).agg(*aggs)
    per_metric = {
        m.source: [F.col("row_count"), F.col(f"_u_{m.source}"), F.col(f"_d_{m.source}")]
        for m in REPORT_METRICS
    }
    return _unpivot(totals, ["teamName"], per_metric, ["row_count", "unparsed", "dash"])


def team_stats_dq_summary(player_lines: DataFrame, players: DataFrame) -> DataFrame:
    """Per team: its bad player lines and the share of its statistic texts that do not parse.

    A bad line belongs to the team it names, if it can be read that far; the
    others count under a null team. The share is null for teams without players.
    """
    bad = with_nationality_check(player_line_checks(player_lines)).filter(F.col("_reason").isNotNull())
    team = F.try_variant_get(F.try_parse_json("line"), "$.nationality", "variant")
    named = (F.col("_reason") != "malformed") & (F.schema_of_variant(team) == "STRING")
    lines = bad.select(
        F.when(named, F.try_variant_get(team, "$", "string")).alias("teamName"),
        F.lit(1).cast("long").alias("bad_lines"),
        F.lit(None).cast("long").alias("unparsed"),
        F.lit(None).cast("long").alias("row_count"),
    )
    texts = metric_parse_failures(players).select(
        "teamName", F.lit(0).cast("long").alias("bad_lines"), "unparsed", "row_count"
    )
    return (
        lines.unionByName(texts)
        .groupBy("teamName")
        .agg(
            F.sum("bad_lines").alias("quarantined_lines"),
            (F.sum("unparsed") / F.sum("row_count")).alias("parse_failure_rate"),
        )
    )


def leader_spelling_splits(players: DataFrame, order: str = "row_ord") -> DataFrame:
    """Per team and metric where the greatest value is written in two or more
    ways: the leader text, the number of spellings and the rows left out.

    Rows are counted per team, metric and text first. Only these distinct texts
    are parsed and compared, so one scan and one shuffle of counts do.
    """
    texts = F.array(*[F.struct(F.lit(m.source).alias("metric"), F.col(m.source).alias("text")) for m in REPORT_METRICS])
    counted = (
        with_order(players, order)
        .select(F.col("nationality").alias("teamName"), ORDER, F.inline(texts))
        .groupBy("teamName", "metric", "text")
        .agg(F.count(F.lit(1)).alias("n"), F.min(ORDER).alias("first"))
    )
    counts = [m.source for m in REPORT_METRICS if m.kind == "int"]
    rank = F.when(F.col("metric").isin(counts), text_rank("text", "int")).otherwise(text_rank("text", "float"))
    per_value = (
        counted.withColumn("rank", rank)
        .filter(F.col("rank").isNotNull())
        .groupBy("teamName", "metric", "rank")
        .agg(
            F.min(F.struct("first", "text", "n")).alias("leader"),
            F.count(F.lit(1)).alias("spellings"),
            F.sum("n").alias("holders"),
        )
    )
    best = per_value.groupBy("teamName", "metric").agg(F.max(F.struct("rank", "leader", "spellings", "holders")).alias("best"))
    return best.filter(F.col("best.spellings") >= 2).select(
        "teamName",
        "metric",
        F.col("best.leader.text").alias("leader_text"),
        F.col("best.spellings").alias("spellings"),
        (F.col("best.holders") - F.col("best.leader.n")).alias("rows_left_out"),
    )


def team_stats_preflight(players: DataFrame, rankings: DataFrame) -> DataFrame:
    """Every condition that would fail the batch job, one row per problem."""
    empty = (
        players.agg(F.max(F.col("nationality") == "").alias("_any"))
        .filter(F.col("_any"))
        .select(F.lit("").alias("teamName"), F.lit("empty_nationality").alias("problem"))
    )
    kept = players.filter(has_kit_sponsor() & has_position())
    return empty.unionByName(team_problems(kept, rankings, []))


def team_problems(kept: DataFrame, rankings: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, teamName, problem)`` for every condition that would fail a
    load on already filtered rows: unranked, no keeper, or a metric that never
    parses (named ``no_<field>``)."""
    per_team = kept.groupBy(*keys, F.col("nationality").alias("teamName")).agg(
        F.max(F.col("savePercentage") != MISSING_MARKER).alias("_has_keeper"),
        *[F.count(parsed_value(m.source, m.kind)).alias(f"_n_{m.source}") for m in REPORT_METRICS],
    )
    names = checked_broadcast(rankings.select(F.col("teamName").alias("_ranked")).distinct())
    checked = per_team.join(names, F.col("teamName") == F.col("_ranked"), "left")
    problems = F.array(
        F.when(F.col("_ranked").isNull(), F.lit("unranked")),
        F.when(~F.col("_has_keeper"), F.lit("no_keeper")),
        *[F.when(F.col(f"_n_{m.source}") == 0, F.lit(f"no_{m.source}")) for m in REPORT_METRICS],
    )
    return checked.select(*keys, "teamName", F.explode(F.array_compact(problems)).alias("problem"))


def ranking_drift(players: DataFrame, rankings: DataFrame, order: str = "rank_line") -> DataFrame:
    """Per team: the looked-up ranking against the rankings copied into its
    player records, and how many records carry a different one."""
    lookup = checked_broadcast(
        rankings.groupBy("teamName").agg(F.min_by("fifaRanking", order).alias("lookup_ranking"))
    )
    joined = players.join(lookup, F.col("nationality") == F.col("teamName"), "left")
    return joined.groupBy(F.col("nationality").alias("teamName")).agg(
        F.first("lookup_ranking", ignorenulls=True).alias("lookup_ranking"),
        F.count_distinct("fifaRanking").alias("record_rankings"),
        F.count_if(
            F.col("lookup_ranking").isNull() | (F.col("fifaRanking") != F.col("lookup_ranking"))
        ).alias("rows_with_other_ranking"),
        F.count(F.lit(1)).alias("player_rows"),
    )
