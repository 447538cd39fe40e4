"""Team statistics kept current while player lines keep landing.

The player lines arrive as a stream (any order, late lines included); the
ranking lines are a static lookup. Each micro-batch, in ``foreachBatch``:

1. decodes its lines once and writes the bad ones, with their reason, to a
   folder named by the batch id;
2. adds its good rows to the state that the batch before it left: per team, the
   rows that decide its record and the goal total of all rows so far. "First"
   still means lowest (file_name, line_no), so late lines count as if on time;
3. writes the new state, and the records of the teams it touched, stamped with
   the batch time, to folders of its own.

No batch reads earlier lines again. A batch that is replayed after a restart
starts from the same earlier state and overwrites only its own folders, so no
line is lost or counted twice.

``current_team_stats`` reads the state back as one row per team, the row of
the team's latest batch. No watermark drops late lines: every line counts.
Progress lives in the stream's checkpoint folder, so a stopped query resumes
where it left off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squadstats.operators.checks import has_kit_sponsor, has_position
from squadstats.operators.leaderboards import deciding_rows, missing_parts, total_goals_agg, with_order
from squadstats.operators.rankings import attach_ranking
from squadstats.operators.small_tables import checked_broadcast
from squadstats.plans.team_stats import assemble_team_record, team_groups, to_table_rows
from squadstats.schemas import METRICS, PLAYER_FIELDS
from squadstats.scratch import stage
from squadstats.sources.json_lines import player_line_checks, scan_rankings, with_nationality_check

LINE_ORDER = ["file_name", "line_no"]


TEAM = "nationality"


def _batch_folder(state_dir: str, part: str, batch_id: int) -> str:
    return f"{state_dir.rstrip('/')}/{part}/batch_id={batch_id}"


def _process_batch(spark: SparkSession, rankings: DataFrame, state_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        def keep(part: str, rows: DataFrame) -> DataFrame:
            folder = _batch_folder(state_dir, part, batch_id)
            rows.write.mode("overwrite").parquet(folder)
            return spark.read.schema(rows.schema).parquet(folder)

        def earlier(part: str, now: DataFrame) -> DataFrame:
            if not batch_id:
                return now
            before = spark.read.schema(now.schema).parquet(_batch_folder(state_dir, part, batch_id - 1))
            return before.unionByName(now)

        checked = with_nationality_check(player_line_checks(batch))
        decoded = stage(
            checked.select(
                "file_name",
                "line_no",
                "line",
                F.col("_reason").alias("reason"),
                *[F.col("_player")[f].alias(f) for f in PLAYER_FIELDS],
            ),
            "stream-lines",
        )
        keep("quarantine", decoded.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"))

        new = decoded.filter(F.col("reason").isNull() & has_kit_sponsor() & has_position()).drop("reason", "line")
        rows, _ = deciding_rows(with_order(earlier("rows", new), LINE_ORDER), [TEAM], METRICS)
        rows = keep("rows", rows.select(*new.columns))
        goals = new.groupBy(TEAM).agg(total_goals_agg())
        totals = keep("totals", earlier("totals", goals).groupBy(TEAM).agg(F.sum("_total_goals").alias("_total_goals")))

        touched = checked_broadcast(new.select(TEAM).distinct())
        groups = team_groups(rows.join(touched, TEAM, "left_semi"), LINE_ORDER).drop("_total_goals").join(totals, TEAM)
        ranked = attach_ranking(groups, rankings, team_col=TEAM, order="line_no", out_col="_ranking", strict=False)
        problem = F.col("_ranking").isNull()
        for missing, _ in missing_parts(F.col(TEAM), METRICS, keeper=True, total=True):
            problem = problem | missing
        records = assemble_team_record(
            ranked.withColumn("_problem", problem), F.col("_ranking"), keys_before=["_problem"], strict=False
        )
        keep("stats", to_table_rows(records, dt.datetime.now(dt.timezone.utc), keys_before=["_problem"]))

    return run


def start_team_stats_stream(
    spark: SparkSession,
    player_lines: DataFrame,
    ranking_lines: DataFrame,
    state_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream over ``player_lines`` (a streaming DataFrame with
    file_name, line_no and line). ``state_dir`` holds progress and results."""
    rankings = stage(scan_rankings(ranking_lines), "rankings")
    writer = player_lines.writeStream.foreachBatch(_process_batch(spark, rankings, state_dir)).option(
        "checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_team_stats(spark: SparkSession, state_dir: str, strict: bool = True) -> DataFrame:
    """One row per team: the row written by the team's latest batch. With
    ``strict`` a team whose latest row would fail the batch job (unranked, no
    keeper, a metric without value) fails the query."""
    rows = spark.read.parquet(f"{state_dir.rstrip('/')}/stats")
    columns = [c for c in rows.columns if c != "batch_id"]
    latest = rows.groupBy("teamName").agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id")).alias("_row")
    ).select(*[F.col("_row")[c].alias(c) for c in columns])
    if strict:
        latest = latest.filter(
            F.when(
                F.col("_problem"),
                F.raise_error(F.concat(F.lit("Team statistics incomplete for team "), F.col("teamName"))),
            ).otherwise(F.lit(True))
        )
    return latest.drop("_problem")
