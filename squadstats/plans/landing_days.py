"""Team statistics kept by landing day, where a later run replaces whole days.

Statistics and quarantined lines are two tables partitioned by ``landing_day``.
A run writes its days to a fresh folder and then points each day's partition
there. Running it again gives the same tables, also after a run that was stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadstats.operators.small_tables import checked_broadcast
from squadstats.plans.batch_job import QUARANTINE_COLUMNS, daily_rows, landing_day
from squadstats.schemas import PLAYER_FIELDS, stats_table_schema
from squadstats.sinks.stats_table import PARTITION_COLUMN, empty_folder, fresh_folder
from squadstats.sources.json_lines import player_line_checks, with_nationality_check

DAY = "landing_day"


def create_landing_day_tables(spark: SparkSession, table: str, quarantine: str, location: str) -> None:
    """Creates the two empty tables in folders below ``location``."""
    stats = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in stats_table_schema() if f.name != PARTITION_COLUMN
    )
    for name, columns in ((table, stats), (quarantine, "file_name string, line_no bigint, line string, reason string")):
        spark.sql(
            f"CREATE TABLE {name} ({columns}, {DAY} date) USING parquet "
            f"PARTITIONED BY ({DAY}) LOCATION '{location}/{name}'"
        )


def _publish_day(spark: SparkSession, table: str, day: dt.date, folder: str) -> None:
    """Makes ``folder`` the content of one day's partition, with one catalog call."""
    partition = f"PARTITION ({DAY} = DATE '{day}')"
    if spark.sql(f"SHOW PARTITIONS {table} {partition}").isEmpty():
        spark.sql(f"ALTER TABLE {table} ADD {partition} LOCATION '{folder}'")
    else:
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}'")


def _replace_days(spark: SparkSession, rows: DataFrame, table: str, emptied: DataFrame | None = None) -> None:
    """Puts ``rows`` in the place of their days' earlier ones; days of ``emptied`` without any lose theirs."""
    folder = fresh_folder(spark, table)
    rows.write.partitionBy(DAY).parquet(folder)
    days = {day for (day,) in spark.read.schema(rows.schema).parquet(folder).select(DAY).distinct().collect()}
    for day in days:
        _publish_day(spark, table, day, f"{folder}/{DAY}={day}")
    without = {day for (day,) in emptied.collect()} - days if emptied is not None else set()
    nothing = empty_folder(spark, table) if without else None
    for day in without:
        _publish_day(spark, table, day, nothing)


def load_landing_days(
    spark: SparkSession,
    player_lines: DataFrame,
    ranking_lines: DataFrame,
    table: str,
    quarantine: str,
    report_path: str,
    ingestion_time: dt.datetime | str | None = None,
    unknown_keys: str = "fail",
) -> None:
    """Computes every landing day of ``player_lines`` and replaces it in both tables.

    Days that fail are added to ``report_path`` and stay as they were. With
    ``unknown_keys="ignore"``, lines may hold more fields than a player record has.
    """
    rows, failed_days, bad_lines = daily_rows(spark, player_lines, ranking_lines, ingestion_time, unknown_keys)
    computed = player_lines.select(landing_day().alias(DAY)).filter(F.col(DAY).isNotNull()).distinct()
    good_days = computed.join(failed_days, DAY, "left_anti")
    _replace_days(spark, bad_lines.select(*QUARANTINE_COLUMNS, DAY), quarantine, good_days)
    _replace_days(spark, rows, table)
    failed_days.write.mode("append").parquet(report_path)


def reload_late_days(
    spark: SparkSession,
    player_lines: DataFrame,
    ranking_lines: DataFrame,
    loaded_until: dt.datetime,
    table: str,
    quarantine: str,
    report_path: str,
    ingestion_time: dt.datetime | str | None = None,
) -> None:
    """Loads anew, from all their lines, the landing days with lines that came after ``loaded_until``.

    Lines are only ever added, so a day that had rows or bad lines still has some.
    """
    dated = player_lines.withColumn(DAY, landing_day())
    late = checked_broadcast(dated.filter(F.col("ingest_time") > F.lit(loaded_until)).select(DAY).distinct())
    lines = dated.join(late, DAY, "left_semi").select(*player_lines.columns)
    load_landing_days(spark, lines, ranking_lines, table, quarantine, report_path, ingestion_time)


def may_have_more_fields(line: str = "line") -> Column:
    """False for lines that can't hold all fields of a player record and another one:
    each field has a colon, and these have too few."""
    colons = F.length(line) - F.length(F.replace(F.col(line), F.lit(":"), F.lit("")))
    return colons > len(PLAYER_FIELDS)


def replay_quarantine(
    spark: SparkSession,
    player_lines: DataFrame,
    ranking_lines: DataFrame,
    table: str,
    quarantine: str,
    report_path: str,
    ingestion_time: dt.datetime | str | None = None,
) -> None:
    """Recovers bad lines whose only fault is fields that the provider has added.

    The landing days they belong to are loaded anew from all their lines, with
    unknown fields ignored. Lines that are still bad stay in quarantine. A day
    that fails keeps its earlier rows and quarantine and is added to
    ``report_path``; days without a recovered line are left alone.
    """
    dated = player_lines.withColumn(DAY, landing_day())
    extended = player_line_checks(dated.filter(may_have_more_fields())).filter(F.col("_reason") == "unknown_key").select(*dated.columns)
    tolerated = with_nationality_check(player_line_checks(extended, unknown_keys="ignore"))
    recovered = checked_broadcast(tolerated.filter(F.col("_reason").isNull()).select(DAY).distinct())
    lines = dated.join(recovered, DAY, "left_semi").select(*player_lines.columns)
    load_landing_days(spark, lines, ranking_lines, table, quarantine, report_path, ingestion_time, unknown_keys="ignore")
