"""Team records as one compact JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadstats.schemas import TEAM_COLUMNS


def team_json(team_records: DataFrame) -> DataFrame:
    """``(teamName, json)``: the whole record as compact JSON, fields in record
    order, empty lists as ``[]``, nulls kept, non-ASCII written as is."""
    record = F.struct(*[F.col(c) for c in TEAM_COLUMNS])
    return team_records.select(
        "teamName", F.to_json(record, {"ignoreNullFields": "false"}).alias("json")
    )


def export_team_json(team_records: DataFrame, path: str) -> DataFrame:
    """Writes the JSON lines as a text folder at ``path`` and returns them."""
    lines = team_json(team_records)
    lines.select("json").write.text(path)
    return lines
