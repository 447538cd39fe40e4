"""Row checks of the batch job: the nationality guard and the two filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NATIONALITY_MESSAGE = "Player nationality name cannot be null or empty"


def guard(bad: Column, message: Column | str, keep: Column | None = None) -> Column:
    """Filter condition: raise on a bad row, else apply ``keep``.

    Written as one filter so that the optimizer can neither prune the check
    nor run a later filter before it.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(bad, F.raise_error(msg)).otherwise(keep if keep is not None else F.lit(True))


def empty_nationality(col: str = "nationality") -> Column:
    return F.col(col).isNull() | (F.col(col) == "")


def validate_players(players: DataFrame) -> DataFrame:
    """All rows unchanged; fails on a null or empty nationality (' ' passes)."""
    return players.filter(guard(empty_nationality(), NATIONALITY_MESSAGE))


def has_kit_sponsor() -> Column:
    return F.col("nationalTeamKitSponsor") != ""


def has_position() -> Column:
    return F.col("position") != ""


def filter_kit_sponsor(players: DataFrame) -> DataFrame:
    """Drops rows whose kit sponsor is exactly empty."""
    return players.filter(has_kit_sponsor())


def filter_position(players: DataFrame) -> DataFrame:
    """Drops rows whose position is exactly empty."""
    return players.filter(has_position())


def eligible_players(players: DataFrame) -> DataFrame:
    """The batch job's row checks in order: the nationality guard on every row,
    then the sponsor and position filters."""
    keep = has_kit_sponsor() & has_position()
    return players.filter(guard(empty_nationality(), NATIONALITY_MESSAGE, keep))
