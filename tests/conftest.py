import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from squadstats.schemas import PLAYER_FIELDS, PLAYER_SCHEMA
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("squadstats-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="squadstats-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_folder():
    return tempfile.mkdtemp(prefix="squadstats-case-")


# A plain player with every metric present; tests override single fields.
DEFAULT_PLAYER = {
    "nationality": "Team A",
    "fifaRanking": 7,
    "nationalTeamKitSponsor": "Kit",
    "position": "MF",
    "nationalTeamJerseyNumber": 10,
    "playerDob": "Jan 1, 2000",
    "club": "Club",
    "playerName": "P",
    "appearances": "1",
    "goalsScored": "1",
    "assistsProvided": "1",
    "dribblesPerNinety": "1.00",
    "interceptionsPerNinety": "1.00",
    "tacklesPerNinety": "1.00",
    "totalDuelsWonPerNinety": "1.00",
    "savePercentage": "-",
    "cleanSheets": "-",
    "brandSponsorAndUsed": "Boot",
}

PLAYERS_TABLE_SCHEMA = T.StructType([T.StructField("row_ord", T.LongType(), False), *PLAYER_SCHEMA.fields])


def make_players(spark, rows):
    """Player table rows from partial dicts, numbered in list order."""
    full = []
    for i, r in enumerate(rows):
        record = dict(DEFAULT_PLAYER)
        record.setdefault("playerName", f"P{i}")
        record["playerName"] = f"P{i}"
        record.update(r)
        full.append((i, *[record[f] for f in PLAYER_FIELDS]))
    return spark.createDataFrame(full, PLAYERS_TABLE_SCHEMA)


def make_rankings(spark, entries):
    """Ranking table from (teamName, fifaRanking) pairs, numbered from 1."""
    return spark.createDataFrame(
        [(i + 1, name, rank) for i, (name, rank) in enumerate(entries)],
        "rank_line bigint, teamName string, fifaRanking int",
    )
