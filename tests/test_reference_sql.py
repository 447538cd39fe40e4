"""Each job with reference SQL gives the same rows as DuckDB on the stored tables."""

import math
import os

import duckdb
import pytest

from squadstats import jobs
from squadstats.reference_sql import available, reference_sql

TABLES = ["players", "team_rankings", "player_lines", "ranking_lines", "team_files"]


def normalise(value):
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    return value


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    return names, [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    names, expected = duckdb_rows(path, reference_sql(name))
    df = getattr(jobs, name)(spark, path)
    assert df.columns == names
    got = sorted((normalise(r) for r in df.collect()), key=repr)
    want = sorted((normalise(r) for r in expected), key=repr)
    assert got == want
