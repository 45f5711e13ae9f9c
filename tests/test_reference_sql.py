"""Each job against its reference SQL statement, run on DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from courtbase.plans import jobs
from courtbase.reference_sql import statements
from tests.conftest import assert_same_rows, data_root

SOURCE_TABLES = [
    "teams", "players", "games", "box_players", "box_teams", "shots", "plays",
    "spells", "announced", "nba_lines", "correction_lines", "stat_feeds",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(statements()))
def test_matches_reference_sql(spark, name, folder):
    sf_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, sf_dir)
    con = duck(sf_dir)
    rel = con.sql(statements()[name])
    expected = rel.fetchall()
    assert [c.lower() for c in rel.columns] == df.columns, f"columns {df.columns} != {rel.columns}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, df.columns)
