"""Sketch-based aggregates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from courtbase.operators import approx
from courtbase.warehouse import Warehouse
from tests.conftest import data_root


def test_minute_quartiles_are_within_one_percent_in_rank(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "sf0.01"))
    got = {(r.season_code, r.position_name): r for r in approx.approx_minutes_quantiles(wh.lines, wh.players).collect()}
    on = (
        wh.lines.where(F.col("seconds_played") > 0)
        .join(wh.players.select("person_code", "position_name"), "person_code", "left")
        .select("season_code", F.coalesce("position_name", F.lit("Unknown")).alias("pos"),
                (F.col("seconds_played") / 60.0).alias("m"))
        .toPandas()
    )
    for (season, pos), grp in on.groupby(["season_code", "pos"]):
        values = sorted(grp["m"])
        n = len(values)
        row = got[(season, pos)]
        assert row.lines == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (season, pos, q)


def test_distinct_players_within_five_percent(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "sf0.01"))
    got = approx.approx_distinct_players(wh.plays).toPandas()
    p = wh.plays.where(F.col("person_code").isNotNull() & F.col("team_code").isNotNull())
    exact = p.groupBy("season_code", "team_code").agg(
        F.count(F.lit(1)).alias("plays_exact"), F.count_distinct("person_code").alias("players_exact")
    ).toPandas()
    m = pd.merge(got, exact, on=["season_code", "team_code"], how="outer")
    assert len(m) == len(got) == len(exact)
    assert (m["plays"] == m["plays_exact"]).all()
    assert ((m["players"] - m["players_exact"]).abs() <= 0.05 * m["players_exact"] + 1).all()
