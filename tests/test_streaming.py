"""Streaming jobs replayed from a landing folder agree with the same logic run as a batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from courtbase.sources import feeds
from courtbase.sources.live import clean_plays, play_points
from courtbase.sources.schedule import distinct_games
from courtbase.streaming import feeds as feed_stream
from tests.conftest import assert_same_rows, data_root


def land(df, ts, landing, slices):
    """Write ``df`` into ``landing`` as ``slices`` files in arrival order; return the slice writer."""
    lo, hi = df.agg(F.min(ts).cast("double"), F.max(ts).cast("double")).collect()[0]
    width = max((hi - lo) / slices, 1e-9)
    sliced = df.withColumn("_s", F.least(F.floor((F.col(ts).cast("double") - lo) / width), F.lit(slices - 1)))

    def write(i):
        sliced.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(landing)

    return write


@pytest.fixture(scope="module")
def tables(spark):
    d = os.path.join(data_root(), "odd")
    return spark.read.parquet(f"{d}/plays.parquet"), distinct_games(spark.read.parquet(f"{d}/games.parquet")), d


def batch_scores(plays, games):
    p = clean_plays(plays).join(games.select("season_code", "game_code", "home_team_code", "away_team_code"),
                                ["season_code", "game_code"], "left")
    return p.groupBy("season_code", "game_code").agg(
        F.sum(F.when(F.col("team_code") == F.col("home_team_code"), play_points()).otherwise(0)).cast("bigint"),
        F.sum(F.when(F.col("team_code") == F.col("away_team_code"), play_points()).otherwise(0)).cast("bigint"),
        F.count(F.lit(1)),
        F.max("received_at"),
    )


def test_feed_upsert_equals_extracting_the_whole_log(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.01")
    log = spark.read.parquet(f"{d}/stat_feeds.parquet")
    landing = str(tmp_path / "landing")
    write = land(log, "fetched_at", landing, 5)
    for i in range(5):
        write(i)
    # Made-up late arrivals: a newer fetch cut off mid-text, and an older fetch of one game
    # carrying another game's body, delivered after everything else.
    urls = log.select("url").distinct().orderBy("url").limit(2).collect()
    first, second = urls[0].url, urls[1].url
    cut = log.where(F.col("url") == first).select(
        "url", (F.col("fetched_at") + F.expr("INTERVAL 1 DAY")).alias("fetched_at"), F.substring("body", 1, 200).alias("body")
    ).limit(1)
    stale = log.where(F.col("url") == second).select(
        F.lit(first).alias("url"), F.to_timestamp(F.lit("2000-01-01 00:00:00")).alias("fetched_at"), "body"
    ).limit(1)
    late = cut.unionByName(stale)
    late.coalesce(1).write.mode("append").parquet(landing)
    got = feed_stream.feed_upsert(spark, landing, str(tmp_path / "store"), str(tmp_path / "ckpt"))
    whole = log.unionByName(late)
    expected = feeds.extract_player_lines(feeds.raw_feed_scan(whole)).select(*feed_stream.LINE_COLUMNS)
    plain = feeds.extract_player_lines(feeds.raw_feed_scan(log)).select(*feed_stream.LINE_COLUMNS)
    assert_same_rows([tuple(r) for r in expected.collect()], [tuple(r) for r in plain.collect()], got.columns)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns)
