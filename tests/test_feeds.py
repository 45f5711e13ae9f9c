"""Box-score extraction from a fetch log that also holds other responses."""

from __future__ import annotations

import datetime as dt
import os

from courtbase.sources import feeds
from tests.conftest import assert_same_rows, data_root


def test_other_routes_in_the_fetch_log_are_left_out(spark):
    log = spark.read.parquet(os.path.join(data_root(), "odd", "stat_feeds.parquet"))
    # Made-up responses of other routes: a schedule page, a club page and a games listing.
    at = dt.datetime(2025, 1, 1)
    other = spark.createDataFrame(
        [
            ("https://feed.example.test/v1/competitions/E/seasons/E2025/games", at, '{"data": []}'),
            ("https://feed.example.test/v1/competitions/E/seasons/E2025/clubs/ABC", at, '{"code": "ABC"}'),
            ("https://feed.example.test/v1/competitions/E/seasons/E2025/games/12/stats/extra", at, '{"local": {}}'),
        ],
        log.schema,
    )
    mixed = feeds.raw_feed_scan(log.unionByName(other))
    plain = feeds.raw_feed_scan(log)
    for extract in (feeds.extract_player_lines, feeds.extract_team_lines, feeds.extract_coaches, feeds.extract_people):
        got, want = extract(mixed), extract(plain)
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)
