"""Extraction from raw live and schedule responses. All responses here are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from courtbase.sources import feeds, responses
from courtbase.streaming import responses as arrivals

LIVE = "https://live.example.test/api"
SEASONS = "https://feed.example.test/v2/competitions/E/seasons"


def log(spark, *rows):
    """A fetch log; later rows were fetched later and bodies other than text are written as JSON."""
    rows = [(url, datetime(2025, 1, 1 + i), b if isinstance(b, str) else json.dumps(b)) for i, (url, b) in enumerate(rows)]
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, body string")


def plays(*numbers):
    return [{"NUMBEROFPLAY": n, "PLAYTYPE": "2FGM ", "PLAYER_ID": "PTGB ", "CODETEAM": " "} for n in numbers]


def url(route, game):
    return f"{LIVE}/{route}?gamecode={game}&seasoncode=E2025"


def test_plays_come_from_the_newest_whole_body_and_keep_repeats(spark):
    fetches = log(
        spark,
        (url("PlayByPlay", 1), {"FirstQuarter": plays(1)}),
        (url("PlayByPlay", 1), {"FirstQuarter": plays(1, 1), "SecondQuarter": None, "ExtraTime": plays(7)}),
        (url("PlayByPlay", 1), '{"FirstQuarter": [{"NUMBEROF'),
        (url("Points", 1), {"Rows": [{"NUM_ANOT": 1}]}),
    )
    found = responses.extract_plays(feeds.raw_feed_scan(fetches))
    rows = found.select("period", "play_number", "play_type", "person_code", "team_code", "game_code").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, "2FGM", "TGB", None, 1)] * 2 + [(5, 7, "2FGM", "TGB", None, 1)]


def test_plays_that_run_backwards_are_quarantined(spark):
    fetches = log(
        spark,
        (url("PlayByPlay", 1), {"FirstQuarter": plays(1, 2, 3), "SecondQuarter": plays(3, 2, 4)}),
        (url("PlayByPlay", 2), {"ExtraTime": plays(None, 5, None, 6)}),
    )
    rows = responses.ordered_plays(feeds.raw_feed_scan(fetches)).collect()
    assert len(rows) == 10
    apart = sorted((r.game_code, r.event_position, r.period, r.highest_before) for r in rows if r.status == "quarantined")
    assert apart == [(1, 4, 2, 3), (1, 5, 2, 3), (2, 3, 5, 5)]


def test_shots_are_cleaned_like_the_shot_table(spark):
    shot = {"NUM_ANOT": 3, "ID_PLAYER": "P1 ", "ZONE": " ", "FASTBREAK": "1", "SECOND_CHANCE": "0", "COORD_X": -5}
    fetches = log(spark, (url("Points", 1), {"Rows": [shot, shot]}), (url("Points", 2), {"Rows": []}), (url("Points", 3), {}))
    rows = responses.extract_shots(feeds.raw_feed_scan(fetches)).collect()
    assert len(rows) == 2
    r = rows[0]
    assert (r.sequence, r.person_code, r.zone, r.coord_x) == (3, "1", None, -5)
    assert (r.is_fastbreak, r.is_second_chance, r.is_points_off_turnover) == (True, False, False)


def test_spells_on_two_pages_count_once_and_club_pages_are_left_out(spark):
    person = lambda code, kind="J", club="AAA": {"type": kind, "person": {"code": code, "name": "DOE, JO"}, "club": {"code": club}}
    fetches = log(
        spark,
        (f"{SEASONS}/E2025/people?limit=2&offset=0", {"data": [person("01 "), person("02", "E")]}),
        (f"{SEASONS}/E2025/people?limit=2&offset=1", {"data": [person("01"), person("01", club="BBB"), person(" ")]}),
        (f"{SEASONS}/E2025/clubs/AAA/people", {"data": [person("03")]}),
    )
    rows = responses.extract_spells(feeds.raw_feed_scan(fetches)).collect()
    assert sorted((r.season_code, r.person_code, r.team_code) for r in rows) == [("E2025", "01", "AAA"), ("E2025", "01", "BBB")]


def test_backlog_names_what_is_missing_and_why(spark):
    stats = lambda game: f"{SEASONS}/E2025/games/{game}/stats"
    played, empty = {"local": {"players": [{}]}}, {"local": {"players": []}}
    boxes = log(spark, (stats(1), played), (stats(2), played), (stats(2), empty), (stats(3), "{"), (stats(5), played), (stats(5), "{"))
    lives = log(spark, (url("Points", 1), {"Rows": []}), (url("PlayByPlay", 1), "cut"), (url("PlayByPlay", 5), {}))
    pages = log(spark, (f"{SEASONS}/E2025/games?limit=9&offset=0", {"data": [{"gameCode": g} for g in (1, 2, 3, 4, 5, 5)]}))
    games = responses.scheduled_games(feeds.raw_feed_scan(pages))
    rows = responses.fetch_backlog(games, boxes, lives).collect()
    assert sorted((r.game_code, r.response, r.reason) for r in rows) == [
        (1, "plays", "unreadable"),
        (3, "stats", "unreadable"),
        (4, "stats", "not_fetched"),
        (5, "shots", "not_fetched"),
    ]


@pytest.mark.parametrize("extract", [responses.extract_plays, responses.extract_shots, responses.extract_spells, responses.ordered_plays])
def test_an_empty_log_gives_no_rows(spark, extract):
    assert extract(feeds.raw_feed_scan(log(spark).limit(0))).count() == 0


def test_many_small_files_are_taken_in_as_one_batch(spark, tmp_path):
    """Twenty made-up responses, one file each."""
    rows = [(f"https://x/api/Points?gamecode={i}&seasoncode=E2025", datetime(2026, 1, 1), "{}") for i in range(20)]
    source, store = str(tmp_path / "log.parquet"), str(tmp_path / "store")
    spark.createDataFrame(rows, "url string, fetched_at timestamp, body string").repartition(20).write.parquet(source)
    states = arrivals.ingest_responses(spark, [arrivals.table_stream(spark, source)], store, str(tmp_path / "checkpoint"))
    assert states.where("status = 'current'").count() == 20
    assert spark.read.parquet(f"{store}/log").select("batch").distinct().count() == 1
