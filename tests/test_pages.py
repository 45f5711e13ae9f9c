"""Seasons, clubs and squads from raw pages, and taking in responses, against plain Python over the same bodies."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from datetime import datetime

import pytest

from courtbase.plans import jobs
from courtbase.sources import feeds, pages
from courtbase.streaming import responses
from tests.conftest import data_root

LOG = "url string, fetched_at timestamp, body string"


def parsed(body, kinds):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, kinds) else None


def newest(rows, kinds=dict):
    """Per URL the newest body that is one whole JSON value."""
    found = {}
    for r in sorted(rows, key=lambda r: r.fetched_at):
        value = parsed(r.body, kinds)
        if value is not None:
            found[r.url] = r.fetched_at, value
    return found


def clubs_of(rows):
    found = {}
    for url, (_, body) in sorted(newest(rows).items()):
        if m := re.search("/seasons/([^/]+)/clubs$", url):
            for e in body["data"]:
                if e.get("code"):
                    found.setdefault((m[1], e["code"]), e)
    return found


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def log(spark, folder):
    return spark.read.parquet(f"{folder}/schedule_feeds.parquet").collect()


def test_clubs(spark, folder, log):
    expected = {}
    for key, e in clubs_of(log).items():
        country, images = e.get("country") or {}, e.get("images") or {}
        expected[key] = (
            e.get("name"), e.get("abbreviatedName"), e.get("tvCode"), e.get("clubPermanentName"), e.get("clubPermanentAlias"),
            country.get("code"), country.get("name"), e.get("isVirtual"), images.get("crest"),
        )
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.extract_clubs(spark, folder).collect()} == expected


def test_squads(spark, folder, log):
    clubs, expected = clubs_of(log), []
    for url, (_, body) in newest(log, list).items():
        m = re.search("/seasons/([^/]+)/clubs/([^/]+)/people$", url)
        for e in body if m else []:
            if e["type"] == "J":
                listed = [s for s, c in clubs if c == m[2] and s[0] == m[1][0] and s <= m[1]]
                code, dorsal = ((e.get("person") or {}).get("code") or "").strip(), (e.get("dorsal") or "").strip()
                expected.append((
                    m[1], m[2], clubs[max(listed), m[2]]["name"] if listed else None, code, (e.get("person") or {}).get("name"),
                    e.get("positionName"), dorsal or None, (e.get("endDate") or "")[:10] or None, code != "",
                ))
    assert Counter(map(tuple, jobs.extract_squads(spark, folder).collect())) == Counter(expected)


def test_seasons(spark, folder, log):
    seasons, held, games, unread = {}, {}, {}, Counter()
    read = newest(log)
    for url, (at, body) in sorted(read.items(), key=lambda x: (x[1][0], x[0])):
        if re.search("/competitions/[^/]+/seasons$", url):
            seasons |= {e["code"]: e for e in body["data"]}
        if m := re.search(r"/seasons/([^/]+)/games\?limit=\d+&offset=(\d+)", url):
            games.setdefault(m[1], set()).update(e["gameCode"] for e in body["data"])
            held.setdefault(m[1], set()).update(range(int(m[2]), int(m[2]) + len(body["data"])))
    for url in {r.url for r in log} - set(read):
        if m := re.search(r"/seasons/([^/]+)/games\?", url):
            unread[m[1]] += 1
    expected = {
        code: (
            e["competitionCode"], e["name"], e.get("alias"), e["year"], e.get("startDate"), e.get("endDate"),
            len(games[code]) if code in games else None,
            len(set(range(max(held[code], default=-1) + 1)) - held[code]) if code in games else None, unread[code],
        )
        for code, e in seasons.items()
    }
    assert {r.season_code: tuple(r)[1:] for r in jobs.extract_seasons(spark, folder).collect()} == expected


def test_missing_pages_are_counted(spark):
    # Made-up schedule pages of 51 games, the second of three never fetched, and one that was cut off.
    page = lambda offset, n: json.dumps({"data": [{"gameCode": offset + i} for i in range(n)]})
    url = "http://a.example/v2/competitions/E/seasons/{}/games?limit=50&offset={}"
    rows = [(url.format("E1", o), datetime(2025, 1, 1), page(o, n)) for o, n in ((0, 51), (100, 51))]
    rows += [(url.format("E2", 0), datetime(2025, 1, 1), page(0, 3)[:-1]), (url.format("E3", 0), datetime(2025, 1, 1), '{"data": []}')]
    found = {r[0]: tuple(r)[1:] for r in pages.schedule_coverage(spark.createDataFrame(rows, LOG)).collect()}
    assert found == {"E1": (102, 49, 0), "E2": (None, None, 1), "E3": (0, 0, 0)}


def test_only_one_whole_value_is_readable(spark):
    bodies = ['{"a":1}', ' {"a":[1,2]} \n', '[{"a":1}]', '{"a":1},"b":{"c":2}', '{"a":1},{"b":2}', '{"a":1}{"b":2}', '{"a":', '{"a":1}]', "", None, "3", "null"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = df.select(feeds.readable("body"), feeds.readable("body", feeds.LIST)).collect()
    assert [tuple(r) for r in found] == [(i < 2, i == 2) for i in range(len(bodies))]


def test_every_response_is_taken_in(spark, folder):
    rows = [r for log in ("stat_feeds", "schedule_feeds", "live_feeds") for r in spark.read.parquet(f"{folder}/{log}.parquet").collect()]
    current = {url: at for url, (at, _) in newest(rows, (dict, list)).items()}
    expected = {}
    for r in rows:
        readable = parsed(r.body, (dict, list)) is not None
        expected[r.url, r.fetched_at] = "unreadable" if not readable else "current" if current[r.url] == r.fetched_at else "superseded"
    found = jobs.ingest_responses(spark, folder).collect()
    assert {(r.url, r.fetched_at): r.status for r in found} == expected and len(found) == len(expected)
    assert {r.kind for r in found} == {"plays", "shots", "stats", "squad", "seasons", "clubs", "games", "people"}
    for r in found:
        assert r.season_code == next(iter(re.findall("(?:/seasons/|seasoncode=)([^/?&]+)", r.url)), None)


def test_rerun_takes_in_new_files_only(spark, tmp_path):
    folder, store, checkpoint = tmp_path / "files", str(tmp_path / "store"), str(tmp_path / "checkpoint")
    folder.mkdir()

    def land(name, url, at, body, cut=0):
        text = json.dumps({"url": url, "fetched_at": at, "body": body})
        (folder / name).write_text(text[: len(text) - cut])

    def take_in():
        return responses.ingest_responses(spark, [responses.envelope_stream(spark, str(folder), 2)], store, checkpoint).collect()

    url = "http://a.example/v2/competitions/E/seasons/E2024/clubs"
    land("1.json", url, 100.5, {"data": []})
    land("2.json", url, 50.0, {"data": [1]})
    land("3.json", url, 200.0, {"data": [2]}, cut=4)
    first = take_in()
    assert sorted((r.status, r.kind) for r in first) == [("current", "clubs"), ("superseded", "clubs"), ("unreadable", "other")]
    written = sorted(p for p in (tmp_path / "store").rglob("*.parquet"))
    assert sorted(map(tuple, take_in())) == sorted(map(tuple, first))
    assert sorted(p for p in (tmp_path / "store").rglob("*.parquet")) == written
    land("4.json", url, 100.5, {"data": []})
    land("5.json", url, 300.0, {"data": [3]})
    states = {r.fetched_at.timestamp(): r.status for r in take_in() if r.kind == "clubs"}
    assert states == {50.0: "superseded", 100.5: "superseded", 300.0: "current"}
    log = spark.read.parquet(f"{store}/log").agg({"responses": "sum", "unreadable": "sum"}).first()
    assert sorted(log) == [1, 4]
