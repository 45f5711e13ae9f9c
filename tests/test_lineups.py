"""Lineup ratings against a fold in plain Python over the same plays."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from courtbase.operators import lineups
from courtbase.plans import jobs
from courtbase.warehouse import Warehouse
from tests import rows
from tests.conftest import data_root

PLAYS = "season_code string, game_code bigint, play_number bigint, play_type string, team_code string, person_code string"


def rated(games, starters, plays):
    """Totals per (season, club, lineup); ``starters`` per (season, game, is_home) and ``plays`` per (season, game)."""
    found = defaultdict(lambda: [set(), 0, 0, 0])
    for g in games:
        clubs = g.home_team_code, g.away_team_code
        court = {club: set(starters[g.season_code, g.game_code, club == clubs[0]]) for club in clubs}
        for p in sorted(plays[g.season_code, g.game_code], key=lambda p: p.play_number):
            if p.play_type in ("IN", "OUT"):
                if p.team_code in court and p.person_code is not None:
                    (court[p.team_code].add if p.play_type == "IN" else court[p.team_code].discard)(p.person_code)
                continue
            points = {"2FGM": 2, "3FGM": 3, "FTM": 1}.get(p.play_type, 0)
            for own, other in (clubs, clubs[::-1]):
                if len(court[own]) == 5:
                    entry = found[g.season_code, own, "-".join(sorted(court[own]))]
                    entry[0].add(g.game_code)
                    entry[1] += 1
                    entry[2] += points * (p.team_code == own)
                    entry[3] += points * (p.team_code == other)
    return {key: (len(played), n, own, other, own - other) for key, (played, n, own, other) in found.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ratings_equal_a_fold_over_the_plays(spark, name):
    folder = os.path.join(data_root(), name)
    wh = Warehouse(spark, folder)
    starters, plays = defaultdict(set), defaultdict(list)
    for r in wh.lines.where("is_starter").collect():
        starters[r.season_code, r.game_code, r.is_home].add(r.person_code)
    for p in wh.plays.collect():
        plays[p.season_code, p.game_code].append(p)
    safe = {(r.season_code, r.game_code) for r in wh.game_completeness.where("played AND has_play_by_play AND lineup_safe").collect()}

    def counted(g):
        key = g.season_code, g.game_code
        once = max(Counter(p.play_number for p in plays[key]).values(), default=0) == 1
        return key in safe and once and all(len(starters[*key, home]) == 5 for home in (True, False))

    expected = rated([g for g in wh.games.collect() if counted(g)], starters, plays)
    assert expected and {tuple(r)[:3]: tuple(r)[3:] for r in jobs.lineup_ratings(spark, folder).collect()} == expected


def test_stints_cover_the_game_and_left_out_games_have_a_reason(spark):
    # Made-up substitutions: one that changes nothing, one without a person, and two of the visitors.
    five = {"AAA": list("abcde"), "BBB": list("vwxyz")}
    lines = rows.lines(spark, [rows.line("E1", g, p, t, t == "AAA") for g in (1, 2) for t, ps in five.items() for p in ps if (g, p) != (2, "e")])
    started = lineups.starters(lines.selectExpr("*", "true AS is_starter"))
    plays = [(3, "IN", "AAA", "a"), (4, "OUT", "AAA", None), (6, "OUT", "BBB", "v"), (7, "IN", "BBB", "u"), (9, "2FGM", "AAA", "a")]
    plays = spark.createDataFrame([("E1", 1, *p) for p in plays], PLAYS)
    found = lineups.stints(rows.games(spark, [rows.game("E1", 1)]), started, plays).orderBy("team_code", "stint").collect()
    assert [(r.team_code, r.from_play, r.to_play, r.lineup) for r in found] == [
        ("AAA", None, 3, "a-b-c-d-e"), ("AAA", 3, 4, "a-b-c-d-e"), ("AAA", 4, None, "a-b-c-d-e"),
        ("BBB", None, 6, "v-w-x-y-z"), ("BBB", 6, 7, "w-x-y-z"), ("BBB", 7, None, "u-w-x-y-z"),
    ]
    flags = [(1, True, True, True), (2, True, True, True), (3, True, False, True), (4, True, True, False), (5, False, False, True)]
    complete = spark.createDataFrame([("E1", *f) for f in flags], "season_code string, game_code bigint, played boolean, has_play_by_play boolean, lineup_safe boolean")
    reasons = {r.game_code: r.reason for r in lineups.game_status(complete, plays, started).collect()}
    assert reasons == {1: None, 2: "not five starters on each side", 3: "no plays", 4: "overlapping periods"}
    twice = lineups.game_status(complete, plays.union(plays.limit(1)), started).where("game_code = 1").first()
    assert twice.reason == "repeated play number"
