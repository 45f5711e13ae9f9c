"""Standings, strength, zones, kept form and links to the other league, against plain Python."""

from __future__ import annotations

import os
import random
import re
import unicodedata
from collections import Counter, defaultdict
from statistics import median, quantiles

import pytest

from courtbase.operators import conversion, court, linking, standings
from courtbase.plans import jobs
from courtbase.warehouse import Warehouse
from tests import rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def counted(games):
    return [g for g in games if g.played and None not in (g.home_score, g.away_score) and g.home_team_code != g.away_team_code]


def test_standings(spark, folder):
    seasons = defaultdict(list)
    for g in counted(Warehouse(spark, folder).games.collect()):
        seasons[g.season_code].append(g)
    expected = {}
    for season, games in seasons.items():
        table = {club: [0] * 5 for g in games for club in (g.home_team_code, g.away_team_code)}
        for played in sorted({g.round for g in games}):
            for g in games:
                if g.round == played:
                    for club, own, other in ((g.home_team_code, g.home_score, g.away_score), (g.away_team_code, g.away_score, g.home_score)):
                        table[club] = [a + b for a, b in zip(table[club], (1, own > other, own < other, own, other), strict=True)]
            order = sorted(table, key=lambda c: (-table[c][1], table[c][4] - table[c][3], -table[c][3], c))
            expected |= {(season, played, club): (place, *table[club]) for place, club in enumerate(order, 1)}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.round_standings(spark, folder).collect()} == expected


def test_strength_solves_its_own_equations(spark, folder):
    found = {(r.season_code, r.team_code): r for r in jobs.team_strength(spark, folder).collect()}
    margins, opponents = defaultdict(list), defaultdict(list)
    for g in counted(Warehouse(spark, folder).games.collect()):
        home, away = (g.season_code, g.home_team_code), (g.season_code, g.away_team_code)
        for own, other, margin in ((home, away, g.home_score - g.away_score), (away, home, g.away_score - g.home_score)):
            margins[own].append(margin)
            opponents[own].append(other)
    assert set(found) == set(margins)
    for key, r in found.items():
        assert r.games == len(margins[key])
        assert r.average_margin == pytest.approx(sum(margins[key]) / r.games)
        assert r.schedule_strength == pytest.approx(sum(found[o].rating for o in opponents[key]) / r.games, abs=1e-7)
        assert r.rating == pytest.approx(r.average_margin + r.schedule_strength)
    left = set(found)
    while left:
        group, reached = set(), {left.pop()}
        while reached:
            group |= reached
            reached = {o for key in reached for o in opponents[key]} - group
        left -= group
        assert sum(found[key].rating for key in group) == pytest.approx(0, abs=1e-6)


def test_two_clubs_that_met_once(spark):
    found = standings.team_strength(rows.games(spark, [rows.game("E1", 1, home_score=80, away_score=70)])).collect()
    assert {r.team_code: round(r.rating, 9) for r in found} == {"AAA": 5.0, "BBB": -5.0}


def test_regions(spark):
    places = {
        (0, 1243): "backcourt", (75, 100): "restricted_area", (75, 101): "paint", (245, 422): "paint", (246, 422): "mid_range",
        (661, 141): "corner_3", (-661, 142): "above_break_3", (660, 141): "mid_range", (0, 676): "above_break_3", (0, 675): "mid_range",
    }
    shots = [(z, "2FGA", x, y) for z, (x, y) in zip("ABCDEFGHIJ", places, strict=True)] + [("Q", "3FGM", 0, 0), (None, "2FGM", 0, 0), ("A", "FTM", 0, 0)]
    found = {r.zone: r for r in court.zone_geometry(spark.createDataFrame(shots, "zone string, action_id string, coord_x bigint, coord_y bigint")).collect()}
    assert {z: found[z].region for z in "ABCDEFGHIJ"} == dict(zip("ABCDEFGHIJ", places.values(), strict=True))
    assert (found["A"].disagree_share, found["D"].disagree_share, found["Q"].expected_region, found["Q"].disagree_share) == (1.0, 1.0, None, None)


def test_zone_shares(spark, folder):
    shots = Warehouse(spark, folder).shots.where("zone IS NOT NULL AND action_id IN ('2FGA', '2FGM', '3FGA', '3FGM')").collect()
    expected = {"A": "restricted_area", "B": "paint", "F": "corner_3", "J": "backcourt"} | dict.fromkeys("CDE", "mid_range") | dict.fromkeys("GHI", "above_break_3")
    def region(s):
        x, y, d = s.coord_x, s.coord_y, (s.coord_x**2 + s.coord_y**2) ** 0.5
        tests = [y > 1242.5, d <= 125, abs(x) <= 245 and y <= 422.5, abs(x) > 660 and y <= 141.5, d > 675, True]
        return ["backcourt", "restricted_area", "paint", "corner_3", "above_break_3", "mid_range"][tests.index(True)]
    zones = defaultdict(Counter)
    for s in shots:
        zones[s.zone][region(s)] += 1
    for r in jobs.zone_geometry(spark, folder).collect():
        n = sum(zones[r.zone].values())
        assert (r.attempts, r.region_share) == (n, max(zones[r.zone].values()) / n) and zones[r.zone][r.region] == r.region_share * n
        assert r.disagree_share == (n - zones[r.zone][expected[r.zone]]) / n


FORM = "season_code string, person_code string, team_code string, games_played bigint, classic_per_game double, minutes_per_game double"


def test_intervals_are_those_of_drawn_samples(spark):
    draw = random.Random(8)
    kept = {n: [round(draw.gauss(0.9, 0.3), 3) for _ in range(n)] for n in (20, 35, 19)}
    moves = {20: ("U2023", "X", "E2024", "Y"), 35: ("E2023", "X", "E2024", "X"), 19: ("E2023", "X", "U2024", "X")}
    form = []
    for n, (before, a, after, b) in moves.items():
        for i, ratio in enumerate(kept[n]):
            form += [(before, f"{n}-{i}", a, 10, 10.0, 20.0), (after, f"{n}-{i}", b, 12, 10 * ratio, 16.0 if i % 2 else 15.9)]
    form += [("E2023", "few", "X", 9, 1.0, 1.0), ("E2024", "few", "X", 30, 1.0, 1.0), ("E2022", "gap", "X", 30, 1.0, 1.0), ("E2024", "gap", "X", 30, 1.0, 1.0)]
    found = {(r.move, r.minutes): r for r in conversion.move_conversion(spark.createDataFrame(form, FORM)).collect()}
    assert len(found) == 12 and found["changed_club", "all"][2:] == (0, None, None, None)
    for n, move in ((20, "up"), (35, "stayed"), (19, "down")):
        r = found[move, "all"]
        assert (r.players, r.median_ratio) == (n, pytest.approx(median(kept[n])))
        assert found[move, "kept"].players == n // 2 and found[move, "lost"].players == n - n // 2
        if n < 20:
            assert r.low is None and r.high is None
            continue
        points = quantiles([median(draw.choices(kept[n], k=n)) for _ in range(20_000)], n=100)
        assert points[0] <= r.low <= points[4] and points[94] <= r.high <= points[98]


def letters(name):
    before, comma, after = name.partition(",")
    turned = f"{after} {before}" if comma else name
    return re.sub("[^A-Z]", "", unicodedata.normalize("NFKD", turned).upper())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected_links(players, lines):
    near = {}
    for i, p in enumerate(players):
        for j, x in enumerate(lines):
            a, b = letters(p), letters(x)
            if a and b and abs(len(a) - len(b)) * 10 <= min(len(a), len(b)) and 10 * (d := distance(a, b)) <= min(len(a), len(b)):
                near[i, j] = d
    found = {}
    for i in {i for i, _ in near}:
        best = min(d for (k, _), d in near.items() if k == i)
        there = [j for (k, j), d in near.items() if k == i and d == best]
        alone = len(there) == 1 and sum(j == there[0] and d <= best for (_, j), d in near.items()) == 1
        found[i] = ("linked", best, lines[there[0]]) if alone else ("ambiguous", best, None)
    return found


def test_links(spark):
    # Made-up names: accents, hyphens, surnames of two words, typing errors, shared names, and two players as near to one line.
    players = ["KORVEĆ-BELL, TEO", "DE LA CRUZ, JUAN MARTIN", "Smith, John", "SMITH, JOHN", "JANKOWSKI, ALEXANDER B", "ANDERSSON, CHRISTOPHER", "LI, BO", "", "ANDERSON, KRISTOPHER", "ŠARIĆ, DARIO", "Þ"]
    lines = ["Teo Korvec Bell", "Juan Martín Delacruz", "John Smith", "Aleksander Jankovski B", "Christopher Anderson", "Bo Li", "Bo Lo", "Dario Saric", "Dario Šarić", "", "ß"]
    rosters = rows.rosters(spark, [rows.roster("E1", "AAA", str(i), n) for i, n in enumerate(players)])
    external = spark.createDataFrame([(n, "T", 1) for n in lines] * 2, "player_name string, team_abbreviation string, gp int")
    found = {int(r.person_code): (r.status, r.distance, r.external_name) for r in linking.link_external_players(rosters, external).collect()}
    assert found == expected_links(players, lines)
    assert found[0] == ("linked", 0, "Teo Korvec Bell") and {s for s, *_ in found.values()} == {"linked", "ambiguous"}


def test_links_in_the_tables(spark, folder):
    wh = Warehouse(spark, folder)
    players = wh.rosters.collect()
    lines = wh.source("nba_lines").distinct().collect()
    expected = expected_links([p.player_name for p in players], [x.player_name for x in lines])
    keyed = Counter((players[i].season_code, players[i].team_code, players[i].player_name, *found) for i, found in expected.items())
    found = jobs.link_external_players(spark, folder).collect()
    assert Counter((r.season_code, r.team_code, r.player_name, r.status, r.distance, r.external_name) for r in found) == keyed
