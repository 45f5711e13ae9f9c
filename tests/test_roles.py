"""Roles vacated between seasons, including the guards for missing seasons and clubs."""

from __future__ import annotations

from courtbase.operators import fantasy, roles
from tests import rows as R


def vacated(spark, games, lines, spells, people):
    g, l, s, p = R.games(spark, games), R.lines(spark, lines), R.spells(spark, spells), R.players(spark, people)
    stab = roles.player_role_stability(l, g, p)
    fps = fantasy.fantasy_player_season(fantasy.fantasy_points_game(l, g), p)
    return roles.vacated_role(g, stab, fps, s, l).collect()


PEOPLE = [("C1", "BIG, MAN", "Center", 210, None), ("G1", "SMALL, ONE", "Guard", 180, None)]


def seasons_of_club(last_season_lines=True, club_now=True, previous_loaded=True):
    games = [R.game("E2025", 1, home="AAA", away="BBB")]
    lines = []
    if previous_loaded:
        games.append(R.game("E2024", 1, home="AAA", away="BBB"))
        lines += [R.line("E2024", 1, "C1", "AAA", seconds_played=18 * 60, points=6, fgm=3, fga=3)]
        lines += [R.line("E2024", 1, "G1", "AAA", seconds_played=30 * 60)]
    if club_now:
        lines.append(R.line("E2025", 1, "G1", "AAA", seconds_played=30 * 60))
    return games, lines


def test_an_eighteen_minute_centre_leaves(spark):
    games, lines = seasons_of_club()
    out = vacated(spark, games, lines, [], PEOPLE)
    assert len(out) == 1
    r = out[0]
    assert (r.season_code, r.team_code, r.position_name, r.departed_players) == ("E2025", "AAA", "Center", 1)
    assert (r.vacated_minutes_per_game, r.biggest_departure_minutes, r.avg_departed_minutes) == (18.0, 18.0, 18.0)
    # Home win: 6 points + 1.5 for the win = 7.5 modern points.
    assert r.vacated_fantasy_per_game == 7.5


def test_a_spell_this_season_means_the_player_stayed(spark):
    games, lines = seasons_of_club()
    assert vacated(spark, games, lines, [R.spell("E2025", "C1", "AAA")], PEOPLE) == []


def test_no_previous_season_gives_no_rows(spark):
    games, lines = seasons_of_club(previous_loaded=False)
    assert vacated(spark, games, lines, [], PEOPLE) == []


def test_a_club_without_rows_this_season_gives_no_rows(spark):
    games, lines = seasons_of_club(club_now=False)
    assert vacated(spark, games, lines, [], PEOPLE) == []


def test_rotation_styles_split_coaches_into_tiles(spark):
    sides = spark.createDataFrame(
        [("E2025", g, True, f"T{c}", f"C{c}", f"Coach {c}") for c in range(4) for g in range(c * 100, c * 100 + 12)]
        + [("E2025", 999, True, "T9", "C9", "Short stint")],
        "season_code string, game_code bigint, is_home boolean, team_code string, coach_code string, coach_name string",
    )
    lines = [R.line("E2025", g, f"P{c}{k}", f"T{c}", True, seconds_played=(20 if k <= c else 5) * 60)
             for c in range(4) for g in range(c * 100, c * 100 + 12) for k in range(5)]
    lines += [R.line("E2025", 999, "PX", "T9", True, seconds_played=2400)]
    # Five coaches make tiles of 2, 2 and 1; the short stint sorts last and still takes a place.
    prof = {r.coach_code: r for r in roles.coach_rotation_profile(sides, R.lines(spark, lines)).collect()}
    assert {c: prof[c].rotation_style for c in prof} == {
        "C3": "deep", "C2": "deep", "C1": "balanced", "C0": "balanced", "C9": "insufficient_data"
    }
    assert prof["C3"].avg_players_15plus == 4.0 and prof["C0"].avg_players_used == 5.0
    assert prof["C9"].minute_concentration == 1.0 and prof["C9"].avg_top_minutes == 40.0
