"""Fantasy scores per line, season summaries and the draft board on hand-computed cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtbase.operators import fantasy
from tests import rows as R

STAT_LINE = dict(
    points=12, rebounds_offensive=5, rebounds_defensive=6, rebounds_total=11, assists=3, steals=1, turnovers=2,
    fouls_received=4, fgm=5, fga=10, ftm=2, fta=4, valuation=20,
)


def score(spark, won: bool, **stats):
    g = R.games(spark, [R.game("E2025", 1, home_score=80 if won else 70, away_score=70 if won else 80)])
    l = R.lines(spark, [R.line("E2025", 1, "P1", "AAA", True, **stats)])
    return fantasy.fantasy_points_game(l, g).collect()[0]


@pytest.mark.parametrize("won, modern, classic", [(True, 37.0, 22.0), (False, 34.0, 18.0)])
def test_double_double_line(spark, won, modern, classic):
    r = score(spark, won, **STAT_LINE)
    assert (r.fantasy_modern, r.fantasy_classic, r.double_count, r.team_won) == (modern, classic, 2, won)


def test_foul_out_costs_five(spark):
    assert score(spark, True, points=10, fgm=5, fga=5, fouls_committed=5).fantasy_modern == 6.5


def test_triple_double_bonus(spark):
    r = score(spark, True, points=10, fgm=5, fga=5, rebounds_defensive=10, rebounds_total=10, assists=10)
    assert (r.fantasy_modern, r.double_count) == (66.5, 3)


def test_shot_blocked_costs_half(spark):
    assert score(spark, True, points=8, fgm=4, fga=4, blocks_against=2).fantasy_modern == 8.5


def test_no_minutes_scores_zero_and_leaves_the_season(spark):
    r = score(spark, True, seconds_played=0, **STAT_LINE)
    assert (r.fantasy_modern, r.fantasy_classic) == (0.0, 0.0)
    g = R.games(spark, [R.game("E2025", 1)])
    l = R.lines(spark, [R.line("E2025", 1, "P1", "AAA", True, seconds_played=0, points=3)])
    fps = fantasy.fantasy_player_season(fantasy.fantasy_points_game(l, g), R.players(spark, []))
    assert fps.count() == 0


def test_tie_and_missing_score_count_as_loss(spark):
    g = R.games(spark, [R.game("E2025", 1, home_score=70, away_score=70), R.game("E2025", 2, home_score=None)])
    l = R.lines(spark, [R.line("E2025", 1, "P1", "AAA", valuation=10), R.line("E2025", 2, "P1", "AAA", valuation=10)])
    out = fantasy.fantasy_points_game(l, g).collect()
    assert [r.team_won for r in out] == [False, False]
    assert {r.fantasy_classic for r in out} == {9.0}


def test_season_summary_quartiles_and_consistency(spark):
    g = R.games(spark, [R.game("E2025", i, home_score=60, away_score=70) for i in range(1, 5)])
    # Loss every game; modern score = points - 1.5, so 8.5, 18.5, 28.5, 38.5.
    l = R.lines(spark, [R.line("E2025", i, "P1", "AAA", points=10 * i, fgm=5 * i, fga=5 * i) for i in range(1, 5)])
    p = R.players(spark, [("P1", "ONE, PLAYER", "Guard", 190, "Spain")])
    r = fantasy.fantasy_player_season(fantasy.fantasy_points_game(l, g), p).collect()[0]
    assert r.games_played == 4 and r.modern_total == 94.0 and r.modern_per_game == 23.5
    assert (r.modern_floor_p25, r.modern_ceiling_p75) == (16.0, 31.0)
    assert (r.modern_worst, r.modern_best) == (8.5, 38.5)
    assert r.modern_stddev == 12.91 and r.consistency_ratio == round(23.5 / 12.91, 3)
    assert r.minutes == 80.0 and r.modern_per_36 == round(36 * 94 / 80, 2)
    assert r.player_name == "ONE, PLAYER" and r.double_doubles == 0


def test_each_season_ranks_alone(spark):
    rows, games = [], []
    for s, base in (("E2024", 0), ("E2025", 100)):
        for gnum in range(1, 6):
            games.append(R.game(s, gnum))
            for k in range(12):
                rows.append(R.line(s, gnum, f"P{k:02d}", "AAA", valuation=base + k + 1))
    p = R.players(spark, [(f"P{k:02d}", f"N{k}", "Guard", None, None) for k in range(12)])
    fps = fantasy.fantasy_player_season(fantasy.fantasy_points_game(R.lines(spark, rows), R.games(spark, games)), p)
    board = fantasy.draft_board(fps, teams=3, roster_size=2)
    top = board.where(F.col("overall_rank") == 1).select("season_code", "person_code").collect()
    assert sorted((r.season_code, r.person_code) for r in top) == [("E2024", "P11"), ("E2025", "P11")]
    e25 = {r.person_code: r for r in board.where(F.col("season_code") == "E2025").collect()}
    # Six drafted players, all guards, home wins: replacement is the sixth best, 107 * 1.1 = 117.7.
    assert e25["P11"].replacement_level == 117.7
    assert e25["P11"].vorp_per_game == 5.5
    assert e25["P11"].vorp_total == 27.5


def test_unknown_scoring_is_refused(spark):
    with pytest.raises(ValueError):
        fantasy.draft_board(spark.createDataFrame([], "season_code string"), scoring="points")
