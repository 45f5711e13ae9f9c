"""Pressure levels, snake-draft pick numbering and the searches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from courtbase.plans import jobs, lookups
from courtbase.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("reverse", [False, True])
def test_snake_pick_numbers(spark, reverse):
    picks = jobs.snake_draft_picks(spark, os.path.join(data_root(), "odd"), teams=4, rounds=5, reverse_snake=reverse)
    season = picks.select(F.min("season_code")).collect()[0][0]
    rows = picks.where(F.col("season_code") == season).collect()
    got = {(r.slot, r.round): (r.pick_in_round, r.overall_pick, r.gap_to_next) for r in rows}
    forward = [True, True, False, False, True] if reverse else [True, False, True, False, True]
    for slot in range(1, 5):
        for rnd in range(1, 6):
            pick = slot if forward[rnd - 1] else 4 - slot + 1
            overall = (rnd - 1) * 4 + pick
            nxt = None
            if rnd < 5:
                npick = slot if forward[rnd] else 4 - slot + 1
                nxt = rnd * 4 + npick - overall
            assert got[(slot, rnd)] == (pick, overall, nxt)
    assert sorted(r.overall_pick for r in rows) == list(range(1, 21))


def test_player_at_each_pick_is_that_rank_by_value(spark):
    d = os.path.join(data_root(), "odd")
    picks = jobs.snake_draft_picks(spark, d, teams=3, rounds=2)
    board = jobs.draft_board(spark, d, teams=3)
    for season in [r.season_code for r in picks.select("season_code").distinct().collect()]:
        ranked = [r.person_code for r in board.where(F.col("season_code") == season)
                  .orderBy(F.col("vorp_per_game").desc_nulls_last(), "person_code").collect()]
        for r in picks.where(F.col("season_code") == season).collect():
            want = ranked[r.overall_pick - 1] if r.overall_pick <= len(ranked) else None
            assert r.person_code == want


def test_search_treats_wildcards_literally(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "odd"))
    assert lookups.search_players(wh, "%").count() == 0
    assert lookups.search_teams(wh, "_").count() == 0
    n = lookups.search_players(wh, " A ", limit=500).count()
    assert n == min(50, wh.players.where(F.instr(F.lower("name"), "a") > 0).count())


def test_player_stats_modes(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "odd"))
    p = wh.player_season_stats.orderBy(F.col("games_played").desc(), "person_code").first()
    totals = lookups.player_stats_lookup(wh, p.person_code, p.season_code, "total").first()
    per36 = lookups.player_stats_lookup(wh, p.person_code, p.season_code, "per_36").first()
    assert totals.points == p.points and per36.points == p.points_per_36
    with pytest.raises(lookups.QueryError):
        lookups.player_stats_lookup(wh, p.person_code, None, "per_minute")


SHOT_CHART_SQL = """
WITH s AS (
    SELECT season_code,
           CASE WHEN nullif(trim(id_player), '') IS NULL THEN NULL
                WHEN length(trim(id_player)) > 1 AND starts_with(trim(id_player), 'P') THEN substr(trim(id_player), 2)
                ELSE trim(id_player) END AS person_code,
           nullif(trim(team), '') AS team_code,
           nullif(trim(zone), '') AS zone,
           points
    FROM shots
    WHERE nullif(trim(id_action), '') IN ('2FGA', '2FGM', '3FGA', '3FGM')
)
SELECT zone, count(*) AS attempts, count(*) FILTER (WHERE points > 0) AS makes,
       round(count(*) FILTER (WHERE points > 0) / count(*), 4) AS fg_pct, sum(points) AS points
FROM s
WHERE team_code IS NOT DISTINCT FROM coalesce($team, team_code)
  AND person_code IS NOT DISTINCT FROM coalesce($person, person_code)
GROUP BY zone
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shot_chart_equals_summing_the_raw_shots(spark, folder):
    from tests.test_reference_sql import duck

    sf_dir = os.path.join(data_root(), folder)
    wh = Warehouse(spark, sf_dir)
    con = duck(sf_dir)
    clubs = [r.team_code for r in wh.shots.where(F.col("team_code").isNotNull())
             .groupBy("team_code").count().orderBy(F.desc("count"), "team_code").limit(3).collect()]
    shooter = wh.shots.where(F.col("person_code").isNotNull()).groupBy("person_code").count() \
        .orderBy(F.desc("count"), "person_code").first().person_code
    for team, person in [(c, None) for c in clubs] + [(None, shooter), (clubs[0], shooter)]:
        chart = lookups.shot_chart(wh, team_code=team, person_code=person)
        got = [(r.zone, r.attempts, r.makes, r.fg_pct, r.points) for r in chart.collect()]
        expected = con.execute(SHOT_CHART_SQL, {"team": team, "person": person}).fetchall()
        assert_same_rows(got, expected, ["zone", "attempts", "makes", "fg_pct", "points"])
        attempts = [a for _, a, _, _, _ in got]
        assert attempts == sorted(attempts, reverse=True)


def test_game_boxscore_sections_describe_one_game(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "odd"))
    g = jobs.busiest_game(wh)
    parts = lookups.game_boxscore(wh, g.season_code, g.game_code)
    assert set(parts) == {"header", "teams", "players", "completeness"}
    for name, df in parts.items():
        keys = {(r.season_code, r.game_code) for r in df.select("season_code", "game_code").collect()}
        assert keys == {(g.season_code, g.game_code)}, name
    assert parts["header"].count() == 1 and parts["completeness"].count() == 1
    teams = parts["teams"].collect()
    assert [t.is_home for t in teams] == sorted((t.is_home for t in teams), reverse=True)
    lines = parts["players"].collect()
    order = [(not r.is_home, -(r.seconds_played or 0), r.person_code) for r in lines]
    assert order == sorted(order)
    assert len(lines) == wh.lines.where(
        (F.col("season_code") == g.season_code) & (F.col("game_code") == g.game_code)
    ).count()


def test_compared_candidates_keep_their_ranks_over_the_whole_pool(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "sf0.01"))
    board = wh.draft_board(teams=8, roster_size=13).where(F.col("season_code") == jobs.PREV)
    ranked = board.orderBy("overall_rank").collect()
    assert len(ranked) >= 6
    chosen = [ranked[-1], ranked[len(ranked) // 2], ranked[2]]
    got = lookups.compare_draft_candidates(wh, [r.person_code for r in chosen], jobs.PREV).collect()
    assert {r.person_code: (r.overall_rank, r.pos_rank, r.vorp_per_game) for r in got} == {
        r.person_code: (r.overall_rank, r.pos_rank, r.vorp_per_game) for r in chosen
    }
    order = [(-(r.vorp_per_game if r.vorp_per_game is not None else float("-inf")), r.person_code) for r in got]
    assert order == sorted(order)
    with pytest.raises(lookups.QueryError):
        lookups.compare_draft_candidates(wh, [chosen[0].person_code] * 2, jobs.PREV)


def test_fantasy_log_is_newest_first_and_cut_at_last_n(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "odd"))
    p = jobs.busiest_player(wh)
    full = lookups.player_fantasy_log(wh, p.person_code, p.season_code).collect()
    games = wh.fantasy_points_game.where(
        (F.col("person_code") == p.person_code) & (F.col("season_code") == p.season_code) & (F.col("minutes") > 0)
    ).collect()
    assert sorted(r.game_code for r in full) == sorted(r.game_code for r in games)
    keys = [(r.utc_date, r.game_code) for r in full]
    assert keys == sorted(keys, reverse=True)
    assert lookups.player_fantasy_log(wh, p.person_code, p.season_code, last_n=2).collect() == full[:2]
