"""The quality report against its eight checks and brute-force counts of what each one checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from courtbase.plans import jobs
from courtbase.warehouse import Warehouse
from tests.conftest import data_root
from tests.test_reference_sql import duck

# What each check counts as checked, counted directly over the source tables.
CHECKED_SQL = {
    "team_total_vs_final_score": "SELECT count(*) FROM (SELECT DISTINCT * FROM box_teams)",
    "player_sum_vs_team_total": "SELECT count(*) FROM (SELECT DISTINCT * FROM box_teams)",
    "pbp_points_vs_boxscore": "SELECT count(*) FROM (SELECT DISTINCT season_code, game_code FROM plays)",
    "shots_vs_boxscore_fga": "SELECT count(*) FROM (SELECT DISTINCT season_code, game_code FROM shots)",
    "period_ranges_disjoint": "SELECT count(*) FROM (SELECT DISTINCT season_code, game_code FROM plays)",
    "play_number_unique": "SELECT count(*) FROM (SELECT DISTINCT * FROM plays)",
    "crosswalk_resolves": "SELECT count(*) FROM shots",
    "played_games_have_detail": "SELECT count(*) FROM (SELECT DISTINCT season_code, game_code FROM games WHERE played)",
}

CHECK_JOBS = {
    "team_total_vs_final_score": "check_team_total_vs_final_score",
    "player_sum_vs_team_total": "check_player_sum_vs_team_total",
    "pbp_points_vs_boxscore": "check_pbp_points_vs_boxscore",
    "shots_vs_boxscore_fga": "check_shots_vs_boxscore_fga",
    "period_ranges_disjoint": "check_period_ranges_disjoint",
    "play_number_unique": "check_play_number_unique",
    "crosswalk_resolves": "check_crosswalk_resolves",
    "played_games_have_detail": "check_played_games_have_detail",
}

ERROR_CHECKS = {"team_total_vs_final_score", "player_sum_vs_team_total", "pbp_points_vs_boxscore"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_agrees_with_each_check(spark, folder):
    sf_dir = os.path.join(data_root(), folder)
    report = {r.check_name.removeprefix("check_"): r for r in jobs.quality_report(spark, sf_dir).collect()}
    assert set(report) == set(CHECK_JOBS)
    con = duck(sf_dir)
    keys = {c.name.removeprefix("check_"): c.key for c in Warehouse(spark, sf_dir).checks()}
    failing_error = False
    for name, row in report.items():
        assert row.severity == ("error" if name in ERROR_CHECKS else "warning")
        assert row.checked == con.sql(CHECKED_SQL[name]).fetchall()[0][0], name
        violations = getattr(jobs, CHECK_JOBS[name])(spark, sf_dir)
        assert row.violations == violations.count(), name
        assert row.passed == (row.violations == 0)
        text = F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys[name]])
        all_keys = {r.k for r in violations.select(text.alias("k")).collect()}
        assert len(row.examples) == min(5, row.violations), name
        assert len(set(row.examples)) == len(row.examples) and set(row.examples) <= all_keys, name
        assert list(row.examples) == sorted(all_keys)[:5], "examples are the smallest keys, so reruns agree"
        failing_error = failing_error or (name in ERROR_CHECKS and not row.passed)
    assert {r.overall for r in report.values()} == {"FAIL" if failing_error else "PASS"}
