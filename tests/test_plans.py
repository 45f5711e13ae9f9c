"""Physical plans keep the properties the jobs rely on at scale.

Scans read only the columns a job uses, the season jobs never fall back to
nested-loop or cartesian joins, and copies are collapsed in each task before
any shuffle.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from courtbase.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def shuffles(plan: str) -> int:
    """Hash shuffles in a formatted plan: Exchange nodes whose arguments hash-partition."""
    details = re.split(r"\n(?=\(\d+\) )", plan)
    return sum(1 for d in details if re.match(r"\(\d+\) Exchange", d) and "hashpartitioning(" in d)


def test_game_counts_read_only_the_key_columns(spark, sf_dir):
    plan = plan_text(jobs.season_game_counts(spark, sf_dir))
    assert "ReadSchema: struct<season_code:string,game_code:bigint>" in plan


def test_team_ratings_read_only_the_stats_they_use(spark, sf_dir):
    plan = plan_text(jobs.team_season_stats(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    side_scan = [s for s in schemas if "is_home" in s]
    assert side_scan and all("plus_minus" not in s and "coach_name" not in s for s in side_scan)


def test_opponent_columns_come_from_one_window(spark, sf_dir):
    plan = plan_text(jobs.team_season_stats(spark, sf_dir))
    assert len(re.findall(r"^\(\d+\) Window", plan, re.M)) == 1


@pytest.mark.parametrize("name", ["clean_plays", "player_season_stats", "season_game_counts"])
def test_copies_are_collapsed_before_the_first_shuffle(spark, sf_dir, name):
    """Dropping copies aggregates partially in each task, so a row copied many times never gathers in one task."""
    plan = plan_text(getattr(jobs, name)(spark, sf_dir))
    nodes = re.findall(r"^\((\d+)\) (\w+)", plan, re.M)
    first_exchange = min(int(n) for n, op in nodes if op == "Exchange")
    below = [op for n, op in nodes if int(n) < first_exchange]
    assert below[-1] in ("HashAggregate", "SortAggregate"), below


@pytest.mark.parametrize("name", [
    "clean_plays", "check_crosswalk_resolves", "quality_report", "lineup_ratings", "check_play_number_unique",
    "approx_distinct_players", "check_pbp_points_vs_boxscore",
])
def test_whole_plays_are_shuffled_only_where_they_may_have_copies(spark, sf_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir))
    filtered = False
    for node in re.split(r"\n(?=\(\d+\) )", plan):
        if re.match(r"\(\d+\) Scan", node) and "received_at" in node:
            filtered = False
        filtered = filtered or "getbit(" in node
        if re.match(r"\(\d+\) Exchange", node) and "received_at" in node:
            assert filtered, node


def test_lineup_ratings_read_cleaned_plays_and_sum_them_before_they_meet_the_stints(spark, sf_dir):
    plan = plan_text(jobs.lineup_ratings(spark, sf_dir))
    assert "received_at" not in plan and "getbit(" not in plan
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.M)
    after = operators[operators.index("Window") + 1 :]
    assert next(op for op in after if op.endswith(("Aggregate", "Join", "Exchange"))).endswith("Aggregate"), after


@pytest.mark.parametrize("name", [
    "player_season_stats", "team_season_stats", "shot_zones", "game_completeness", "fantasy_player_season",
    "draft_board", "snake_draft_picks", "coach_rotation_profile", "vacated_role", "minute_pressure", "transfers",
    "squad_status", "departures", "unsigned_players", "person_crosswalk", "coverage",
])
def test_no_nested_loop_or_cartesian_joins(spark, sf_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_seasonal_tables_are_rebalanced_and_sorted_by_game_before_writing(spark, sf_dir):
    from courtbase.layout import laid_out_by_season
    from courtbase.warehouse import Warehouse

    plan = plan_text(laid_out_by_season(Warehouse(spark, sf_dir).plays))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    assert re.search(r"Arguments: \[season_code#\d+ ASC NULLS FIRST, game_code#\d+L? ASC NULLS FIRST\], false", plan)


def test_a_one_game_box_score_pushes_the_game_filter_to_the_scans(spark, sf_dir):
    from courtbase.plans import lookups
    from courtbase.warehouse import Warehouse

    wh = Warehouse(spark, sf_dir)
    g = jobs.busiest_game(wh)
    plan = plan_text(lookups.game_boxscore(wh, g.season_code, g.game_code)["players"])
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and any("EqualTo(game_code," in p for p in pushed)


@pytest.mark.parametrize("name", [
    "player_season_stats", "team_season_stats", "shot_zones", "fantasy_player_season", "draft_board",
    "quality_report", "extract_player_lines", "clean_plays", "vacated_role", "minute_pressure",
])
def test_season_jobs_stay_in_the_jvm(spark, sf_dir, name):
    """Only name keys need Python (for the Unicode fold); every other job is built-in expressions."""
    plan = plan_text(getattr(jobs, name)(spark, sf_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
