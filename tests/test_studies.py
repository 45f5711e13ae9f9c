"""The pressure and scoring studies against plain Python over the same season tables."""

from __future__ import annotations
from statistics import mean

import pytest

from courtbase.operators import fantasy
from courtbase.plans import lookups
from courtbase.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf_dir):
    return Warehouse(spark, sf_dir)


def test_transfer_list_covers_the_unsigned_and_refuses_unknown_statuses(wh):
    listed = lookups.transfer_report(wh, "E2026", "E2025", "unsigned", limit=10_000).collect()
    report = lookups.unsigned_report(wh, "E2026", "E2025").collect()
    assert listed and {r.person_code for r in listed} == {r.person_code for r in report}
    with pytest.raises(lookups.QueryError):
        lookups.transfer_report(wh, "E2026", "E2025", "lost")
    with pytest.raises(lookups.QueryError):
        lookups.unsigned_report(wh, "E2099", "E2025")


def test_one_table_holds_all_sections(wh):
    game = wh.lines.first()
    parts = lookups.game_boxscore(wh, game.season_code, game.game_code)
    whole = lookups.as_one_table(parts).groupBy("section").count().collect()
    assert {r.section: r["count"] for r in whole} == {name: part.count() for name, part in parts.items()}


def test_pool_ranks_refuse_unknown_scoring(wh):
    with pytest.raises(ValueError):
        fantasy.ranked_pool(wh.fantasy_player_season, "vintage")
