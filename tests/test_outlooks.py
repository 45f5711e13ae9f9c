"""Club outlooks: every section is the league-wide table narrowed to the one club."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from courtbase.plans import jobs, lookups
from courtbase.warehouse import Warehouse
from tests.conftest import data_root, normalised_rows


@pytest.fixture(scope="module")
def odd(spark):
    return Warehouse(spark, os.path.join(data_root(), "odd"))


def rows(df):
    return normalised_rows(df.collect())


def test_role_outlook_sections_are_the_club_rows_of_the_league_tables(spark, odd):
    club = jobs.busiest_club(odd)
    parts = lookups.role_outlook(odd, club, jobs.PREV)
    mine = (F.col("season_code") == jobs.PREV) & (F.col("team_code") == club)
    assert rows(parts["vacated"]) == rows(odd.vacated_role.where(mine))
    assert rows(parts["coaches"]) == rows(odd.coach_rotation_profile.where(mine))
    stability = parts["stability"].collect()
    people = [r.person_code for r in stability]
    assert len(people) == len(set(people)), "a player with several spells is listed once"
    assert sorted(people) == sorted(r.person_code for r in odd.player_role_stability.where(mine).collect())
    assert [r.vacated_available for r in parts["status"].collect()] in ([True], [False])
