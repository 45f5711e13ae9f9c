"""Shot chances and shot making, against plain Python and on whole tables."""

from __future__ import annotations

import os
import random

import pytest

from courtbase.operators import shooting
from courtbase.plans import jobs
from courtbase.warehouse import Warehouse
from tests.conftest import data_root

SHOTS = (
    "season_code string, game_code int, person_code string, action_id string, points bigint, coord_x bigint, coord_y bigint, zone string, "
    "is_fastbreak boolean, is_second_chance boolean, is_points_off_turnover boolean, minute bigint"
)


def test_chances_are_those_of_other_games(spark):
    draw = random.Random(3)
    shots = []
    for i in range(300):
        worth, made = draw.choice([2, 3]), draw.random() < 0.5
        shots.append(
            ("E1", i % 7, draw.choice(["P1", "P2", None]), f"{worth}FG{'M' if made else 'A'}", worth * made, draw.choice([0, 150, None]), 40,
             draw.choice(["A", None]), draw.random() < 0.3, False, None, draw.choice([1, 10, 11, None]))
        )
    shots.append(("E1", 1, "P1", "FTM", 1, None, None, None, None, None, None, None))

    def kind(s):
        return int(s[3][0]), s[7], bool(s[8]), None if s[11] is None else (s[11] - 1) // 10, s[5]

    def chance(s):
        p = 0.5
        for depth in range(1, 6):
            alike = [o for o in shots[:-1] if o[1] != s[1] and kind(o)[:depth] == kind(s)[:depth]]
            p = (sum(o[4] > 0 for o in alike) + 20 * p) / (len(alike) + 20)
        return p

    found = shooting.shot_making(shooting.shot_chances(spark.createDataFrame(shots, SHOTS), weight=20)).collect()
    assert {r.person_code for r in found} == {"P1", "P2", None}
    for r in found:
        own = [s for s in shots[:-1] if s[2] == r.person_code]
        expected = sum(chance(s) * int(s[3][0]) for s in own)
        assert (r.attempts, r.points) == (len(own), sum(s[4] for s in own))
        assert r.expected_points == pytest.approx(expected) and r.points_above == pytest.approx(r.points - expected)


def test_without_shots(spark):
    chances = shooting.shot_chances(spark.createDataFrame([], SHOTS))
    assert shooting.shot_making(chances).count() == 0 and tuple(shooting.fit(chances).first()) == (0, None, None)


def test_fit_on_whole_tables(spark):
    folder = os.path.join(data_root(), "sf0.1")
    fit = shooting.fit(shooting.shot_chances(Warehouse(spark, folder).shots)).first()
    assert fit.attempts >= 10_000 and fit.log_loss <= 1.01 * fit.plain_log_loss
    rows = jobs.shot_making(spark, folder).collect()
    assert sum(r.attempts for r in rows) == fit.attempts
    assert sum(r.expected_points for r in rows) == pytest.approx(sum(r.points for r in rows), rel=0.03)
    print(fit)


def test_odd_rows(spark):
    rows = jobs.shot_making(spark, os.path.join(data_root(), "odd")).collect()
    assert rows and all(0 < r.expected_points < 3 * r.attempts for r in rows)
