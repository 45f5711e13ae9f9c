"""Jobs that need availability corrections, run on the odd tables with a well-formed corrections file."""

from __future__ import annotations

import os
import shutil

import pytest

from courtbase.plans import jobs, lookups
from courtbase.warehouse import Warehouse
from tests.conftest import data_root


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    src = os.path.join(data_root(), "odd")
    dst = str(tmp_path_factory.mktemp("source"))
    for f in os.listdir(src):
        if f.endswith(".parquet") and f != "correction_lines.parquet":
            shutil.copy(os.path.join(src, f), dst)
    names = [r.name for r in spark.read.parquet(os.path.join(src, "players.parquet")).orderBy("person_code").limit(2).collect()]
    # A made-up corrections file: the full names are quoted, since they hold a comma.
    lines = ["# corrections", "player,status,note", f'"{names[0]}",retired,', f'" {names[1].lower()} ",Available,"back, fit"']
    spark.createDataFrame(list(enumerate(lines, start=1)), "line_no int, line string").write.parquet(
        os.path.join(dst, "correction_lines.parquet")
    )
    return dst, names


def test_corrections_parse_and_resolve(spark, source):
    d, names = source
    rows = sorted(tuple(r) for r in jobs.read_overrides(spark, d).collect())
    assert rows == sorted([(names[0], "retired", ""), (names[1].lower(), "available", "back, fit")])
    resolved = {r.player_name: r.excluded for r in jobs.resolve_overrides(spark, d).collect()}
    assert resolved == {names[0]: True, names[1]: False}


@pytest.mark.parametrize("name", ["second_tier_fallback", "external_fallback", "adjusted_draft_board"])
def test_fallbacks_and_adjusted_board_run(spark, source, name):
    d, _ = source
    df = getattr(jobs, name)(spark, d)
    rows = df.collect()
    assert len(rows) == len({tuple(r) for r in rows}) or name != "second_tier_fallback"


def test_adjusted_board_sorts_by_adjusted_value(spark, source):
    d, _ = source
    rows = jobs.adjusted_draft_board(spark, d).collect()
    values = [r.adjusted_per_game for r in rows if r.adjusted_per_game is not None]
    assert values == sorted(values, reverse=True)
    assert all(r.pressure_band in ("high", "low", "normal") for r in rows)
    high = [r for r in rows if r.pressure_band == "high"]
    assert all(abs(r.adjusted_per_game - round(r.value_per_game - 2.8, 2)) < 1e-9 for r in high)


def test_board_options(spark, source):
    wh = Warehouse(spark, source[0])
    board = lookups.adjusted_draft_board(wh)
    rows = board.collect()
    own = {r.person_code: r for r in lookups.adjusted_draft_board(wh, adjust=False, fallbacks=("second_tier",)).collect()}
    assert set(own) == {r.person_code for r in rows if r.source != "external"}
    assert all(r.adjusted_per_game == pytest.approx(r.value_per_game, abs=0.0051) for r in own.values())
    plain = lookups.adjusted_draft_board(wh, next_season=None, scoring="modern", min_games=1)
    assert plain.dtypes == board.dtypes
    last = {r.person_code: r for r in wh.draft_board(scoring="modern", min_games=1).where("season_code = 'E2025'").collect()}
    found = plain.collect()
    assert len(found) == len(last) and all(r.value_per_game == last[r.person_code].modern_per_game for r in found)
    assert {r.source for r in lookups.adjusted_draft_board(wh, scoring="modern").collect()} <= {"board"}
    with pytest.raises(lookups.QueryError):
        lookups.adjusted_draft_board(wh, fallbacks=("guess",))
