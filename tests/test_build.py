"""Warehouse builds, season reloads of the side table, validation-gated export and ad hoc SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from courtbase.plans import build, lookups
from courtbase.sources import feeds
from courtbase.warehouse import Warehouse
from tests.conftest import data_root, normalised_rows


@pytest.fixture(scope="module")
def odd(spark):
    return Warehouse(spark, os.path.join(data_root(), "odd"))


def test_replace_season_is_idempotent_and_migrates_the_old_column(spark, odd, tmp_path):
    rows = odd.rosters
    path = str(tmp_path / "announced_rosters")
    rows.withColumnRenamed("has_person_code", "known_to_warehouse").write.partitionBy("season_code").parquet(path)
    seasons = sorted(r.season_code for r in rows.select("season_code").distinct().collect())
    target = rows.where(F.col("season_code") == seasons[0]).where(F.col("has_person_code"))
    once = normalised_rows(build.replace_seasons(spark, target, path).collect())
    twice = normalised_rows(build.replace_seasons(spark, target, path).collect())
    assert once == twice
    after = build.replace_seasons(spark, target.limit(0), path)
    assert "has_person_code" in after.columns and "known_to_warehouse" not in after.columns
    assert normalised_rows(after.collect()) == once
    kept = after.where(F.col("season_code") != seasons[0]).collect()
    assert normalised_rows(kept) == normalised_rows(rows.where(F.col("season_code") != seasons[0]).collect())
    assert after.where(F.col("season_code") == seasons[0]).count() == target.count()


def test_build_replaces_only_the_chosen_season_and_reruns_cleanly(spark, odd, tmp_path):
    out = str(tmp_path / "wh")
    full = {r.table_name: r.row_count for r in build.build_warehouse(spark, odd.root, out).collect()}
    assert {"boxscores_player", "player_season_stats", "draft_board", "vacated_role", "play_by_play"} <= set(full)
    assert spark.read.json(os.path.join(out, build.REPORT_FOLDER)).count() == 8
    # The profile of the lazily derived tables agrees with what the build wrote and reads back.
    profile = lookups.table_profile(lookups.warehouse_tables(odd)).collect()
    assert {r.table_name: r.row_count for r in profile} == full
    stored = build.StoredWarehouse(spark, out)
    for name in full:
        cols = [(r.column_name, r.data_type) for r in profile if r.table_name == name]
        assert sorted(cols) == sorted((f.name, f.dataType.simpleString()) for f in stored.table(name).schema.fields), name
    one = sorted(r.season_code for r in odd.games.select("season_code").distinct().collect())[-1]
    part = {r.table_name: r.row_count for r in build.build_warehouse(spark, odd.root, out, season=one).collect()}
    again = {r.table_name: r.row_count for r in build.build_warehouse(spark, odd.root, out).collect()}
    assert again == full
    lines = spark.read.parquet(os.path.join(out, "boxscores_player"))
    assert lines.where(F.col("season_code") == one).count() == part["boxscores_player"]


def test_a_season_without_rows_is_emptied_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("E1", 1), ("E1", 2), ("E2", 3)], "season_code string, game_code long")
    read = lambda: sorted(tuple(r) for r in build.read_table(spark, path).select("season_code", "game_code").collect())
    build.write_table(rows, path)
    build.write_table(rows.where("season_code = 'E2'"), path, ["E1"])
    assert read() == [("E2", 3)]
    build.write_table(rows.where("game_code <> 2"), path, ["E1"])
    assert read() == [("E1", 1), ("E2", 3)]


def test_export_is_blocked_when_an_error_check_fails(spark, odd, tmp_path):
    out = str(tmp_path / "wh")
    build.build_warehouse(spark, odd.root, out).collect()
    report = build.read_quality_report(spark, out)
    assert {r.overall for r in report.collect()} == {"FAIL"}
    target = str(tmp_path / "export")
    with pytest.raises(build.ExportBlocked):
        build.export_tables(spark, out, target, on_fail="block")
    assert not os.path.exists(target)


@pytest.mark.parametrize("sql", [
    "DROP TABLE games",
    "INSERT INTO games SELECT * FROM games",
    "SELECT 1; SELECT 2",
    "WITH x AS (SELECT 1) INSERT INTO games SELECT * FROM games",
])
def test_run_sql_refuses_anything_but_one_query(spark, odd, sql):
    with pytest.raises(Exception):
        lookups.run_sql(odd, sql, tables={"games": odd.games}).collect()


def test_run_sql_answers_selects_and_caps_rows(spark, odd):
    n = lookups.run_sql(odd, "WITH g AS (SELECT * FROM games) SELECT season_code FROM g;", limit=1000,
                        tables={"games": odd.games}).count()
    assert n == min(odd.games.count(), lookups.MAX_SQL_ROWS)


@pytest.mark.parametrize("table", ["player_season_stats", "vacated_role", "game_completeness", "people"])
def test_materialised_bases_give_the_same_tables(spark, odd, tmp_path, table):
    stored = odd.materialize_bases(str(tmp_path / "bases"))
    a = getattr(stored, table)
    b = getattr(odd, table)
    assert a.columns == b.columns
    assert normalised_rows(a.collect()) == normalised_rows(b.collect())


def test_bases_are_written_without_gathering_their_seasons(odd, tmp_path):
    odd.materialize_bases(str(tmp_path), ("shots",))
    assert not list((tmp_path / "shots").glob("season_code=*"))


def test_a_full_build_shuffles_no_whole_plays_or_shots(spark, odd, tmp_path, monkeypatch):
    gathered = []
    lay_out = build.laid_out_by_season
    monkeypatch.setattr(build, "laid_out_by_season", lambda df: gathered.append(set(df.columns)) or lay_out(df))
    out = str(tmp_path / "wh")
    build.build_warehouse(spark, odd.root, out)
    assert gathered and not any({"play_info", "action_id"} & columns for columns in gathered)
    for name, df in (("play_by_play", odd.plays), ("shots", odd.shots)):
        stored = build.read_table(spark, os.path.join(out, name)).select(df.columns)
        assert normalised_rows(stored.collect()) == normalised_rows(df.collect())


def test_ungathered_seasons_are_written_by_each_task_in_its_own_order(spark, tmp_path):
    rows = spark.range(8, numPartitions=2).selectExpr("concat('E', id % 2) AS season_code", "8 - id AS game_code")
    build.write_table(rows, str(tmp_path / "t"), gather=False)
    for season in ("E0", "E1"):
        files = list((tmp_path / "t" / f"season_code={season}").glob("*.parquet"))
        games = sorted([r.game_code for r in spark.read.parquet(str(f)).collect()] for f in files)
        assert len(games) == 2 and all(g == sorted(g, reverse=True) for g in games)


def clean_source(spark, odd, folder):
    """The odd tables without the games that fail an error-level check, written as a source folder.

    A build takes its box scores from the fetch log, so the checks run both on
    the box-score tables and on the lines and sides extracted from the log.
    """
    keys = ["season_code", "game_code"]
    fed = Warehouse(spark, odd.root)
    fed.__dict__["lines"] = feeds.extract_player_lines(odd.feeds)
    fed.__dict__["sides"] = feeds.extract_team_lines(odd.feeds)
    bad = None
    for wh in (odd, fed):
        for check in wh.checks():
            if check.severity == "error":
                k = check.violations().select(*keys)
                bad = k if bad is None else bad.unionByName(k)
    for name in os.listdir(odd.root):
        if not name.endswith(".parquet"):
            continue
        df = odd.source(name[: -len(".parquet")])
        if set(keys) <= set(df.columns):
            df = df.join(bad, keys, "left_anti")
        elif "url" in df.columns:
            url_keys = [
                F.regexp_extract("url", r"/seasons/([^/]+)/", 1).alias("season_code"),
                F.regexp_extract("url", r"/games/(\d+)", 1).try_cast("bigint").alias("game_code"),
            ]
            df = df.select("*", *url_keys).join(bad, keys, "left_anti").drop(*keys)
        df.write.parquet(os.path.join(folder, name))
    return folder


def test_export_writes_every_table_in_both_formats_when_the_checks_pass(spark, odd, tmp_path):
    source = clean_source(spark, odd, str(tmp_path / "source"))
    out = str(tmp_path / "wh")
    built = {r.table_name: r.row_count for r in build.build_warehouse(spark, source, out).collect()}
    assert {r.overall for r in build.read_quality_report(spark, out).collect()} == {"PASS"}
    target = str(tmp_path / "export")
    counts = {r.table_name: (r.rows_parquet, r.rows_csv) for r in build.export_tables(spark, out, target).collect()}
    assert set(built) <= set(counts)
    for name, n in built.items():
        assert counts[name] == (n, n), name
    assert any(n > 0 for n in built.values())
    parquet_files = [f for f in os.listdir(os.path.join(target, "parquet", "games")) if f.endswith(".parquet")]
    assert parquet_files and all(".zstd." in f for f in parquet_files)
    attribution = spark.read.text(os.path.join(target, "ATTRIBUTION")).collect()
    assert attribution and attribution[0].value == build.ATTRIBUTION
