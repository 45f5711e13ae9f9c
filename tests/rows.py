"""Builders of small hand-made tables for the known-answer tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_STATS = [
    "seconds_played", "valuation", "points", "fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "fgm", "fga",
    "rebounds_total", "rebounds_defensive", "rebounds_offensive", "assists", "steals", "turnovers",
    "blocks_favour", "blocks_against", "fouls_committed", "fouls_received", "plus_minus",
]

LINE_SCHEMA = (
    "season_code string, game_code bigint, person_code string, team_code string, is_home boolean, "
    + ", ".join(f"{c} double" for c in LINE_STATS)
)

GAME_SCHEMA = (
    "season_code string, game_code bigint, competition_code string, round int, utc_date string, "
    "home_team_code string, away_team_code string, played boolean, home_score int, away_score int"
)

PLAYER_SCHEMA = "person_code string, name string, position_name string, height_cm int, country_name string"

SPELL_SCHEMA = (
    "season_code string, person_code string, player_name string, team_code string, team_name string, "
    "start_date string, end_date string, previous_team string, is_active boolean, dorsal string, position_name string"
)

ROSTER_SCHEMA = (
    "season_code string, team_code string, team_name string, person_code string, player_name string, "
    "position string, dorsal string, contract_until string, has_person_code boolean"
)


def line(season, game, person, team, is_home=True, **stats) -> tuple:
    """One player line; unspecified stats are 0, minutes default to 20."""
    values = {c: 0.0 for c in LINE_STATS}
    values["seconds_played"] = 1200.0
    values.update({k: float(v) for k, v in stats.items()})
    return (season, game, person, team, is_home, *[values[c] for c in LINE_STATS])


def lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LINE_SCHEMA)


def game(season, game_code, home="AAA", away="BBB", home_score=80, away_score=70, utc_date=None, played=True):
    return (
        season, game_code, season[0], 1, utc_date or f"20{season[-2:]}-10-{1 + game_code % 28:02d}T19:00:00Z",
        home, away, played, home_score, away_score,
    )


def games(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, GAME_SCHEMA)


def players(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PLAYER_SCHEMA)


def spell(season, person, team, start="2024-09-01", name="PLAYER, ONE", team_name=None, position="Guard"):
    return (season, person, name, team, team_name or f"{team} club", start, None, None, True, "7", position)


def spells(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SPELL_SCHEMA)


def roster(season, team, person, name="PLAYER, ONE", position="Guard", team_name=None):
    return (season, team, team_name or f"{team} club", person, name, position, "7", None, person != "")


def rosters(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ROSTER_SCHEMA)
