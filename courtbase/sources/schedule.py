"""Schedule, season and club inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbase.functions import competition_of, season_year


GAME_KEY = ["season_code", "game_code"]


def distinct_games(games: DataFrame) -> DataFrame:
    """One row per (season_code, game_code); overlapping schedule pages repeat rows exactly.

    Rows that share the key are copies of each other, so de-duplicating by the
    key alone is exact. Unlike dropping copies over every column, it lets
    Catalyst prune the scan to the columns a job reads: a count of games per
    season reads only the two key columns.
    """
    return games.dropDuplicates(GAME_KEY)


def distinct_teams(teams: DataFrame) -> DataFrame:
    """One row per (season_code, team_code).

    The club table holds each (season, club) once, so it is used as read:
    no shuffle, and the scan keeps only the columns a job needs.
    """
    return teams


def discover_seasons(games: DataFrame) -> DataFrame:
    """Distinct (competition, season) pairs that have a schedule, with the season's year."""
    return (
        games.select("competition_code", "season_code")
        .distinct()
        .withColumn("year", season_year("season_code"))
    )


def seasons(games: DataFrame) -> DataFrame:
    """Season dimension derived from the schedule."""
    return (
        games.select("season_code")
        .distinct()
        .select(
            "season_code",
            competition_of("season_code").alias("competition_code"),
            season_year("season_code").alias("year"),
        )
    )


def extract_schedule(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Games once each, with season year and both clubs' seasonal and permanent names."""
    t = distinct_teams(teams).select("season_code", "team_code", "team_name", "club_permanent_name")
    home = t.select(
        "season_code",
        F.col("team_code").alias("home_team_code"),
        F.col("team_name").alias("home_team_name"),
        F.col("club_permanent_name").alias("home_club_name"),
    )
    away = t.select(
        "season_code",
        F.col("team_code").alias("away_team_code"),
        F.col("team_name").alias("away_team_name"),
        F.col("club_permanent_name").alias("away_club_name"),
    )
    return (
        distinct_games(games)
        .withColumn("year", season_year("season_code"))
        .join(home, ["season_code", "home_team_code"], "left")
        .join(away, ["season_code", "away_team_code"], "left")
    )
