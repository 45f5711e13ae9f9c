"""League tables by round, and clubs' strength adjusted for their opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTALS = ["games", "wins", "losses", "points_for", "points_against"]
STRENGTH = "season_code string, team_code string, games bigint, average_margin double, schedule_strength double, rating double"


def results(games: DataFrame) -> DataFrame:
    """Each side of every played game with both scores."""
    side = lambda team, opponent, own, other: F.struct(
        F.col(team).alias("team_code"), F.col(opponent).alias("opponent"),
        F.col(own).cast("bigint").alias("points_for"), F.col(other).cast("bigint").alias("points_against"),
    )
    home, away = ("home_team_code", "home_score"), ("away_team_code", "away_score")
    counted = games.where("played AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_code <> away_team_code")
    sides = F.array(side(home[0], away[0], home[1], away[1]), side(away[0], home[0], away[1], home[1]))
    return counted.select("season_code", "round", F.explode(sides).alias("side")).select("season_code", "round", "side.*")


def round_standings(games: DataFrame) -> DataFrame:
    """The table after every round: each club's totals up to then and its position.

    More wins come first, then the greater points difference, more points
    scored, and the lower club code. Clubs that have not played yet have zeros.
    """
    won = F.col("points_for") - F.col("points_against")
    scored = results(games).groupBy("season_code", "round", "team_code").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(won > 0).alias("wins"), F.count_if(won < 0).alias("losses"),
        F.sum("points_for").alias("points_for"), F.sum("points_against").alias("points_against"),
    )
    rounds, clubs = (scored.select("season_code", c).distinct() for c in ("round", "team_code"))
    so_far = Window.partitionBy("season_code", "team_code").orderBy("round")
    table = rounds.join(clubs, "season_code").join(scored, ["season_code", "round", "team_code"], "left").select(
        "season_code", "round", "team_code", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in TOTALS)
    )
    best = Window.partitionBy("season_code", "round").orderBy(
        F.desc("wins"), F.desc(F.col("points_for") - F.col("points_against")), F.desc("points_for"), "team_code"
    )
    return table.select("season_code", "round", "team_code", F.row_number().over(best).alias("position"), *TOTALS)


def team_strength(games: DataFrame) -> DataFrame:
    """Clubs' ratings per season: the mean margin plus the mean rating of the opponents met.

    Games are first summed per pair of clubs, so a season's equations have a
    row per club and are solved at once. The solution of least norm is the one
    in which the ratings of connected clubs average 0.
    """
    met = results(games).groupBy("season_code", "team_code", "opponent").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("points_for") - F.col("points_against")).alias("margin")
    )

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        clubs, own = np.unique(pairs["team_code"], return_inverse=True)
        other = np.searchsorted(clubs, pairs["opponent"])
        met = np.zeros((len(clubs), len(clubs)))
        met[own, other] = pairs["games"]
        games = met.sum(axis=1)
        margin = np.bincount(own, pairs["margin"]) / games
        rating = np.linalg.lstsq(np.diag(games) - met, margin * games, rcond=None)[0]
        schedule = met @ rating / games
        return pd.DataFrame(
            {"season_code": pairs["season_code"].iloc[0], "team_code": clubs, "games": games.astype(int),
             "average_margin": margin, "schedule_strength": schedule, "rating": margin + schedule}
        )

    return met.groupBy("season_code").applyInPandas(solve, STRENGTH)
