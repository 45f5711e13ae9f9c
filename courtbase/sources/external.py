"""Season averages from another league, scored and converted to a top-tier equivalent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbase.functions import name_key, rnd


@dataclass(frozen=True)
class ExternalScoring:
    """Per-game score weights of the other league's lines and the conversion factor."""

    rebound: float = 1.2
    assist: float = 1.5
    steal: float = 2.0
    block: float = 2.0
    turnover: float = 1.0
    top_tier_factor: float = 0.63


def external_season(lines: DataFrame, scoring: ExternalScoring = ExternalScoring()) -> DataFrame:
    """Scored lines with name keys; names with fewer than two tokens drop out."""
    s = scoring
    key = name_key("player_name")
    tokens = F.split(key, " ")
    score = (
        F.col("pts")
        + s.rebound * F.col("reb")
        + s.assist * F.col("ast")
        + s.steal * F.col("stl")
        + s.block * F.col("blk")
        - s.turnover * F.col("tov")
    )
    return (
        lines.withColumn("_tokens", tokens)
        .where(F.size("_tokens") >= 2)
        .select(
            "season",
            "player_name",
            F.element_at("_tokens", -1).alias("surname"),
            F.element_at("_tokens", 1).alias("forename"),
            F.col("team_abbreviation").alias("team"),
            F.col("gp").alias("games_played"),
            F.col("min").alias("minutes_per_game"),
            F.col("pts").alias("points_per_game"),
            rnd(score, 2).alias("nba_fantasy_per_game"),
            rnd(score * s.top_tier_factor, 2).alias("top_tier_equivalent"),
        )
    )
