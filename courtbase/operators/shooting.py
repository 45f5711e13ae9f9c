"""Shot making: points from the field against what the same shots bring on average."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtbase.sources.live import FIELD_GOAL_ACTIONS

#: What tells shots apart, from coarse to fine: each level also holds the ones before it.
LEVELS = [["worth"], ["zone"], ["situation"], ["stretch"], ["square_x", "square_y"]]
#: Attempts that the rate of the level before counts for in each finer one.
WEIGHT = 500


def _described(shots: DataFrame) -> DataFrame:
    """Field-goal attempts with what is known before the ball is in the air; missing values are a kind of their own."""
    flags = ("is_fastbreak", "is_second_chance", "is_points_off_turnover")
    metre = lambda c, low, high: F.coalesce(F.greatest(F.lit(low), F.least(F.lit(high), F.floor(F.col(c) / 100))), F.lit(-99))
    return shots.where(F.col("action_id").isin(FIELD_GOAL_ACTIONS)).select(
        "season_code",
        "game_code",
        "person_code",
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce(F.col("points") > 0, F.lit(False)).cast("long").alias("made"),
        F.substring("action_id", 1, 1).cast("int").alias("worth"),
        F.coalesce("zone", F.lit("")).alias("zone"),
        F.concat(*(F.coalesce(F.col(f).cast("int"), F.lit(0)) for f in flags)).alias("situation"),
        F.coalesce(F.floor((F.col("minute") - 1) / 10), F.lit(-1)).alias("stretch"),
        metre("coord_x", -8, 7).alias("square_x"),
        metre("coord_y", -2, 27).alias("square_y"),
    )


def shot_chances(shots: DataFrame, weight: float = WEIGHT) -> DataFrame:
    """Every field-goal attempt with its ``chance`` of going in, learned from all other games.

    The chance is the share made of similar shots. Similarity is refined level
    by level (``LEVELS``), and each level's share is drawn towards the one
    before it as if ``weight`` attempts had gone that way, so a rare kind of
    shot is judged mostly by its wider kind and no chance is 0 or 1. The
    attempts of a game are taken out of the counts that its own shots use.

    Counts are kept per kind of shot, whose number the court's size bounds;
    windows over attempts span one game.
    """
    taken = _described(shots)
    kinds = [column for level in LEVELS for column in level]
    counts = taken.groupBy(*kinds).agg(F.count(F.lit(1)).alias("n"), F.sum("made").alias("m"))
    chance, shared = F.lit(0.5), []
    for i, level in enumerate(LEVELS):
        shared += level
        alike, in_game = Window.partitionBy(*shared), Window.partitionBy("season_code", "game_code", *shared)
        counts = counts.withColumns({f"n{i}": F.sum("n").over(alike), f"m{i}": F.sum("m").over(alike)})
        others = F.col(f"n{i}") - F.count(F.lit(1)).over(in_game)
        made = F.col(f"m{i}") - F.sum("made").over(in_game)
        chance = (made + weight * chance) / (others + weight)
    return taken.join(counts.drop("n", "m"), kinds).select(*taken.columns, chance.alias("chance"))


def fit(chances: DataFrame) -> DataFrame:
    """How well the chances foretell: one row with ``attempts``, the mean ``log_loss`` and ``plain_log_loss``, that of the share made per worth."""
    hit, missed = F.col("m"), F.col("n") - F.col("m")
    plain = -sum(x * F.coalesce(F.ln(x / F.col("n")), F.lit(0.0)) for x in (hit, missed))
    return (
        chances.groupBy("worth")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("made").alias("m"),
            F.sum(-F.ln(F.when(F.col("made") == 1, F.col("chance")).otherwise(1 - F.col("chance")))).alias("loss"),
        )
        .select("n", "loss", plain.alias("plain"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("attempts"),
            (F.sum("loss") / F.sum("n")).alias("log_loss"),
            (F.sum("plain") / F.sum("n")).alias("plain_log_loss"),
        )
    )


def shot_making(chances: DataFrame) -> DataFrame:
    """Per season and player, points from the field and those that the same shots bring on average."""
    return (
        chances.groupBy("season_code", "person_code")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum("points").alias("points"),
            F.sum(F.col("chance") * F.col("worth")).alias("expected_points"),
        )
        .withColumn("points_above", F.col("points") - F.col("expected_points"))
    )
