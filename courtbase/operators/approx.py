"""Approximate aggregates for large seasons: minute quartiles and distinct players.

Both use Spark's mergeable sketches (Greenwald-Khanna quantile summaries and
HyperLogLog++), so each task ships one small sketch per group instead of the
group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile summary accuracy: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_minutes_quantiles(lines: DataFrame, players: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p25, p50 and p75 of minutes per season and position over lines with minutes."""
    on = lines.where(F.col("seconds_played") > 0).select(
        "season_code", "person_code", (F.col("seconds_played") / 60.0).alias("m")
    )
    j = on.join(players.select("person_code", "position_name"), "person_code", "left").withColumn(
        "position_name", F.coalesce("position_name", F.lit("Unknown"))
    )
    q = j.groupBy("season_code", "position_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("m", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select(
        "season_code",
        "position_name",
        "lines",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def approx_distinct_players(plays: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Plays (exact) and distinct players (HyperLogLog) per club and season."""
    p = plays.where(F.col("person_code").isNotNull() & F.col("team_code").isNotNull())
    return p.groupBy("season_code", "team_code").agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct("person_code", rsd).alias("players"),
    )
