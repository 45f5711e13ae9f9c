"""How much fantasy form players keep from one season to the next.

The uncertainty of a median comes from resampling, without drawing samples. In
a sample drawn with replacement the middle values are those at random ranks of
the group, and these ranks follow a beta distribution that depends on the
group's size alone. So a few thousand ranks are drawn per group and only the
ratios at those ranks are looked up, however many players there are.
"""

from __future__ import annotations

import random
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtbase.functions import competition_of, season_year

MOVES = ["up", "down", "stayed", "changed_club"]
MINUTES = ["all", "kept", "lost"]
MIN_GAMES = 10
#: The smallest group whose median gets an interval.
MIN_PLAYERS = 20
SAMPLES = 4000


def season_pairs(fps: DataFrame) -> DataFrame:
    """Each player's form in two consecutive years: the ``ratio`` kept, the ``move`` between and whether ``minutes`` were kept."""
    season = lambda p: fps.where(F.col("games_played") >= MIN_GAMES).select(
        "person_code",
        (season_year("season_code") + int(p == "a")).alias("year"),
        competition_of("season_code").alias(f"{p}_tier"),
        *(F.col(c).alias(f"{p}_{c}") for c in ("team_code", "classic_per_game", "minutes_per_game")),
    )
    tiers = F.concat("a_tier", "b_tier")
    hundredths = lambda c: F.round(F.col(c) * 100).cast("bigint")
    return season("a").where("a_classic_per_game > 0").join(season("b"), ["person_code", "year"]).select(
        (F.col("b_classic_per_game") / F.col("a_classic_per_game")).alias("ratio"),
        F.when(tiers == "UE", "up")
        .when(tiers == "EU", "down")
        .when(F.col("a_team_code") == F.col("b_team_code"), "stayed")
        .otherwise("changed_club")
        .alias("move"),
        F.when(100 * hundredths("b_minutes_per_game") >= 80 * hundredths("a_minutes_per_game"), "kept").otherwise("lost").alias("minutes"),
    )


def middle_ranks(players: int, samples: int = SAMPLES, seed: int = 1) -> list[tuple[int, int]]:
    """Ranks, from 1, of the two middle values in samples of ``players`` values drawn with replacement from as many."""
    draw, below = random.Random(seed), (players + 1) // 2
    ranks = []
    for _ in range(samples):
        low = draw.betavariate(below, players - below + 1)
        high = low
        if players % 2 == 0:  # the least of the values above ``low``
            high += (1 - low) * (1 - draw.random() ** (1 / (players - below)))
        ranks.append(tuple(min(players, max(1, ceil(players * x))) for x in (low, high)))
    return ranks


def move_conversion(fps: DataFrame) -> DataFrame:
    """Median ratio of later to earlier form per ``move`` and ``minutes``, with its 95 % interval; a row for every group.

    Groups without players have no median, those under twenty no interval.
    """
    spark = fps.sparkSession
    group = ["move", "minutes"]
    pairs = season_pairs(fps).withColumn("minutes", F.explode(F.array(F.lit("all"), F.col("minutes"))))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy("ratio")))
    sizes = {(r.move, r.minutes): r.players for r in pairs.groupBy(*group).agg(F.count(F.lit(1)).alias("players")).collect()}
    wanted = []  # the median itself is sample 0
    for key, n in sizes.items():
        wanted += [(*key, 0, (n + 1) // 2), (*key, 0, n // 2 + 1)]
        if n >= MIN_PLAYERS:
            wanted += [(*key, i, rank) for i, ranks in enumerate(middle_ranks(n), 1) for rank in ranks]
    looked_up = spark.createDataFrame(wanted, "move string, minutes string, sample int, rank int").join(ranked, [*group, "rank"])
    medians = looked_up.groupBy(*group, "sample").agg(F.avg("ratio").alias("median"))
    drawn = F.when(F.col("sample") > 0, F.col("median"))
    found = medians.groupBy(*group).agg(
        F.max(F.when(F.col("sample") == 0, F.col("median"))).alias("median_ratio"),
        F.percentile(drawn, F.lit(0.025)).alias("low"),
        F.percentile(drawn, F.lit(0.975)).alias("high"),
    )
    every = spark.createDataFrame([(m, k, sizes.get((m, k), 0)) for m in MOVES for k in MINUTES], "move string, minutes string, players bigint")
    return every.join(found, group, "left")
