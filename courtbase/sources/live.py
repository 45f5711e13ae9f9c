"""Live shot and play-by-play feeds: raw field values cleaned into warehouse rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbase.functions import blank_to_null, is_flag_set, person_code_from_raw

# Period array names of the play-by-play feed and the period number of each;
# every overtime is delivered in the one ExtraTime array.
PERIODS: list[tuple[str, int]] = [
    ("FirstQuarter", 1),
    ("SecondQuarter", 2),
    ("ThirdQuarter", 3),
    ("ForthQuarter", 4),
    ("ExtraTime", 5),
]

FIELD_GOAL_ACTIONS = ["2FGA", "2FGM", "3FGA", "3FGM"]


def period_number(period_source: str = "period_source"):
    expr = F.lit(None).cast("bigint")
    for name, number in reversed(PERIODS):
        expr = F.when(F.col(period_source) == name, F.lit(number).cast("bigint")).otherwise(expr)
    return expr


#: Bits of the filter that finds rows with copies, in maps of the size that Spark's bitmap aggregate makes (4 KB).
FILTER_BITS = 1 << 27
MAP_BITS = 1 << 15


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.dropDuplicates()`` for many wide rows of which few have copies.

    Only hashes of all rows are shuffled. Those that occur more than once mark
    their bits in a filter of at most 16 MB, which every task gets. A row whose
    bit is not marked has no copy and stays where it is, with just the columns
    that the caller reads. The others, and the few that share a bit with them,
    are compared in every column. Both aggregates collapse copies in each task
    first, so a row copied many times never gathers in one task.
    """
    bit = F.pmod(F.xxhash64(*rows.columns), F.lit(FILTER_BITS))
    hashes = rows.select(F.xxhash64(*rows.columns).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    marked = hashes.where("n > 1").select(F.pmod("hash", F.lit(FILTER_BITS)).alias("bit"))
    maps = (
        marked.select(F.shiftright("bit", 15).alias("filter_map"), (F.col("bit") % MAP_BITS).alias("position"))
        .repartition("filter_map")
        .groupBy("filter_map")
        .agg(F.bitmap_construct_agg("position").alias("filter_bits"))
    )
    position = F.col("filter_bit") % MAP_BITS
    byte = F.conv(F.hex(F.substring("filter_bits", F.shiftright(position, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    found = (
        rows.withColumn("filter_bit", bit)
        .withColumn("filter_map", F.shiftright("filter_bit", 15))
        .join(F.broadcast(maps), "filter_map", "left")
        .withColumn("may_repeat", F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False)))
    )
    once, again = (found.where(c).select(*rows.columns) for c in ("NOT may_repeat", "may_repeat"))
    return once.union(again.dropDuplicates())


def clean_shots(shots: DataFrame) -> DataFrame:
    """Shot feed with trimmed codes, resolved person codes and boolean flags."""
    return shots.select(
        "season_code",
        "game_code",
        F.col("num_anot").alias("sequence"),
        blank_to_null("team").alias("team_code"),
        person_code_from_raw("id_player").alias("person_code"),
        F.col("player").alias("player_name"),
        blank_to_null("id_action").alias("action_id"),
        "action",
        "points",
        "coord_x",
        "coord_y",
        blank_to_null("zone").alias("zone"),
        is_flag_set("fastbreak").alias("is_fastbreak"),
        is_flag_set("second_chance").alias("is_second_chance"),
        is_flag_set("points_off_turnover").alias("is_points_off_turnover"),
        "minute",
        blank_to_null("console").alias("console_clock"),
        F.col("points_a").alias("score_home"),
        F.col("points_b").alias("score_away"),
        blank_to_null("utc").alias("utc_raw"),
    )


def clean_plays(plays: DataFrame) -> DataFrame:
    """Play-by-play rows, redelivered copies once, with period numbers and clean codes.

    Repeated play numbers and overlapping periods are kept; the checks report them.
    """
    return play_rows(distinct_rows(plays))


def play_rows(plays: DataFrame) -> DataFrame:
    """Raw play rows with period numbers and clean codes, as they come (no de-duplication)."""
    return plays.select(
        "season_code",
        "game_code",
        period_number().alias("period"),
        "period_source",
        F.col("number_of_play").alias("play_number"),
        blank_to_null("playtype").alias("play_type"),
        F.col("playinfo").alias("play_info"),
        blank_to_null("codeteam").alias("team_code"),
        person_code_from_raw("player_id").alias("person_code"),
        F.col("player").alias("player_name"),
        blank_to_null("dorsal").alias("dorsal"),
        "minute",
        blank_to_null("markertime").alias("marker_time"),
        F.col("points_a").alias("score_home"),
        F.col("points_b").alias("score_away"),
        "comment",
        "received_at",
    )


def play_points() -> F.Column:
    """Points a cleaned play scores: 2 per 2FGM, 3 per 3FGM, 1 per FTM."""
    t = F.col("play_type")
    return F.when(t == "2FGM", 2).when(t == "3FGM", 3).when(t == "FTM", 1).otherwise(0)


def person_crosswalk(shots: DataFrame, plays: DataFrame) -> DataFrame:
    """Each raw player id seen in the live feeds, exactly as stored, and its person code."""
    ids = (
        shots.select(F.lit("shots").alias("feed"), F.col("id_player").alias("raw_id"))
        .unionByName(plays.select(F.lit("plays").alias("feed"), F.col("player_id").alias("raw_id")))
        .where(F.col("raw_id").isNotNull())
        .distinct()
    )
    return ids.withColumn("person_code", person_code_from_raw("raw_id"))
