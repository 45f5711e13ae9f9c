"""Five-man lineups from substitutions, and how each fares.

A side starts with its five starters; each IN and OUT play changes who is on
court. Between two of a side's substitutions lies a stint. Stints are numbered
by the substitutions before them, so a play finds each side's stint by counting,
with one window over the game's plays and an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtbase.sources.live import play_points

GAME = ["season_code", "game_code"]
SUBSTITUTIONS = ["IN", "OUT"]
FIVE = 5


def starters(lines: DataFrame) -> DataFrame:
    """Per game side its starters' codes, ascending."""
    return lines.where("is_starter").groupBy(*GAME, "is_home").agg(F.array_sort(F.collect_set("person_code")).alias("starters"))


def game_status(completeness: DataFrame, plays: DataFrame, started: DataFrame) -> DataFrame:
    """Every played game, with the first ``reason`` why its lineups cannot be followed, or NULL."""
    numbers = plays.groupBy(*GAME, "play_number").agg(F.count(F.lit(1)).alias("n"))
    repeated = numbers.where("n > 1").select(*GAME).distinct().withColumn("repeated", F.lit(True))
    full = started.where(F.size("starters") == FIVE).groupBy(*GAME).agg(F.count(F.lit(1)).alias("full_sides"))
    reason = (
        F.when(~F.col("has_play_by_play"), "no plays")
        .when(~F.col("lineup_safe"), "overlapping periods")
        .when(F.col("repeated"), "repeated play number")
        .when(F.coalesce("full_sides", F.lit(0)) < 2, "not five starters on each side")
    )
    played = completeness.where("played").join(repeated, GAME, "left").join(full, GAME, "left")
    return played.select(*GAME, reason.alias("reason"))


def _is_substitution() -> Column:
    return F.coalesce(F.col("play_type").isin(SUBSTITUTIONS), F.lit(False))


def _after(on_court: Column, play: Column) -> Column:
    """Who is on court after a substitution; one that changes nothing, or names nobody, leaves all as they are."""
    person = F.array(play["person_code"])
    changed = F.when(play["play_type"] == "IN", F.array_sort(F.array_union(on_court, person))).otherwise(F.array_except(on_court, person))
    return F.when(play["person_code"].isNull(), on_court).otherwise(changed)


def stints(games: DataFrame, started: DataFrame, plays: DataFrame) -> DataFrame:
    """Who is on court for each side of ``games``, from one of its substitutions to the next.

    ``stint`` counts the side's substitutions so far. A stint holds the plays
    from ``from_play`` up to, but not including, ``to_play``; the first has no
    start and the last no end, so together they cover the game. The fold runs
    over one side's substitutions in one game, a few dozen at most.
    """
    side = lambda is_home, own, other: games.select(
        *GAME, F.lit(is_home).alias("is_home"), F.col(own).alias("team_code"), F.col(other).alias("opponent")
    )
    sides = side(True, "home_team_code", "away_team_code").union(side(False, "away_team_code", "home_team_code"))
    made = plays.where(_is_substitution()).groupBy(*GAME, "team_code").agg(
        F.array_sort(F.collect_list(F.struct("play_number", "play_type", "person_code"))).alias("changes")
    )
    nothing = F.array().cast(made.schema["changes"].dataType)
    return (
        sides.join(started, [*GAME, "is_home"])
        .join(made, [*GAME, "team_code"], "left")
        .withColumn("changes", F.coalesce("changes", nothing))
        .withColumn(
            "on_court",
            F.aggregate("changes", F.array("starters"), lambda all_, play: F.concat(all_, F.array(_after(F.element_at(all_, -1), play)))),
        )
        .select(*GAME, "team_code", "opponent", "changes", F.posexplode("on_court").alias("stint", "persons"))
        .select(
            *GAME,
            "team_code",
            "opponent",
            F.col("stint").cast("bigint").alias("stint"),
            F.get("changes", F.col("stint") - 1)["play_number"].alias("from_play"),
            F.get("changes", F.col("stint"))["play_number"].alias("to_play"),
            F.size("persons").alias("persons"),
            F.array_join("persons", "-").alias("lineup"),
        )
    )


def _tallies(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Per side of ``games`` and stint its plays, points for and points against.

    The sums follow the window in the same tasks, so a game's plays move once.
    """
    clubs = games.select(*GAME, "home_team_code", "away_team_code")
    moves = plays.join(clubs, GAME).select(
        *GAME,
        "play_number",
        F.col("team_code").alias("actor"),
        _is_substitution().alias("substitution"),
        play_points().alias("points"),
        "home_team_code",
        "away_team_code",
    )
    so_far = Window.partitionBy(*GAME).orderBy("play_number").rowsBetween(Window.unboundedPreceding, 0)
    changes = lambda team: F.count_if(F.col("substitution") & (F.col("actor") == F.col(team))).over(so_far)
    side = lambda own, other: F.struct(F.col(own).alias("team_code"), F.col(other).alias("opponent"), changes(own).alias("stint"))
    sides = F.array(side("home_team_code", "away_team_code"), side("away_team_code", "home_team_code"))
    numbered = moves.select(*GAME, "actor", "substitution", "points", sides.alias("sides"))
    on = numbered.where("NOT substitution").select(*GAME, "actor", "points", F.explode("sides").alias("side")).select("*", "side.*")
    total = lambda who: F.coalesce(F.sum(F.when(F.col("actor") == F.col(who), F.col("points"))), F.lit(0)).cast("bigint")
    return on.groupBy(*GAME, "team_code", "stint").agg(
        F.count(F.lit(1)).alias("plays"), total("team_code").alias("points_for"), total("opponent").alias("points_against")
    )


def lineup_ratings(found: DataFrame, games: DataFrame, plays: DataFrame) -> DataFrame:
    """Points for and against per club and five-man lineup while exactly these five are on court.

    ``found`` are the stints of ``games``; games without stints do not count.
    """
    sums = [F.sum(c).alias(c) for c in ("plays", "points_for", "points_against")]
    five = found.where(F.col("persons") == FIVE).select(*GAME, "team_code", "stint", "lineup")
    return (
        _tallies(games, plays)
        .join(five, [*GAME, "team_code", "stint"])
        .groupBy("season_code", "team_code", "lineup", "game_code")
        .agg(*sums)
        .groupBy("season_code", "team_code", "lineup")
        .agg(F.count(F.lit(1)).alias("games"), *sums)
        .withColumn("net_points", F.col("points_for") - F.col("points_against"))
    )
