"""Coach rotations, player role stability and roles vacated between seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtbase.functions import competition_of, div, exact_mean, exact_sum, rnd, season_year

ROTATION_STYLES = ["deep", "balanced", "short"]
MIN_COACH_GAMES = 10
TEAM_MINUTES_PER_GAME = 200.0


def coach_rotation_profile(sides: DataFrame, lines: DataFrame, min_games: int = MIN_COACH_GAMES) -> DataFrame:
    """Rotation depth, minute concentration and style per coach and season.

    Per game side: players used, players with 15+ and 20+ minutes, the top
    minutes and the Herfindahl index of minute shares (sum of squared shares,
    computed as sum(m^2) / sum(m)^2 in the same pass). Styles split each
    season's coaches into three ordered tiles.
    """
    coach = sides.where(F.col("coach_code").isNotNull()).select(
        "season_code", "game_code", "is_home", "team_code", "coach_code", "coach_name"
    )
    lm = lines.select("season_code", "game_code", "is_home", (F.col("seconds_played") / 60.0).alias("m"))
    per_side = lm.groupBy("season_code", "game_code", "is_home").agg(
        F.count_if(F.col("m") > 0).alias("used"),
        F.count_if(F.col("m") >= 15).alias("p15"),
        F.count_if(F.col("m") >= 20).alias("p20"),
        F.max("m").alias("top"),
        F.sum(F.col("m") * F.col("m")).alias("_sq"),
        F.sum("m").alias("_tot"),
    ).withColumn("hhi", div("_sq", F.col("_tot") * F.col("_tot")))
    j = coach.join(per_side, ["season_code", "game_code", "is_home"], "inner")
    prof = j.groupBy("season_code", "coach_code").agg(
        F.min("coach_name").alias("coach_name"),
        F.max_by("team_code", "game_code").alias("team_code"),
        F.count(F.lit(1)).alias("games_coached"),
        F.avg("used").alias("_used"),
        F.avg("p15").alias("_p15"),
        F.avg("p20").alias("_p20"),
        exact_mean("top", 60).alias("_top"),
        F.avg("hhi").alias("_hhi"),
    )
    prof = prof.select(
        "season_code",
        "coach_code",
        "coach_name",
        "team_code",
        "games_coached",
        rnd("_used", 2).alias("avg_players_used"),
        rnd("_p15", 2).alias("avg_players_15plus"),
        rnd("_p20", 2).alias("avg_players_20plus"),
        rnd("_top", 1).alias("avg_top_minutes"),
        rnd("_hhi", 4).alias("minute_concentration"),
    )
    enough = F.col("games_coached") >= min_games
    w = Window.partitionBy("season_code").orderBy(
        enough.cast("int").desc(), F.col("avg_players_15plus").desc_nulls_last(), F.col("coach_code").asc()
    )
    tile = F.ntile(3).over(w)
    style = F.when(~enough, F.lit("insufficient_data")).otherwise(
        F.element_at(F.array(*[F.lit(s) for s in ROTATION_STYLES]), tile)
    )
    return prof.withColumn("rotation_style", style)


def player_role_stability(lines: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Availability and minute stability per player, club and season.

    ``team_games`` counts the distinct dates of played games in which the club
    has lines; it is aggregated per club first and joined back, never windowed
    over a club's whole season of lines.
    """
    g = games.select("season_code", "game_code", "utc_date", "played")
    j = lines.join(g, ["season_code", "game_code"], "inner")
    team_games = (
        j.where(F.col("played"))
        .groupBy("season_code", "team_code")
        .agg(F.count_distinct("utc_date").alias("team_games"))
    )
    on = j.where(F.col("seconds_played") > 0).withColumn("m", F.col("seconds_played") / 60.0)
    per = on.groupBy("season_code", "person_code", "team_code").agg(
        F.count(F.lit(1)).alias("games_played"),
        exact_mean("m", 60).alias("_avg"),
        F.stddev_samp("m").alias("_sd"),
        F.min("m").alias("_min"),
        F.max("m").alias("_max"),
        exact_sum("m", 60).alias("_sum"),
    )
    out = per.join(team_games, ["season_code", "team_code"], "left")
    p = players.select("person_code", F.col("name").alias("player_name"), "position_name")
    out = out.join(p, "person_code", "left")
    return out.select(
        "season_code",
        "person_code",
        "team_code",
        "player_name",
        "position_name",
        F.coalesce("team_games", F.lit(0)).cast("bigint").alias("team_games"),
        "games_played",
        rnd(div("games_played", "team_games"), 3).alias("availability"),
        rnd("_avg", 1).alias("minutes_per_game"),
        rnd("_sd", 2).alias("minutes_stddev"),
        rnd("_min", 1).alias("minutes_worst"),
        rnd("_max", 1).alias("minutes_best"),
        rnd(div("_sum", TEAM_MINUTES_PER_GAME * F.col("team_games")), 4).alias("team_minute_share"),
    )


def previous_seasons(games: DataFrame) -> DataFrame:
    """(season_code, prev_season): the same competition's next lower year present in the schedule."""
    s = games.select("season_code").distinct().select(
        "season_code", competition_of("season_code").alias("_comp"), season_year("season_code").alias("_year")
    )
    w = Window.partitionBy("_comp").orderBy("_year")
    return s.withColumn("prev_season", F.lag("season_code").over(w)).where(F.col("prev_season").isNotNull()).select(
        "season_code", "prev_season"
    )


def vacated_role(
    games: DataFrame,
    stability: DataFrame,
    fps: DataFrame,
    spells: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Minutes and fantasy production each club lost per position between consecutive seasons.

    A departure played for the club in the previous season and, this season,
    has neither a roster spell nor a box-score line there. Clubs with neither
    spells nor lines this season give no rows.
    """
    prev = previous_seasons(games)
    present = (
        spells.select("season_code", "team_code", "person_code")
        .unionByName(lines.select("season_code", "team_code", "person_code"))
        .distinct()
    )
    clubs_now = present.select("season_code", "team_code").distinct()
    before = stability.select(
        F.col("season_code").alias("prev_season"), "team_code", "person_code", "position_name", "minutes_per_game"
    )
    cand = prev.join(before, "prev_season", "inner").join(clubs_now, ["season_code", "team_code"], "left_semi")
    gone = cand.join(present, ["season_code", "team_code", "person_code"], "left_anti")
    fp = fps.select(F.col("season_code").alias("prev_season"), "person_code", "modern_per_game")
    gone = gone.join(fp, ["prev_season", "person_code"], "left")
    agg = gone.groupBy("season_code", "team_code", "position_name").agg(
        F.count(F.lit(1)).alias("departed_players"),
        exact_sum("minutes_per_game", 10).alias("_min"),
        exact_sum(F.coalesce("modern_per_game", F.lit(0.0)), 100).alias("_fan"),
        exact_mean("minutes_per_game", 10).alias("_avg"),
        F.max("minutes_per_game").alias("biggest_departure_minutes"),
    )
    return agg.select(
        "season_code",
        "team_code",
        "position_name",
        "departed_players",
        rnd("_min", 1).alias("vacated_minutes_per_game"),
        rnd("_fan", 1).alias("vacated_fantasy_per_game"),
        rnd("_avg", 1).alias("avg_departed_minutes"),
        "biggest_departure_minutes",
    )
