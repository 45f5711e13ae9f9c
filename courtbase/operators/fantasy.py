"""Fantasy scoring per player line, season summaries and value over replacement."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtbase.functions import div, exact_mean, exact_sum, rnd


@dataclass(frozen=True)
class ModernScoring:
    """Weights of the modern (points-league) score."""

    point: float = 1.0
    defensive_rebound: float = 1.0
    offensive_rebound: float = 1.5
    assist: float = 1.5
    steal: float = 1.5
    block: float = 1.0
    foul_drawn: float = 1.0
    missed_field_goal: float = -1.0
    missed_free_throw: float = -1.0
    turnover: float = -1.5
    shot_blocked: float = -0.5
    win: float = 1.5
    loss: float = -1.5
    foul_out: float = -5.0
    foul_out_at: int = 5
    double_threshold: float = 10.0
    double_double_bonus: float = 10.0
    triple_double_bonus: float = 30.0
    quadruple_double_bonus: float = 100.0


@dataclass(frozen=True)
class ClassicScoring:
    """The classic score scales the PIR index by the game result."""

    win_factor: float = 1.1
    loss_factor: float = 0.9


SCORING_METRICS = {"classic": "classic_per_game", "modern": "modern_per_game"}


def fantasy_points_game(
    lines: DataFrame,
    games: DataFrame,
    modern: ModernScoring = ModernScoring(),
    classic: ClassicScoring = ClassicScoring(),
) -> DataFrame:
    """Modern and classic fantasy score for every player line of a scheduled game."""
    m = modern
    g = games.select("season_code", "game_code", "round", "utc_date", "home_score", "away_score")
    j = lines.join(g, ["season_code", "game_code"], "inner")
    own = F.when(F.col("is_home"), F.col("home_score")).otherwise(F.col("away_score"))
    other = F.when(F.col("is_home"), F.col("away_score")).otherwise(F.col("home_score"))
    won = F.coalesce(own > other, F.lit(False))
    counted = ["points", "rebounds_total", "assists", "steals", "blocks_favour"]
    double_count = sum((F.col(c) >= m.double_threshold).cast("int") for c in counted)
    j = j.withColumn("team_won", won).withColumn("double_count", double_count)
    missed_fg = F.col("fga") - F.col("fgm")
    missed_ft = F.col("fta") - F.col("ftm")
    bonus = (
        F.when(F.col("double_count") >= 4, m.quadruple_double_bonus)
        .when(F.col("double_count") == 3, m.triple_double_bonus)
        .when(F.col("double_count") == 2, m.double_double_bonus)
        .otherwise(0.0)
    )
    raw_modern = (
        m.point * F.col("points")
        + m.defensive_rebound * F.col("rebounds_defensive")
        + m.offensive_rebound * F.col("rebounds_offensive")
        + m.assist * F.col("assists")
        + m.steal * F.col("steals")
        + m.block * F.col("blocks_favour")
        + m.foul_drawn * F.col("fouls_received")
        + m.missed_field_goal * missed_fg
        + m.missed_free_throw * missed_ft
        + m.turnover * F.col("turnovers")
        + m.shot_blocked * F.col("blocks_against")
        + bonus
        + F.when(F.col("team_won"), m.win).otherwise(m.loss)
        + F.when(F.col("fouls_committed") >= m.foul_out_at, m.foul_out).otherwise(0.0)
    )
    raw_classic = F.col("valuation") * F.when(F.col("team_won"), classic.win_factor).otherwise(classic.loss_factor)
    no_minutes = F.col("seconds_played") == 0
    return j.select(
        "season_code",
        "game_code",
        "person_code",
        "team_code",
        "is_home",
        "round",
        "utc_date",
        (F.col("seconds_played") / 60.0).alias("minutes"),
        "points",
        "rebounds_total",
        "assists",
        "steals",
        "blocks_favour",
        "turnovers",
        "fouls_committed",
        "fouls_received",
        missed_fg.alias("missed_fg"),
        missed_ft.alias("missed_ft"),
        F.col("valuation").alias("pir"),
        "double_count",
        F.when(no_minutes, 0.0).otherwise(rnd(raw_modern, 2)).alias("fantasy_modern"),
        F.when(no_minutes, 0.0).otherwise(rnd(raw_classic, 2)).alias("fantasy_classic"),
        "team_won",
    )


def fantasy_player_season(fpg: DataFrame, players: DataFrame) -> DataFrame:
    """Season fantasy summary per player over lines with minutes (rounded to 0.1) above 0.

    Quartiles are exact linear interpolations; a player's season is a bounded
    group (one value per game), so the exact percentile stays cheap.
    """
    played = fpg.withColumn("_m", rnd("minutes", 1)).where(F.col("_m") > 0)
    mod, cla = F.col("fantasy_modern"), F.col("fantasy_classic")
    a = played.groupBy("season_code", "person_code").agg(
        F.max_by("team_code", "game_code").alias("team_code"),
        F.count(F.lit(1)).alias("games_played"),
        exact_sum("minutes", 60).alias("_min"),
        exact_mean("minutes", 60).alias("_mpg"),
        exact_sum(mod, 100).alias("_mt"),
        exact_mean(mod, 100).alias("_mavg"),
        F.stddev_samp(mod).alias("_msd"),
        F.percentile(mod, 0.25).alias("_p25"),
        F.percentile(mod, 0.75).alias("_p75"),
        F.min(mod).alias("_worst"),
        F.max(mod).alias("_best"),
        exact_sum(cla, 100).alias("_ct"),
        exact_mean(cla, 100).alias("_cavg"),
        F.stddev_samp(cla).alias("_csd"),
        F.count_if(F.col("double_count") >= 2).alias("double_doubles"),
    )
    a = a.select(
        "season_code",
        "person_code",
        "team_code",
        "games_played",
        rnd("_min", 1).alias("minutes"),
        rnd("_mpg", 2).alias("minutes_per_game"),
        rnd("_mt", 1).alias("modern_total"),
        rnd("_mavg", 2).alias("modern_per_game"),
        rnd("_msd", 2).alias("modern_stddev"),
        rnd("_p25", 2).alias("modern_floor_p25"),
        rnd("_p75", 2).alias("modern_ceiling_p75"),
        rnd("_worst", 2).alias("modern_worst"),
        rnd("_best", 2).alias("modern_best"),
        rnd(div(36.0 * F.col("_mt"), "_min"), 2).alias("modern_per_36"),
        rnd("_ct", 1).alias("classic_total"),
        rnd("_cavg", 2).alias("classic_per_game"),
        rnd("_csd", 2).alias("classic_stddev"),
        "double_doubles",
    )
    p = players.select(
        "person_code", F.col("name").alias("player_name"), "position_name", "height_cm", "country_name"
    )
    out = a.join(p, "person_code", "left")
    ratio = F.when(F.col("modern_stddev") == 0, F.lit(None)).otherwise(
        rnd(div("modern_per_game", "modern_stddev"), 3)
    )
    return out.select(*a.columns, "player_name", "position_name", "height_cm", "country_name", ratio.alias("consistency_ratio"))


def ranked_pool(fps: DataFrame, scoring: str = "classic", min_games: int = 5) -> DataFrame:
    """Players with enough games, ranked within their season and their position by the scoring's mean."""
    if scoring not in SCORING_METRICS:
        raise ValueError(f"scoring must be one of {sorted(SCORING_METRICS)}, not {scoring!r}")
    order = F.col(SCORING_METRICS[scoring]).desc(), F.col("person_code").asc()
    pool = fps.where(F.col("games_played") >= min_games).withColumn(
        "position", F.coalesce(F.col("position_name"), F.lit("Unknown"))
    )
    by_season = Window.partitionBy("season_code").orderBy(*order)
    by_pos = Window.partitionBy("season_code", "position").orderBy(*order)
    return pool.withColumn("overall_rank", F.row_number().over(by_season)).withColumn("pos_rank", F.row_number().over(by_pos))


def draft_board(
    fps: DataFrame,
    teams: int = 8,
    roster_size: int = 13,
    scoring: str = "classic",
    min_games: int = 5,
) -> DataFrame:
    """Value over replacement per player, season and position.

    With ``D = teams * roster_size`` drafted players per season, a position's
    slots are its share of the top D (at least one); its replacement level is
    the lowest metric within those slots. Each season ranks alone. The windows
    run over one aggregated row per player-season.
    """
    ranked = ranked_pool(fps, scoring, min_games)
    metric = F.col(SCORING_METRICS[scoring])
    drafted = teams * roster_size
    season, position = Window.partitionBy("season_code"), Window.partitionBy("season_code", "position")
    in_top = F.count_if(F.col("overall_rank") <= drafted)
    slots = F.greatest(F.lit(1), rnd(drafted * in_top.over(position) / in_top.over(season), 0).cast("int"))
    with_slots = ranked.withColumn("_slots", slots)
    within = F.when(F.col("pos_rank") <= F.col("_slots"), metric)
    out = with_slots.withColumn("replacement_level", F.min(within).over(position))
    diff = metric - F.col("replacement_level")
    return out.select(
        "season_code",
        "person_code",
        F.col("overall_rank").cast("int").alias("overall_rank"),
        F.col("pos_rank").cast("int").alias("pos_rank"),
        "player_name",
        "position",
        "team_code",
        "games_played",
        "minutes_per_game",
        "modern_per_game",
        "modern_total",
        "modern_stddev",
        "modern_floor_p25",
        "modern_ceiling_p75",
        "consistency_ratio",
        "double_doubles",
        "classic_per_game",
        rnd("replacement_level", 2).alias("replacement_level"),
        rnd(diff, 2).alias("vorp_per_game"),
        rnd(diff * F.col("games_played"), 1).alias("vorp_total"),
        F.lit(scoring).alias("scoring_system"),
        F.lit(teams).cast("int").alias("league_teams"),
        F.lit(roster_size).cast("int").alias("roster_size"),
    )
