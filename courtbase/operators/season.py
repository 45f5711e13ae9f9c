"""Season analytics: player and team season statistics, shot zones, game completeness.

Each function takes already de-duplicated inputs (see :class:`courtbase.Warehouse`)
and aggregates once per output grain; partial aggregation runs before every
shuffle, so a club that plays a fifth of all games only makes its own reducer
group larger by one pre-aggregated row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbase.functions import div, exact_sum, rnd
from courtbase.sources.live import FIELD_GOAL_ACTIONS

# Totals of player_season_stats: (output column, box-score column).
SEASON_SUMS: list[tuple[str, str]] = [
    ("points", "points"),
    ("rebounds_total", "rebounds_total"),
    ("rebounds_offensive", "rebounds_offensive"),
    ("rebounds_defensive", "rebounds_defensive"),
    ("assists", "assists"),
    ("steals", "steals"),
    ("turnovers", "turnovers"),
    ("blocks", "blocks_favour"),
    ("blocks_against", "blocks_against"),
    ("fouls_committed", "fouls_committed"),
    ("fouls_received", "fouls_received"),
    ("fgm", "fgm"),
    ("fga", "fga"),
    ("fg2m", "fg2m"),
    ("fg2a", "fg2a"),
    ("fg3m", "fg3m"),
    ("fg3a", "fg3a"),
    ("ftm", "ftm"),
    ("fta", "fta"),
    ("valuation", "valuation"),
    ("plus_minus", "plus_minus"),
]

# Court zone codes of the shot feed and their provisional labels.
ZONE_NAMES: dict[str, str] = {
    "A": "Restricted area",
    "B": "Paint (non-RA)",
    "C": "Mid-range baseline",
    "D": "Mid-range wing",
    "E": "Mid-range top",
    "F": "Corner 3",
    "G": "Wing 3",
    "H": "Above-break 3",
    "I": "Deep 3",
    "J": "Backcourt",
}

FREE_THROW_WEIGHT = 0.44


def player_season_stats(lines: DataFrame, sides: DataFrame, players: DataFrame) -> DataFrame:
    """Totals, per-game and per-36 figures, shooting rates and usage per player and season.

    ``lines`` are player lines (copies once, coded persons only); ``sides`` one
    team row per game side. Usage weighs the player's possessions against the
    team's over the games the player was listed for, including games sat out.
    """
    team = sides.select(
        "season_code",
        "game_code",
        "team_code",
        F.col("seconds_played").alias("t_seconds"),
        F.col("fga").alias("t_fga"),
        F.col("fta").alias("t_fta"),
        F.col("turnovers").alias("t_tov"),
    )
    joined = lines.join(team, ["season_code", "game_code", "team_code"], "left")
    agg = joined.groupBy("season_code", "person_code").agg(
        F.max_by("team_code", "game_code").alias("team_code"),
        F.count_if(F.col("seconds_played") > 0).alias("games_played"),
        F.count(F.lit(1)).alias("games_on_roster"),
        (F.sum("seconds_played") / 60.0).alias("_minutes"),
        *[F.sum(src).alias(dst) for dst, src in SEASON_SUMS],
        F.sum("t_seconds").alias("_t_seconds"),
        F.sum("t_fga").alias("_t_fga"),
        F.sum("t_fta").alias("_t_fta"),
        F.sum("t_tov").alias("_t_tov"),
    )
    gp = F.col("games_played")
    mins = F.col("_minutes")
    usage = div(
        100.0 * (F.col("fga") + FREE_THROW_WEIGHT * F.col("fta") + F.col("turnovers")) * (F.col("_t_seconds") / 60.0),
        mins * (F.col("_t_fga") + FREE_THROW_WEIGHT * F.col("_t_fta") + F.col("_t_tov")),
    )
    names = players.select("person_code", F.col("name").alias("player_name"))
    out = agg.select(
        "season_code",
        "person_code",
        "team_code",
        "games_played",
        "games_on_roster",
        rnd(mins, 1).alias("minutes"),
        *[dst for dst, _ in SEASON_SUMS],
        rnd(div("points", gp), 2).alias("points_per_game"),
        rnd(div("rebounds_total", gp), 2).alias("rebounds_per_game"),
        rnd(div("assists", gp), 2).alias("assists_per_game"),
        rnd(div(mins, gp), 2).alias("minutes_per_game"),
        rnd(div("points", 2 * (F.col("fga") + FREE_THROW_WEIGHT * F.col("fta"))), 4).alias("true_shooting_pct"),
        rnd(div(F.col("fgm") + 0.5 * F.col("fg3m"), "fga"), 4).alias("efg_pct"),
        rnd(div("fgm", "fga"), 4).alias("fg_pct"),
        rnd(div("fg3m", "fg3a"), 4).alias("fg3_pct"),
        rnd(div("ftm", "fta"), 4).alias("ft_pct"),
        rnd(usage, 2).alias("usage_pct"),
        rnd(div(36 * F.col("points"), mins), 2).alias("points_per_36"),
        rnd(div(36 * F.col("rebounds_total"), mins), 2).alias("rebounds_per_36"),
        rnd(div(36 * F.col("assists"), mins), 2).alias("assists_per_36"),
    )
    return out.join(names, "person_code", "left").select(
        "season_code", "person_code", "player_name", *[c for c in out.columns if c not in ("season_code", "person_code")]
    )


def _possessions(prefix: str = "") -> F.Column:
    p = prefix
    return (
        F.col(f"{p}fga")
        + FREE_THROW_WEIGHT * F.col(f"{p}fta")
        - F.col(f"{p}rebounds_offensive")
        + F.col(f"{p}turnovers")
    )


def with_opponent(sides: DataFrame, columns: list[str]) -> DataFrame:
    """Each game side next to the other side of the same game (``opp_`` columns).

    Sides are unique per (season, game, is_home), so one window over
    (season, game) reads the other side's value directly and replaces a
    self-join; sides without an opponent are dropped.
    """
    from pyspark.sql.window import Window

    w = Window.partitionBy("season_code", "game_code")
    opponent = []
    for c in columns:
        home = F.max(F.when(F.col("is_home"), F.col(c))).over(w)
        away = F.max(F.when(~F.col("is_home"), F.col(c))).over(w)
        opponent.append(F.when(F.col("is_home"), away).otherwise(home).alias(f"opp_{c}"))
    # One projection holds every window expression, so they run in one Window operator.
    out = sides.select("*", *opponent, F.count(F.lit(1)).over(w).alias("_sides"))
    return out.where(F.col("_sides") == 2).drop("_sides")


def team_season_stats(sides: DataFrame, teams: DataFrame) -> DataFrame:
    """Possessions, offensive and defensive ratings and Four Factors per club and season."""
    stats = ["points", "fga", "fta", "fgm", "fg3m", "rebounds_offensive", "rebounds_defensive", "turnovers"]
    paired = with_opponent(sides.select("season_code", "game_code", "team_code", "is_home", *stats), stats)
    paired = paired.withColumn("_poss", (_possessions() + _possessions("opp_")) / 2.0)
    s = paired.groupBy("season_code", "team_code").agg(
        F.count(F.lit(1)).alias("games"),
        exact_sum("_poss", 1000).alias("_poss"),
        *[F.sum(c).alias(c) for c in stats],
        *[F.sum(f"opp_{c}").alias(f"opp_{c}") for c in stats],
    )
    poss = F.col("_poss")
    names = teams.select("season_code", "team_code", "team_name")
    out = s.select(
        "season_code",
        "team_code",
        "games",
        rnd(poss, 1).alias("possessions"),
        rnd(div(100.0 * F.col("points"), poss), 2).alias("offensive_rating"),
        rnd(div(100.0 * F.col("opp_points"), poss), 2).alias("defensive_rating"),
        "points",
        rnd(div("points", "games"), 2).alias("points_per_game"),
        rnd(div(F.col("fgm") + 0.5 * F.col("fg3m"), "fga"), 4).alias("efg_pct"),
        rnd(div("turnovers", F.col("fga") + FREE_THROW_WEIGHT * F.col("fta") + F.col("turnovers")), 4).alias("tov_pct"),
        rnd(div("rebounds_offensive", F.col("rebounds_offensive") + F.col("opp_rebounds_defensive")), 4).alias("oreb_pct"),
        rnd(div("fta", "fga"), 4).alias("ft_rate"),
        "opp_points",
        rnd(div("opp_points", "games"), 2).alias("opp_points_per_game"),
        rnd(div(F.col("opp_fgm") + 0.5 * F.col("opp_fg3m"), "opp_fga"), 4).alias("opp_efg_pct"),
        rnd(
            div("opp_turnovers", F.col("opp_fga") + FREE_THROW_WEIGHT * F.col("opp_fta") + F.col("opp_turnovers")), 4
        ).alias("opp_tov_pct"),
        rnd(div("opp_rebounds_offensive", F.col("opp_rebounds_offensive") + F.col("rebounds_defensive")), 4).alias(
            "opp_oreb_pct"
        ),
        rnd(div("opp_fta", "opp_fga"), 4).alias("opp_ft_rate"),
    )
    return out.join(names, ["season_code", "team_code"], "left").select(
        "season_code", "team_code", "team_name", *[c for c in out.columns if c not in ("season_code", "team_code")]
    )


def zone_name(zone: str = "zone") -> F.Column:
    expr = F.lit("Unknown")
    for code, label in reversed(list(ZONE_NAMES.items())):
        expr = F.when(F.col(zone) == code, F.lit(label)).otherwise(expr)
    return expr


def shot_zones(shots: DataFrame) -> DataFrame:
    """Field-goal attempts, makes, FG%, points and mean location per player, club and zone."""
    fg = shots.where(F.col("action_id").isin(FIELD_GOAL_ACTIONS))
    agg = fg.groupBy("season_code", "person_code", "team_code", "zone").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("points") > 0).alias("makes"),
        F.sum("points").alias("points"),
        F.avg("coord_x").alias("_x"),
        F.avg("coord_y").alias("_y"),
    )
    return agg.select(
        "season_code",
        "person_code",
        "team_code",
        "zone",
        zone_name().alias("zone_name"),
        "attempts",
        "makes",
        rnd(div("makes", "attempts"), 4).alias("fg_pct"),
        "points",
        rnd("_x", 1).alias("avg_x"),
        rnd("_y", 1).alias("avg_y"),
    )


def period_ranges(plays: DataFrame) -> DataFrame:
    """Per game and present period: first and last play number, and the previous
    present period's last play number."""
    from pyspark.sql.window import Window

    per = plays.where(F.col("period").isNotNull()).groupBy("season_code", "game_code", "period").agg(
        F.min("play_number").alias("first_play"), F.max("play_number").alias("last_play")
    )
    w = Window.partitionBy("season_code", "game_code").orderBy("period")
    return per.withColumn("previous_last_play", F.lag("last_play").over(w))


def overlapping_periods(plays: DataFrame) -> DataFrame:
    """Periods whose first play number is not after the previous present period's last."""
    r = period_ranges(plays)
    return r.where(F.col("first_play") <= F.col("previous_last_play")).select(
        "season_code", "game_code", "period", "first_play", "previous_last_play"
    )


def game_completeness(games: DataFrame, lines: DataFrame, shots: DataFrame, plays: DataFrame) -> DataFrame:
    """Per scheduled game: played, which detail feeds exist, and whether play order is safe.

    Each detail table is reduced to its distinct game keys before the joins, so
    the joins only ever see one row per game and side table.
    """
    keys = ["season_code", "game_code"]
    has_box = lines.select(*keys).distinct().withColumn("has_boxscore", F.lit(True))
    has_shots = shots.select(*keys).distinct().withColumn("has_shots", F.lit(True))
    has_pbp = plays.select(*keys).distinct().withColumn("has_play_by_play", F.lit(True))
    unsafe = overlapping_periods(plays).select(*keys).distinct().withColumn("_unsafe", F.lit(True))
    g = games.select(*keys, "played")
    out = (
        g.join(has_box, keys, "left")
        .join(has_shots, keys, "left")
        .join(has_pbp, keys, "left")
        .join(unsafe, keys, "left")
    )
    return out.select(
        *keys,
        "played",
        F.coalesce("has_boxscore", F.lit(False)).alias("has_boxscore"),
        F.coalesce("has_shots", F.lit(False)).alias("has_shots"),
        F.coalesce("has_play_by_play", F.lit(False)).alias("has_play_by_play"),
        F.col("_unsafe").isNull().alias("lineup_safe"),
    )
