"""Raw box-score responses: choose one readable body per URL and flatten it.

A fetch log row is ``(url, fetched_at, body)``. Bodies can be cut off mid-text
or fetched more than once; the newest body that parses as one JSON object wins.
Everything here is a narrow parse-and-explode pipeline plus one aggregation on
``url``, whose partial (map-side) step keeps a single body per URL per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtbase.functions import blank_to_null

# Box-score stat fields of the feed, in the feed's order, and the warehouse
# column each one becomes.
STAT_FIELDS: list[tuple[str, str]] = [
    ("timePlayed", "seconds_played"),
    ("valuation", "valuation"),
    ("points", "points"),
    ("fieldGoalsMade2", "fg2m"),
    ("fieldGoalsAttempted2", "fg2a"),
    ("fieldGoalsMade3", "fg3m"),
    ("fieldGoalsAttempted3", "fg3a"),
    ("freeThrowsMade", "ftm"),
    ("freeThrowsAttempted", "fta"),
    ("fieldGoalsMadeTotal", "fgm"),
    ("fieldGoalsAttemptedTotal", "fga"),
    ("totalRebounds", "rebounds_total"),
    ("defensiveRebounds", "rebounds_defensive"),
    ("offensiveRebounds", "rebounds_offensive"),
    ("assistances", "assists"),
    ("steals", "steals"),
    ("turnovers", "turnovers"),
    ("blocksFavour", "blocks_favour"),
    ("blocksAgainst", "blocks_against"),
    ("foulsCommited", "fouls_committed"),
    ("foulsReceived", "fouls_received"),
    ("plusMinus", "plus_minus"),
]

STAT_COLUMNS: list[str] = [name for _, name in STAT_FIELDS]

_STATS = T.StructType(
    [T.StructField("startFive", T.BooleanType())]
    + [T.StructField(src, T.DoubleType()) for src, _ in STAT_FIELDS]
)
_NAMED = T.StructType([T.StructField("code", T.StringType()), T.StructField("name", T.StringType())])
_PLAYER = T.StructType(
    [
        T.StructField(
            "player",
            T.StructType(
                [
                    T.StructField("person", _NAMED),
                    T.StructField("club", T.StructType([T.StructField("code", T.StringType())])),
                    T.StructField("dorsal", T.StringType()),
                    T.StructField("positionName", T.StringType()),
                ]
            ),
        ),
        T.StructField("stats", _STATS),
    ]
)
_SIDE = T.StructType(
    [
        T.StructField("coach", _NAMED),
        T.StructField("players", T.ArrayType(_PLAYER)),
        T.StructField("total", _STATS),
    ]
)
BOX_BODY_SCHEMA = T.StructType([T.StructField("local", _SIDE), T.StructField("road", _SIDE)])


OBJECT, LIST = "{", "["


def readable(body: str | Column, *kinds: str) -> Column:
    """True when the text parses as exactly one JSON value of the given kinds; by default only an object will do."""
    text = F.col(body) if isinstance(body, str) else body
    # The parser ignores text after a complete value, so the body is read as the first of two elements, an end mark second.
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of body"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == "end of body") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    start = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    return F.coalesce(whole & start.isin(*(kinds or (OBJECT,))), F.lit(False))


def raw_feed_scan(fetches: DataFrame, *kinds: str) -> DataFrame:
    """Newest readable body per URL; URLs with no readable body drop out.

    URLs are compared exactly, so case and spacing are kept. ``kinds`` are those
    of :func:`readable`.
    """
    chosen = (
        fetches.where(readable("body", *kinds))
        .groupBy("url")
        .agg(F.max_by(F.struct("fetched_at", "body"), "fetched_at").alias("c"))
    )
    return chosen.select("url", F.col("c.fetched_at").alias("fetched_at"), F.col("c.body").alias("body"))


# Route of a box-score response in the fetch log: .../competitions/<c>/seasons/<s>/games/<n>/stats.
# The log also holds other responses (schedules, clubs, people); only this route is a box score.
BOX_SCORE_ROUTE = r"/competitions/[^/]+/seasons/[^/]+/games/\d+/stats/?$"


def box_score_responses(chosen: DataFrame) -> DataFrame:
    """The chosen bodies whose URL is a box-score route."""
    return chosen.where(F.col("url").rlike(BOX_SCORE_ROUTE))


def _url_keys(url: Column) -> list[Column]:
    return [
        F.regexp_extract(url, r"/competitions/([^/]+)/", 1).alias("competition"),
        F.regexp_extract(url, r"/seasons/([^/]+)/", 1).alias("season_code"),
        F.regexp_extract(url, r"/games/(\d+)", 1).cast("bigint").alias("game_code"),
    ]


def box_sides(chosen: DataFrame) -> DataFrame:
    """One row per side present in each chosen body.

    Columns: competition, season_code, game_code, is_home, side_order (0 for
    the home side) and the side struct (coach, players, total). ``side_team``
    is the first non-empty trimmed club code among the side's players.
    """
    parsed = box_score_responses(chosen).select(
        *_url_keys(F.col("url")), F.from_json("body", BOX_BODY_SCHEMA).alias("b")
    )
    sides = parsed.select(
        "competition",
        "season_code",
        "game_code",
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("is_home"), F.lit(0).alias("side_order"), F.col("b.local").alias("side")),
                F.struct(F.lit(False).alias("is_home"), F.lit(1).alias("side_order"), F.col("b.road").alias("side")),
            )
        ),
    ).where(F.col("side").isNotNull())
    clubs = F.transform(F.col("side.players"), lambda p: blank_to_null(p["player"]["club"]["code"]))
    return sides.withColumn("side_team", F.get(F.filter(clubs, lambda c: c.isNotNull()), 0))


def _stats_columns(stats: Column) -> list[Column]:
    return [stats[src].alias(dst) for src, dst in STAT_FIELDS]


def player_entries(sides: DataFrame) -> DataFrame:
    """Every players[] element of every side with its list position."""
    return sides.select(
        "competition",
        "season_code",
        "game_code",
        "is_home",
        "side_order",
        F.posexplode("side.players").alias("list_pos", "p"),
    ).withColumn("person_code", blank_to_null(F.col("p.player.person.code")))


def extract_player_lines(chosen: DataFrame) -> DataFrame:
    """One row per player line and game side of the chosen bodies."""
    entries = player_entries(box_sides(chosen)).where(F.col("person_code").isNotNull())
    stats = F.col("p.stats")
    return entries.select(
        "season_code",
        "game_code",
        "person_code",
        F.trim(F.col("p.player.club.code")).alias("team_code"),
        "is_home",
        F.trim(F.col("p.player.dorsal")).alias("dorsal"),
        F.coalesce(stats["startFive"] & (stats["timePlayed"] > 0), F.lit(False)).alias("is_starter"),
        *_stats_columns(stats),
    )


def extract_team_lines(chosen: DataFrame) -> DataFrame:
    """One row per game side with the side's total stats."""
    return box_sides(chosen).select(
        "season_code",
        "game_code",
        F.col("side_team").alias("team_code"),
        "is_home",
        *_stats_columns(F.col("side.total")),
    )


def extract_coaches(chosen: DataFrame) -> DataFrame:
    """Head coach per game side where the body names one."""
    sides = box_sides(chosen).withColumn("coach_code", blank_to_null(F.col("side.coach.code")))
    return sides.where(F.col("coach_code").isNotNull()).select(
        "season_code",
        "game_code",
        F.col("side_team").alias("team_code"),
        "is_home",
        "coach_code",
        F.col("side.coach.name").alias("coach_name"),
    )


def extract_people(chosen: DataFrame) -> DataFrame:
    """Person dimension: the first sighting of each person code wins.

    Sightings are ordered by competition, season, game, side (home first) and
    list position; the winner's name is kept exactly as written.
    """
    entries = player_entries(box_sides(chosen)).where(F.col("person_code").isNotNull())
    order = F.struct("competition", "season_code", "game_code", "side_order", "list_pos")
    first = entries.groupBy("person_code").agg(
        F.min_by(F.struct(F.col("p.player.person.name").alias("name"), F.col("p.player.positionName").alias("pos")), order).alias("s")
    )
    return first.select("person_code", F.col("s.name").alias("name"), F.col("s.pos").alias("position_name"))


def loaded_games(chosen: DataFrame) -> DataFrame:
    """(season_code, game_code) of chosen box-score bodies whose home player list is non-empty."""
    parsed = box_score_responses(chosen).select(
        *_url_keys(F.col("url")), F.from_json("body", BOX_BODY_SCHEMA).alias("b")
    )
    return (
        parsed.where(F.coalesce(F.size("b.local.players") > 0, F.lit(False)))
        .select("season_code", "game_code")
        .distinct()
    )


def ingest_progress(games: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per season: scheduled, played and loaded games, and played games still missing a body."""
    sched = games.select("season_code", "game_code", "played").distinct()
    loaded = loaded_games(chosen).withColumn("loaded", F.lit(True))
    g = sched.join(loaded, ["season_code", "game_code"], "left")
    return g.groupBy("season_code").agg(
        F.count_distinct("game_code").alias("games_scheduled"),
        F.count_distinct(F.when(F.col("played"), F.col("game_code"))).alias("games_played"),
        F.count_distinct(F.when(F.col("loaded"), F.col("game_code"))).alias("games_loaded"),
        F.count_distinct(F.when(F.col("played") & F.col("loaded").isNull(), F.col("game_code"))).alias("games_skipped"),
    )
