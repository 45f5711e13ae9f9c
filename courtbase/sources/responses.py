"""Raw play-by-play, shot, people and schedule responses, flattened into warehouse rows.

``chosen`` is what :func:`courtbase.sources.feeds.raw_feed_scan` keeps of a
fetch log: the newest readable body of each URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtbase.functions import blank_to_null
from courtbase.sources import feeds, live
from courtbase.sources.rosters import SPELL_COLUMNS

LIVE_ROUTE = r"/api/(PlayByPlay|Points)\?gamecode=(\d+)&seasoncode=([^&]+)$"
STATS_ROUTE = r"/seasons/([^/]+)/games/(\d+)/stats$"
PEOPLE_ROUTE = r"/seasons/([^/]+)/people(\?|$)"
GAMES_ROUTE = r"/seasons/([^/]+)/games(\?|$)"

#: Fields of a play in a response, and the raw play table's column for each.
PLAY_FIELDS = {
    "NUMBEROFPLAY": "number_of_play",
    "CODETEAM": "codeteam",
    "PLAYER_ID": "player_id",
    "PLAYTYPE": "playtype",
    "PLAYER": "player",
    "DORSAL": "dorsal",
    "MINUTE": "minute",
    "MARKERTIME": "markertime",
    "POINTS_A": "points_a",
    "POINTS_B": "points_b",
    "COMMENT": "comment",
    "PLAYINFO": "playinfo",
}
#: Fields of a shot; the raw shot table has the same names in lower case.
SHOT_FIELDS = [
    "NUM_ANOT", "TEAM", "ID_PLAYER", "PLAYER", "ID_ACTION", "ACTION", "POINTS", "COORD_X", "COORD_Y", "ZONE", "FASTBREAK",
    "SECOND_CHANCE", "POINTS_OFF_TURNOVER", "MINUTE", "CONSOLE", "POINTS_A", "POINTS_B", "UTC",
]
NUMBERS = {"NUMBEROFPLAY", "NUM_ANOT", "MINUTE", "POINTS", "POINTS_A", "POINTS_B", "COORD_X", "COORD_Y"}
PERSON = (
    "type: string, person: struct<code: string, name: string>, club: struct<code: string, name: string>, "
    "lastTeam: string, startDate: string, endDate: string, active: boolean, dorsal: string, positionName: string"
)


def _entry(fields) -> str:
    return "struct<" + ", ".join(f"{f}: {'bigint' if f in NUMBERS else 'string'}" for f in fields) + ">"


def _live(chosen: DataFrame, route: str, body_schema: str) -> DataFrame:
    key = lambda group: F.regexp_extract("url", LIVE_ROUTE, group)
    return chosen.where(key(1) == route).select(
        "url",
        "fetched_at",
        key(3).alias("season_code"),
        key(2).cast("bigint").alias("game_code"),
        F.from_json("body", body_schema).alias("b"),
    )


def play_events(chosen: DataFrame) -> DataFrame:
    """Every play of each game's response in feed order: its place in the game, its period list and the entry ``e``."""
    lists = ", ".join(f"{name} array<{_entry(PLAY_FIELDS)}>" for name, _ in live.PERIODS)
    of_period = lambda name: F.transform(F.col(f"b.{name}"), lambda e: F.struct(F.lit(name).alias("period_source"), e.alias("e")))
    periods = F.array(*(of_period(name) for name, _ in live.PERIODS))
    return (
        _live(chosen, "PlayByPlay", lists)
        .select("url", "fetched_at", "season_code", "game_code", F.posexplode(F.flatten(F.filter(periods, lambda p: p.isNotNull()))))
        .select("url", "fetched_at", "season_code", "game_code", (F.col("pos") + 1).cast("bigint").alias("event_position"), "col.*")
    )


def extract_plays(chosen: DataFrame) -> DataFrame:
    """One row per play of the chosen play-by-play bodies; repeated entries stay."""
    raw = play_events(chosen).select(
        "season_code",
        "game_code",
        "period_source",
        F.col("fetched_at").alias("received_at"),
        *(F.col("e")[field].alias(column) for field, column in PLAY_FIELDS.items()),
    )
    return live.play_rows(raw).drop("received_at")


def ordered_plays(chosen: DataFrame) -> DataFrame:
    """Plays of the chosen bodies with ``status``: quarantined where the play number runs backwards, else clean.

    A play is quarantined when its number is not above ``highest_before``, the
    highest number of all earlier plays of its game, quarantined ones
    included; a play without a number is not above any. The window follows the
    URL, by which the bodies are already dealt, and one response bounds it.
    """
    earlier = Window.partitionBy("url").orderBy("event_position").rowsBetween(Window.unboundedPreceding, -1)
    number = F.col("e.NUMBEROFPLAY")
    above = F.col("highest_before").isNull() | F.coalesce(number > F.col("highest_before"), F.lit(False))
    return (
        play_events(chosen)
        .withColumn("highest_before", F.max(number).over(earlier))
        .select(
            "season_code",
            "game_code",
            "event_position",
            live.period_number().alias("period"),
            number.alias("play_number"),
            "highest_before",
            blank_to_null("e.PLAYTYPE").alias("play_type"),
            F.when(above, "clean").otherwise("quarantined").alias("status"),
        )
    )


def extract_shots(chosen: DataFrame) -> DataFrame:
    """One row per shot of the chosen shot bodies, cleaned like the shot table; repeated entries stay."""
    rows = _live(chosen, "Points", f"Rows array<{_entry(SHOT_FIELDS)}>").select(
        "season_code", "game_code", F.explode("b.Rows").alias("e")
    )
    return live.clean_shots(rows.select("season_code", "game_code", *(F.col("e")[f].alias(f.lower()) for f in SHOT_FIELDS)))


def _listed(chosen: DataFrame, route: str, entry: str) -> DataFrame:
    """Entries of the ``data`` lists of a season's pages."""
    return chosen.where(F.col("url").rlike(route)).select(
        F.regexp_extract("url", route, 1).alias("season_code"),
        F.explode(F.from_json("body", f"data array<struct<{entry}>>")["data"]).alias("e"),
    )


def extract_spells(chosen: DataFrame) -> DataFrame:
    """Players' roster spells (type J) of the season-wide people pages; an entry on two pages counts once."""
    return (
        _listed(chosen, PEOPLE_ROUTE, PERSON)
        .withColumn("person_code", blank_to_null("e.person.code"))
        .where((F.col("e.type") == "J") & F.col("person_code").isNotNull())
        .select(
            "season_code",
            "person_code",
            F.col("e.person.name").alias("player_name"),
            F.col("e.club.code").alias("team_code"),
            F.col("e.club.name").alias("team_name"),
            F.col("e.startDate").alias("start_date"),
            F.col("e.endDate").alias("end_date"),
            F.col("e.lastTeam").alias("previous_team"),
            F.col("e.active").alias("is_active"),
            F.col("e.dorsal").alias("dorsal"),
            F.col("e.positionName").alias("position_name"),
        )
        .select(*SPELL_COLUMNS)
        .distinct()
    )


def scheduled_games(chosen: DataFrame) -> DataFrame:
    """Season and number of every game on the schedule pages."""
    games = _listed(chosen, GAMES_ROUTE, "gameCode: bigint")
    return games.select("season_code", F.col("e.gameCode").alias("game_code")).where("game_code IS NOT NULL").distinct()


def _fetched(fetches: DataFrame, response: Column, season: Column, game: Column, has_players: Column) -> DataFrame:
    """Per game and response in a fetch log: whether any body is readable, and the newest readable one's players."""
    return (
        fetches.select(
            season.alias("season_code"),
            game.cast("bigint").alias("game_code"),
            response.alias("response"),
            has_players.alias("has_players"),
            F.when(feeds.readable("body"), F.col("fetched_at")).alias("readable_at"),
        )
        .groupBy("season_code", "game_code", "response")
        .agg(F.max("readable_at").isNotNull().alias("there"), F.max_by("has_players", "readable_at").alias("has_players"))
    )


def fetch_backlog(games: DataFrame, stats: DataFrame, live_fetches: DataFrame) -> DataFrame:
    """Responses that scheduled games still need, and whether they were never fetched or cannot be read.

    Every game needs its box score (``stats``). Only where the newest readable
    one lists home players was the game played, and then its ``plays`` and
    ``shots`` are needed too. ``games`` has one row per game; ``stats`` and
    ``live_fetches`` are whole fetch logs.
    """
    key = lambda route, group: F.regexp_extract("url", route, group)
    players = F.size(F.from_json("body", feeds.BOX_BODY_SCHEMA)["local"]["players"]) > 0
    boxes = _fetched(
        stats.where(F.col("url").rlike(STATS_ROUTE)), F.lit("stats"), key(STATS_ROUTE, 1), key(STATS_ROUTE, 2), players
    )
    feed = F.when(key(LIVE_ROUTE, 1) == "Points", "shots").otherwise("plays")
    lives = _fetched(
        live_fetches.where(F.col("url").rlike(LIVE_ROUTE)), feed, key(LIVE_ROUTE, 3), key(LIVE_ROUTE, 2), F.lit(None).cast("boolean")
    )
    played = boxes.where("there AND has_players").select("season_code", "game_code")
    needed = games.withColumn("response", F.lit("stats")).unionByName(
        games.join(played, ["season_code", "game_code"], "left_semi").withColumn(
            "response", F.explode(F.array(F.lit("plays"), F.lit("shots")))
        )
    )
    return (
        needed.join(boxes.unionByName(lives), ["season_code", "game_code", "response"], "left")
        .where(~F.coalesce("there", F.lit(False)))
        .select(
            "season_code",
            "game_code",
            "response",
            F.when(F.col("there").isNull(), "not_fetched").otherwise("unreadable").alias("reason"),
        )
    )
