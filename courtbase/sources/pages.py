"""Seasons, clubs and announced squads from raw schedule responses.

``fetches`` is a whole fetch log (url, fetched_at, body); of each URL the newest
readable body counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtbase.functions import blank_to_null, competition_of, season_year
from courtbase.sources import feeds
from courtbase.sources.rosters import ANNOUNCED_COLUMNS

SEASONS_ROUTE = r"/competitions/[^/]+/seasons$"
CLUBS_ROUTE = r"/seasons/([^/]+)/clubs$"
SQUAD_ROUTE = r"/seasons/([^/]+)/clubs/([^/]+)/people$"
GAMES_ROUTE = r"/seasons/([^/]+)/games\?(?:[^#]*&)?offset=(\d+)"

SEASON = "code: string, competitionCode: string, name: string, alias: string, year: bigint, startDate: string, endDate: string"
CLUB = (
    "code: string, name: string, abbreviatedName: string, tvCode: string, clubPermanentName: string, clubPermanentAlias: string, "
    "country: struct<code: string, name: string>, isVirtual: boolean, images: struct<crest: string>"
)
PLAYER = "type: string, person: struct<code: string, name: string>, positionName: string, dorsal: string, endDate: string"


def _entries(chosen: DataFrame, entry: str) -> DataFrame:
    """Entries ``e`` of the bodies' ``data`` lists and their places ``pos``."""
    return chosen.select("url", "fetched_at", F.posexplode(F.from_json("body", f"data array<struct<{entry}>>")["data"]).alias("pos", "e"))


def schedule_coverage(fetches: DataFrame) -> DataFrame:
    """Per season, how completely its paged schedule was fetched.

    A page with n games holds the places from its offset to offset + n - 1;
    pages may overlap. ``missing_places`` counts those below the highest place
    held that no page holds. It and ``games_listed`` are NULL without a
    readable page; ``unreadable_pages`` counts pages that never were readable.
    """
    pages = fetches.where(F.col("url").rlike(GAMES_ROUTE)).select("url", "fetched_at", "body")
    season = F.regexp_extract("url", GAMES_ROUTE, 1).alias("season_code")
    chosen = feeds.raw_feed_scan(pages).select(
        season,
        F.regexp_extract("url", GAMES_ROUTE, 2).cast("bigint").alias("first"),
        F.coalesce(F.from_json("body", "data array<struct<gameCode: bigint>>")["data"]["gameCode"], F.array()).alias("games"),
    )
    held = chosen.select("season_code", "first", (F.col("first") + F.size("games")).alias("after")).where("after > first")
    before = Window.partitionBy("season_code").orderBy("first", "after").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.greatest(F.col("first") - F.coalesce(F.max("after").over(before), F.lit(0)), F.lit(0))
    gaps = held.select("season_code", gap.alias("gap")).groupBy("season_code").agg(F.sum("gap").alias("gap"))
    listed = chosen.select("season_code", F.explode_outer("games").alias("game")).groupBy("season_code").agg(
        F.countDistinct("game").alias("games_listed")
    )
    unreadable = (
        pages.groupBy("url").agg(F.max(feeds.readable("body")).alias("read")).groupBy(season).agg(F.count_if(~F.col("read")).alias("unreadable_pages"))
    )
    return (
        unreadable.join(listed, "season_code", "left")
        .join(gaps, "season_code", "left")
        .select(
            "season_code",
            "games_listed",
            F.when(F.col("games_listed").isNotNull(), F.coalesce("gap", F.lit(0))).cast("bigint").alias("missing_places"),
            "unreadable_pages",
        )
    )


def extract_seasons(fetches: DataFrame) -> DataFrame:
    """One row per season of the season lists, with the coverage of its schedule.

    A season on several lists comes from the one fetched last.
    """
    lists = _entries(feeds.raw_feed_scan(fetches.where(F.col("url").rlike(SEASONS_ROUTE))), SEASON)
    newest = F.struct("fetched_at", "url", -F.col("pos"))
    seasons = lists.where("e.code IS NOT NULL").groupBy(F.col("e.code").alias("season_code")).agg(F.max_by("e", newest).alias("e"))
    return seasons.join(schedule_coverage(fetches), "season_code", "left").select(
        "season_code",
        F.col("e.competitionCode").alias("competition_code"),
        "e.name",
        "e.alias",
        "e.year",
        F.col("e.startDate").alias("start_date"),
        F.col("e.endDate").alias("end_date"),
        "games_listed",
        "missing_places",
        F.coalesce("unreadable_pages", F.lit(0)).cast("bigint").alias("unreadable_pages"),
    )


def extract_clubs(fetches: DataFrame) -> DataFrame:
    """One row per club and season, as the club lists have it; of a club listed twice the first entry counts."""
    entries = _entries(feeds.raw_feed_scan(fetches.where(F.col("url").rlike(CLUBS_ROUTE))), CLUB).where("e.code <> ''")
    clubs = entries.groupBy(F.regexp_extract("url", CLUBS_ROUTE, 1).alias("season_code"), F.col("e.code").alias("team_code")).agg(
        F.min_by("e", F.struct("url", "pos")).alias("e")
    )
    return clubs.select(
        "season_code",
        "team_code",
        F.col("e.name").alias("team_name"),
        F.col("e.abbreviatedName").alias("abbreviated_name"),
        F.col("e.tvCode").alias("tv_code"),
        F.col("e.clubPermanentName").alias("club_permanent_name"),
        F.col("e.clubPermanentAlias").alias("club_permanent_alias"),
        F.col("e.country.code").alias("country_code"),
        F.col("e.country.name").alias("country_name"),
        F.col("e.isVirtual").alias("is_virtual"),
        F.col("e.images.crest").alias("crest_url"),
    )


def _latest_names(squads: DataFrame, clubs: DataFrame) -> DataFrame:
    """Per season and club of ``squads``, the club's name then or in the latest earlier season of the competition."""
    wanted = squads.select("season_code", "team_code").distinct()
    named = clubs.select(
        "team_code",
        "team_name",
        competition_of("season_code").alias("competition"),
        season_year("season_code").alias("year"),
    )
    return (
        wanted.withColumn("competition", competition_of("season_code"))
        .join(named, ["competition", "team_code"])
        .where(F.col("year") <= season_year("season_code"))
        .groupBy("season_code", "team_code")
        .agg(F.max_by("team_name", "year").alias("team_name"))
    )


def extract_squads(fetches: DataFrame) -> DataFrame:
    """Announced players from the clubs' own squad responses, which are bare lists.

    Repeated entries stay. Players new to the competition have no code yet: the
    code is then the empty string, never NULL.
    """
    chosen = feeds.raw_feed_scan(fetches.where(F.col("url").rlike(SQUAD_ROUTE)), feeds.LIST)
    code, until = F.coalesce(F.trim("e.person.code"), F.lit("")), F.substring("e.endDate", 1, 10)
    players = (
        chosen.select(
            F.regexp_extract("url", SQUAD_ROUTE, 1).alias("season_code"),
            F.regexp_extract("url", SQUAD_ROUTE, 2).alias("team_code"),
            F.explode(F.from_json("body", f"array<struct<{PLAYER}>>")).alias("e"),
        )
        .where("e.type = 'J'")
        .select(
            "season_code",
            "team_code",
            code.alias("person_code"),
            F.col("e.person.name").alias("player_name"),
            F.col("e.positionName").alias("position"),
            blank_to_null("e.dorsal").alias("dorsal"),
            F.when(until != "", until).alias("contract_until"),
            (code != "").alias("has_person_code"),
        )
    )
    names = _latest_names(players, extract_clubs(fetches))
    return players.join(names, ["season_code", "team_code"], "left").select(*ANNOUNCED_COLUMNS)
