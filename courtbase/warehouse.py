"""The warehouse: named source tables and the derived tables built from them.

A :class:`Warehouse` reads a directory holding one Parquet table per name
(``games.parquet``, ``box_players.parquet``, ...) and exposes every derived
table as a lazily built DataFrame. Nothing runs until the caller acts on a
result, so one plan per output lets Catalyst prune columns and push filters
down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbase.operators import fantasy, identity, quality, roles, season
from courtbase.sources import external, feeds, fs, live, overrides, rosters, schedule

SOURCE_TABLES = [
    "teams",
    "players",
    "games",
    "box_players",
    "box_teams",
    "shots",
    "plays",
    "spells",
    "announced",
    "nba_lines",
    "correction_lines",
    "late_signings",
    "stat_feeds",
]


class Warehouse:
    """Source tables under ``root`` and everything derived from them."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        """Where a source table lies."""
        path = f"{self.root}/{name}.{self.fmt}"
        if not fs.exists(self.spark, path) and fs.exists(self.spark, f"{self.root}/{name}"):
            path = f"{self.root}/{name}"
        return path

    def source(self, name: str) -> DataFrame:
        """One source table, read by name."""
        return self.spark.read.format(self.fmt).load(self.path(name))

    # Base tables ---------------------------------------------------------

    @cached_property
    def games(self) -> DataFrame:
        return schedule.distinct_games(self.source("games"))

    @cached_property
    def teams(self) -> DataFrame:
        return schedule.distinct_teams(self.source("teams"))

    @cached_property
    def players(self) -> DataFrame:
        return self.source("players")

    @cached_property
    def lines(self) -> DataFrame:
        """Player lines: exact copies once (collapsed before the shuffle), lines without a person code dropped."""
        return self.source("box_players").dropDuplicates().where(F.col("person_code").isNotNull())

    @cached_property
    def sides(self) -> DataFrame:
        """One team row per game side, as stored: the side table holds each side once."""
        return self.source("box_teams")

    @cached_property
    def shots(self) -> DataFrame:
        return live.clean_shots(self.source("shots"))

    @cached_property
    def plays(self) -> DataFrame:
        return live.clean_plays(self.source("plays"))

    @cached_property
    def spells(self) -> DataFrame:
        return rosters.player_spells(self.source("spells"))

    @cached_property
    def rosters(self) -> DataFrame:
        return rosters.announced_rosters(self.source("announced"))

    @cached_property
    def next_squads(self) -> DataFrame:
        """Announced players and those whose signing became known later."""
        return self.rosters.unionByName(rosters.announced_rosters(self.source("late_signings")))

    @cached_property
    def play_keys(self) -> DataFrame:
        """Play rows for jobs that only need distinct keys, minima and maxima, which repeated copies cannot change."""
        return self.__dict__["plays"] if "plays" in self.__dict__ else live.play_rows(self.source("plays"))

    @cached_property
    def external(self) -> DataFrame:
        return external.external_season(self.source("nba_lines"))

    @cached_property
    def overrides(self) -> DataFrame:
        """Validated corrections; raises when the file holds a bad row."""
        return overrides.read_overrides(self.source("correction_lines"))

    @cached_property
    def resolved_overrides(self) -> DataFrame:
        return identity.resolve_overrides(self.overrides, self.players)

    @cached_property
    def feeds(self) -> DataFrame:
        """Newest readable box-score body per URL."""
        return feeds.raw_feed_scan(self.source("stat_feeds"))

    @cached_property
    def people(self) -> DataFrame:
        return feeds.extract_people(self.feeds)

    # Materialised bases ----------------------------------------------------

    BASES = ("games", "teams", "players", "lines", "sides", "shots", "plays", "spells", "feeds")

    def materialize_bases(self, folder: str, names: tuple[str, ...] = BASES) -> "Warehouse":
        """A warehouse whose cleaned base tables are written once below ``folder`` and read back.

        Every derived table starts from the same few de-duplicated bases; a
        build that derives twenty tables would otherwise redo each de-duplication
        shuffle for every one of them. Written tables also cut the lineage, so
        a lost executor recomputes from these files instead of from the raw
        inputs. Each task writes its rows as they come: only tables that are kept
        can be worth the shuffle that gathers their seasons.
        """
        out = Warehouse(self.spark, self.root, self.fmt)
        for name in names:
            df = getattr(self, name)
            path = f"{folder.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(path)
            out.__dict__[name] = self.spark.read.schema(df.schema).parquet(path)
        return out

    # Derived tables ------------------------------------------------------

    @cached_property
    def player_season_stats(self) -> DataFrame:
        return season.player_season_stats(self.lines, self.sides, self.players)

    @cached_property
    def team_season_stats(self) -> DataFrame:
        return season.team_season_stats(self.sides, self.teams)

    @cached_property
    def shot_zones(self) -> DataFrame:
        return season.shot_zones(self.shots)

    @cached_property
    def game_completeness(self) -> DataFrame:
        return season.game_completeness(self.games, self.source("box_players"), self.source("shots"), self.play_keys)

    @cached_property
    def fantasy_points_game(self) -> DataFrame:
        return fantasy.fantasy_points_game(self.lines, self.games)

    @cached_property
    def fantasy_player_season(self) -> DataFrame:
        return fantasy.fantasy_player_season(self.fantasy_points_game, self.players)

    def draft_board(self, teams: int = 8, roster_size: int = 13, scoring: str = "classic", min_games: int = 5) -> DataFrame:
        return fantasy.draft_board(self.fantasy_player_season, teams, roster_size, scoring, min_games)

    @cached_property
    def coach_rotation_profile(self) -> DataFrame:
        return roles.coach_rotation_profile(self.sides, self.lines)

    @cached_property
    def player_role_stability(self) -> DataFrame:
        return roles.player_role_stability(self.lines, self.games, self.players)

    @cached_property
    def vacated_role(self) -> DataFrame:
        return roles.vacated_role(
            self.games, self.player_role_stability, self.fantasy_player_season, self.spells, self.lines
        )

    # Checks ----------------------------------------------------------------

    def checks(self) -> list[quality.Check]:
        """The eight checks with what each one counts as checked."""
        E, W = quality.ERROR, quality.WARNING
        return [
            quality.Check(
                "check_team_total_vs_final_score", E, lambda: self.sides,
                lambda: quality.team_total_vs_final_score(self.sides, self.games),
                ["season_code", "game_code", "is_home"],
            ),
            quality.Check(
                "check_player_sum_vs_team_total", E, lambda: self.sides,
                lambda: quality.player_sum_vs_team_total(self.lines, self.sides),
                ["season_code", "game_code", "is_home"],
            ),
            quality.Check(
                "check_pbp_points_vs_boxscore", E, lambda: self.play_keys.select("season_code", "game_code").distinct(),
                lambda: quality.pbp_points_vs_boxscore(self.plays, self.sides),
                ["season_code", "game_code", "team_code"],
            ),
            quality.Check(
                "check_shots_vs_boxscore_fga", W, lambda: self.shots.select("season_code", "game_code").distinct(),
                lambda: quality.shots_vs_boxscore_fga(self.shots, self.sides),
                ["season_code", "game_code"],
            ),
            quality.Check(
                "check_period_ranges_disjoint", W, lambda: self.play_keys.select("season_code", "game_code").distinct(),
                lambda: quality.period_ranges_disjoint(self.play_keys),
                ["season_code", "game_code", "period"],
            ),
            quality.Check(
                "check_play_number_unique", W, lambda: self.plays,
                lambda: quality.play_number_unique(self.plays),
                ["season_code", "game_code", "play_number"],
            ),
            quality.Check(
                "check_crosswalk_resolves", W, lambda: self.shots,
                lambda: quality.crosswalk_resolves(self.shots, self.plays, self.people),
                ["feed", "person_code"],
            ),
            quality.Check(
                "check_played_games_have_detail", W, lambda: self.games.where(F.col("played")),
                lambda: quality.played_games_have_detail(self.game_completeness),
                ["season_code", "game_code"],
            ),
        ]

    def quality_report(self) -> DataFrame:
        return quality.quality_report(self.checks())
