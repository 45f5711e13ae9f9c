"""One entry point per query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the input tables as ``<name>.parquet``. Parameters take
the defaults a scheduled run uses: the last played season is ``E2025`` and
the announced one ``E2026``. Lookups that need one player, club or game pick
it from the data with a small ranked query (the busiest one), so every job
reads its inputs whole and its work grows with them.

Jobs that write (builds, exports, side-table reloads) write below the shared
working folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbase import session
from courtbase.operators import approx, conversion, court, identity, lineups, linking, quality, shooting, standings, studies
from courtbase.operators import rosters as R
from courtbase.plans import build, lookups
from courtbase.sources import feeds, live, pages, responses, schedule
from courtbase.streaming import responses as arrivals
from courtbase.warehouse import Warehouse

log = logging.getLogger(__name__)

PREV = "E2025"
NEXT = "E2026"


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


def _first(df: DataFrame, *cols: str):
    """The first row of a ranked query (one row to the driver)."""
    row = df.select(*cols).limit(1).collect()
    if not row:
        raise lookups.QueryError("no data to choose a default from")
    return row[0]


def busiest_player(wh: Warehouse):
    """(person_code, season_code) of the player-season with the most games played."""
    s = wh.player_season_stats.orderBy(F.col("games_played").desc(), F.col("minutes").desc(), "person_code", "season_code")
    return _first(s, "person_code", "season_code")


def busiest_club(wh: Warehouse) -> str:
    t = wh.team_season_stats.groupBy("team_code").agg(F.sum("games").alias("g")).orderBy(F.col("g").desc(), "team_code")
    return _first(t, "team_code").team_code


def busiest_game(wh: Warehouse):
    g = wh.lines.groupBy("season_code", "game_code").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("season_code").desc(), F.col("game_code").desc()
    )
    return _first(g, "season_code", "game_code")


def biggest_squad(wh: Warehouse, season: str) -> str:
    r = (
        wh.rosters.where(F.col("season_code") == season)
        .groupBy("team_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "team_code")
    )
    return _first(r, "team_code").team_code


# Sources --------------------------------------------------------------------


def raw_feed_scan(spark, source_dir):
    return _wh(spark, source_dir).feeds


def extract_player_lines(spark, source_dir):
    return feeds.extract_player_lines(_wh(spark, source_dir).feeds)


def extract_team_lines(spark, source_dir):
    return feeds.extract_team_lines(_wh(spark, source_dir).feeds)


def extract_coaches(spark, source_dir):
    return feeds.extract_coaches(_wh(spark, source_dir).feeds)


def extract_people(spark, source_dir):
    return _wh(spark, source_dir).people


def _chosen(spark, source_dir, log):
    return feeds.raw_feed_scan(_wh(spark, source_dir).source(log))


def extract_plays(spark, source_dir):
    return responses.extract_plays(_chosen(spark, source_dir, "live_feeds"))


def extract_shots(spark, source_dir):
    return responses.extract_shots(_chosen(spark, source_dir, "live_feeds"))


def extract_spells(spark, source_dir):
    return responses.extract_spells(_chosen(spark, source_dir, "schedule_feeds"))


def ingest_responses(spark, source_dir):
    """Every response of the three fetch logs, taken in as a stream."""
    wh = _wh(spark, source_dir)
    work = session.fresh_dir(spark, "ingest_responses")
    streams = [arrivals.table_stream(spark, wh.path(log)) for log in ("stat_feeds", "schedule_feeds", "live_feeds")]
    return arrivals.ingest_responses(spark, streams, f"{work}/store", f"{work}/checkpoint")


def extract_seasons(spark, source_dir):
    return pages.extract_seasons(_wh(spark, source_dir).source("schedule_feeds"))


def extract_clubs(spark, source_dir):
    return pages.extract_clubs(_wh(spark, source_dir).source("schedule_feeds"))


def extract_squads(spark, source_dir):
    """Squads of the clubs' own responses, loaded into a table in which they replace the seasons they belong to."""
    squads = pages.extract_squads(_wh(spark, source_dir).source("schedule_feeds"))
    return build.replace_seasons(spark, squads, f"{session.fresh_dir(spark, 'squads')}/announced_rosters")


def quarantined_plays(spark, source_dir):
    """The plays set aside; clean and quarantined ones are written side by side, as partitions of one table."""
    plays = responses.ordered_plays(_chosen(spark, source_dir, "live_feeds"))
    path = f"{session.fresh_dir(spark, 'ordered_plays')}/plays"
    plays.write.partitionBy("status").parquet(path)
    return spark.read.schema(plays.schema).parquet(path).where("status = 'quarantined'").drop("status")


def fetch_backlog(spark, source_dir):
    wh = _wh(spark, source_dir)
    games = responses.scheduled_games(_chosen(spark, source_dir, "schedule_feeds"))
    return responses.fetch_backlog(games, wh.source("stat_feeds"), wh.source("live_feeds"))


def ingest_progress(spark, source_dir):
    wh = _wh(spark, source_dir)
    return feeds.ingest_progress(wh.source("games"), wh.feeds)


def clean_shots(spark, source_dir):
    return _wh(spark, source_dir).shots


def clean_plays(spark, source_dir):
    return _wh(spark, source_dir).plays


def person_crosswalk(spark, source_dir):
    wh = _wh(spark, source_dir)
    return live.person_crosswalk(wh.source("shots"), wh.source("plays"))


def player_spells(spark, source_dir):
    return _wh(spark, source_dir).spells


def announced_rosters(spark, source_dir):
    """Normalised squads, reloaded season by season into the side table."""
    rows = _wh(spark, source_dir).rosters
    return build.replace_seasons(spark, rows, session.fresh_dir(spark, "announced_rosters"))


def external_season(spark, source_dir):
    return _wh(spark, source_dir).external


def read_overrides(spark, source_dir):
    return _wh(spark, source_dir).overrides


def resolve_overrides(spark, source_dir):
    return _wh(spark, source_dir).resolved_overrides


def name_keys(spark, source_dir):
    return identity.name_keys(_wh(spark, source_dir).players)


def discover_seasons(spark, source_dir):
    return schedule.discover_seasons(_wh(spark, source_dir).source("games"))


def extract_schedule(spark, source_dir):
    wh = _wh(spark, source_dir)
    return schedule.extract_schedule(wh.source("games"), wh.source("teams"))


# Season analytics -------------------------------------------------------------


def player_season_stats(spark, source_dir):
    return _wh(spark, source_dir).player_season_stats


def team_season_stats(spark, source_dir):
    return _wh(spark, source_dir).team_season_stats


def shot_zones(spark, source_dir):
    return _wh(spark, source_dir).shot_zones


def game_completeness(spark, source_dir):
    return _wh(spark, source_dir).game_completeness


def fantasy_points_game(spark, source_dir):
    return _wh(spark, source_dir).fantasy_points_game


def fantasy_player_season(spark, source_dir):
    return _wh(spark, source_dir).fantasy_player_season


def draft_board(spark, source_dir, teams=8, roster_size=13, scoring="classic"):
    return _wh(spark, source_dir).draft_board(teams, roster_size, scoring)


def coach_rotation_profile(spark, source_dir):
    return _wh(spark, source_dir).coach_rotation_profile


def player_role_stability(spark, source_dir):
    return _wh(spark, source_dir).player_role_stability


def vacated_role(spark, source_dir):
    return _wh(spark, source_dir).vacated_role


def best_true_shooting(spark, source_dir):
    return lookups.best_true_shooting(_wh(spark, source_dir))


def approx_minutes_quantiles(spark, source_dir):
    wh = _wh(spark, source_dir)
    return approx.approx_minutes_quantiles(wh.lines, wh.players)


def approx_distinct_players(spark, source_dir):
    return approx.approx_distinct_players(_wh(spark, source_dir).plays)


# Rosters and transfers ----------------------------------------------------------


def last_spell(spark, source_dir, season=PREV):
    return R.last_spell(_wh(spark, source_dir).spells, season)


def minute_pressure(spark, source_dir, prev=PREV, next_season=NEXT):
    wh = _wh(spark, source_dir)
    return R.minute_pressure(wh.rosters, wh.spells, wh.player_season_stats, wh.games, prev, next_season)


def transfers(spark, source_dir, prev=PREV, next_season=NEXT):
    wh = _wh(spark, source_dir)
    return R.transfers(wh.rosters, wh.spells, wh.fantasy_points_game, prev, next_season)


def unsigned_players(spark, source_dir, prev=PREV, next_season=NEXT):
    wh = _wh(spark, source_dir)
    return R.unsigned_players(wh.rosters, wh.spells, wh.fantasy_points_game, wh.players, prev, next_season)


def departures(spark, source_dir, prev=PREV, next_season=NEXT, team=None):
    wh = _wh(spark, source_dir)
    return R.departures(wh.rosters, wh.spells, wh.player_season_stats, wh.fantasy_points_game, prev, next_season, team)


def squad_status(spark, source_dir, prev=PREV, next_season=NEXT, team=None):
    wh = _wh(spark, source_dir)
    return R.squad_status(wh.rosters, wh.spells, wh.player_season_stats, wh.fantasy_points_game, prev, next_season, team)


def minute_budget(spark, source_dir, prev=PREV, next_season=NEXT):
    return R.minute_budget(
        departures(spark, source_dir, prev, next_season), squad_status(spark, source_dir, prev, next_season)
    )


def second_tier_fallback(spark, source_dir, prev=PREV, next_season=NEXT):
    wh = _wh(spark, source_dir)
    return R.second_tier_fallback(wh.next_squads, wh.fantasy_points_game, wh.resolved_overrides, prev, next_season)


def external_fallback(spark, source_dir, prev=PREV, next_season=NEXT):
    wh = _wh(spark, source_dir)
    return R.external_fallback(wh.rosters, wh.fantasy_points_game, wh.overrides, wh.external, next_season)


def adjusted_draft_board(spark, source_dir):
    return lookups.adjusted_draft_board(_wh(spark, source_dir), season=PREV, next_season=NEXT)


def unsigned_report(spark, source_dir, prev=PREV, next_season=NEXT):
    return lookups.unsigned_report(_wh(spark, source_dir), next_season, prev)


def lineup_ratings(spark, source_dir):
    """Ratings of all five-man lineups; their stints and the games left out are written beside each other."""
    wh = _wh(spark, source_dir)
    work = session.fresh_dir(spark, "lineups")

    def written(df, name):
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    completeness = wh.game_completeness  # named before the cleaned plays, so it takes the raw ones and drops no copies
    started = lineups.starters(wh.lines)
    # Three steps read the plays, so their copies are dropped once and the result is written.
    plays = written(wh.plays.select(*lineups.GAME, "play_number", "play_type", "team_code", "person_code"), "plays")
    status = written(lineups.game_status(completeness, plays, started), "games")
    counted = wh.games.join(status.where("reason IS NULL"), lineups.GAME, "left_semi")
    stints = written(lineups.stints(counted, started, plays), "stints")
    return lineups.lineup_ratings(stints, counted, plays)


def zone_geometry(spark, source_dir):
    return court.zone_geometry(_wh(spark, source_dir).shots)


def shot_making(spark, source_dir):
    """Points above what each player's shots bring on average; logs how well the chances fit."""
    chances = shooting.shot_chances(_wh(spark, source_dir).shots)
    found = shooting.fit(chances).first()
    log.info("%s shots: log loss %s, with plain shares %s", found.attempts, found.log_loss, found.plain_log_loss)
    return shooting.shot_making(chances)


def move_conversion(spark, source_dir):
    return conversion.move_conversion(_wh(spark, source_dir).fantasy_player_season)


def link_external_players(spark, source_dir):
    wh = _wh(spark, source_dir)
    return linking.link_external_players(wh.rosters, wh.source("nba_lines"))


def round_standings(spark, source_dir):
    return standings.round_standings(_wh(spark, source_dir).games)


def team_strength(spark, source_dir):
    return standings.team_strength(_wh(spark, source_dir).games)


def pressure_backtest(spark, source_dir):
    wh = _wh(spark, source_dir)
    return studies.pressure_backtest(wh.games, wh.spells, wh.player_season_stats, wh.fantasy_player_season)


def scoring_sensitivity(spark, source_dir):
    wh = _wh(spark, source_dir)
    return studies.scoring_sensitivity(wh.lines, wh.games, wh.players)


# Checks ---------------------------------------------------------------------------


def check_team_total_vs_final_score(spark, source_dir):
    wh = _wh(spark, source_dir)
    return quality.team_total_vs_final_score(wh.sides, wh.games)


def check_player_sum_vs_team_total(spark, source_dir):
    wh = _wh(spark, source_dir)
    return quality.player_sum_vs_team_total(wh.lines, wh.sides)


def check_pbp_points_vs_boxscore(spark, source_dir):
    wh = _wh(spark, source_dir)
    return quality.pbp_points_vs_boxscore(wh.plays, wh.sides)


def check_shots_vs_boxscore_fga(spark, source_dir):
    wh = _wh(spark, source_dir)
    return quality.shots_vs_boxscore_fga(wh.shots, wh.sides)


def check_period_ranges_disjoint(spark, source_dir):
    return quality.period_ranges_disjoint(_wh(spark, source_dir).play_keys)


def check_play_number_unique(spark, source_dir):
    return quality.play_number_unique(_wh(spark, source_dir).plays)


def check_crosswalk_resolves(spark, source_dir):
    wh = _wh(spark, source_dir)
    return quality.crosswalk_resolves(wh.shots, wh.plays, wh.people)


def check_played_games_have_detail(spark, source_dir):
    return quality.played_games_have_detail(_wh(spark, source_dir).game_completeness)


def quality_report(spark, source_dir):
    """The report over all checks; the plays, which several checks read, are cleaned and written once."""
    return _wh(spark, source_dir).materialize_bases(session.fresh_dir(spark, "report-bases"), ("plays",)).quality_report()


def coverage(spark, source_dir):
    return lookups.coverage(_wh(spark, source_dir))


def season_game_counts(spark, source_dir):
    return lookups.season_game_counts(_wh(spark, source_dir))


def table_profile(spark, source_dir):
    return lookups.table_profile(lookups.warehouse_tables(_wh(spark, source_dir)))


# Lookups ----------------------------------------------------------------------------


def search_players(spark, source_dir, name="an", season=None, limit=10):
    return lookups.search_players(_wh(spark, source_dir), name, season, limit)


def search_teams(spark, source_dir, name="an", season=None):
    return lookups.search_teams(_wh(spark, source_dir), name, season)


def player_stats_lookup(spark, source_dir, per_mode="per_game"):
    wh = _wh(spark, source_dir)
    return lookups.player_stats_lookup(wh, busiest_player(wh).person_code, None, per_mode)


def team_stats_lookup(spark, source_dir):
    wh = _wh(spark, source_dir)
    return lookups.team_stats_lookup(wh, busiest_club(wh))


def game_boxscore(spark, source_dir):
    """Header, team totals, player lines and completeness of the busiest game."""
    wh = _wh(spark, source_dir)
    g = busiest_game(wh)
    return lookups.as_one_table(lookups.game_boxscore(wh, g.season_code, g.game_code))


def shot_chart(spark, source_dir):
    wh = _wh(spark, source_dir)
    return lookups.shot_chart(wh, team_code=busiest_club(wh))


def run_sql(spark, source_dir, sql="SELECT season_code, COUNT(*) AS games FROM games GROUP BY season_code"):
    return lookups.run_sql(_wh(spark, source_dir), sql)


def player_fantasy_log(spark, source_dir, last_n=0):
    wh = _wh(spark, source_dir)
    p = busiest_player(wh)
    return lookups.player_fantasy_log(wh, p.person_code, p.season_code, last_n)


def compare_draft_candidates(spark, source_dir, season=PREV, teams=8, scoring="classic"):
    wh = _wh(spark, source_dir)
    top = (
        wh.draft_board(teams, 13, scoring)
        .where(F.col("season_code") == season)
        .orderBy("overall_rank")
        .select("person_code")
        .limit(3)
        .collect()
    )
    return lookups.compare_draft_candidates(wh, [r.person_code for r in top], season, teams, scoring)


def snake_draft_picks(spark, source_dir, teams=8, rounds=13, reverse_snake=False, scoring="classic"):
    return lookups.snake_draft_picks(_wh(spark, source_dir), teams, rounds, reverse_snake, scoring)


def coach_rotation_lookup(spark, source_dir, season=None, team_code=None, coach_name=None):
    return lookups.coach_rotation_lookup(_wh(spark, source_dir), season, team_code, coach_name)


def role_outlook(spark, source_dir, season=PREV):
    """Vacated roles, roster stability and coaches of the busiest club."""
    wh = _wh(spark, source_dir)
    return lookups.as_one_table(lookups.role_outlook(wh, busiest_club(wh), season))


def transfer_report(spark, source_dir, status="moved"):
    return lookups.transfer_report(_wh(spark, source_dir), NEXT, PREV, status)


def squad_outlook(spark, source_dir):
    """All sections of the outlook of the club with the largest announced squad."""
    wh = _wh(spark, source_dir)
    return lookups.as_one_table(lookups.squad_outlook(wh, biggest_squad(wh, NEXT), NEXT, PREV))


# Warehouse --------------------------------------------------------------------------


def build_warehouse(spark, source_dir, season=None):
    return build.build_warehouse(spark, source_dir, session.fresh_dir(spark, "warehouse"), season)


def export_tables(spark, source_dir):
    root = session.fresh_dir(spark, "warehouse")
    build.build_warehouse(spark, source_dir, root).collect()
    return build.export_tables(spark, root, session.fresh_dir(spark, "export"))
