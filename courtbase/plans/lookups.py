"""The query surface: parameterised lookups, draft tools and club outlooks.

Each function takes a :class:`~courtbase.Warehouse` and returns a lazy
DataFrame (or a dict of them for multi-part answers). Filters are plain
predicates on the derived tables, so Catalyst pushes them down to the scans
of the inputs; nothing loops over collected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtbase.functions import contains_ci, div, rnd
from courtbase.operators import rosters as R
from courtbase.operators.fantasy import SCORING_METRICS
from courtbase.warehouse import Warehouse

MAX_SEARCH_ROWS = 50
MAX_SQL_ROWS = 500
PER_MODES = ("total", "per_game", "per_36")


class QueryError(ValueError):
    """A query that cannot be answered with the given arguments or data."""


def best_true_shooting(wh: Warehouse, min_games: int = 20, top: int = 10) -> DataFrame:
    """Top true-shooting percentages per season among players with enough games."""
    s = wh.player_season_stats.where((F.col("games_played") >= min_games) & F.col("true_shooting_pct").isNotNull())
    w = Window.partitionBy("season_code").orderBy(F.col("true_shooting_pct").desc(), F.col("person_code").asc())
    ranked = s.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select(
        "season_code", "rank", "person_code", "player_name", "team_code", "games_played", "true_shooting_pct"
    )


def search_players(wh: Warehouse, name: str, season: str | None = None, limit: int = 10) -> DataFrame:
    """Players whose name contains the fragment, with the clubs they played for."""
    limit = max(1, min(int(limit), MAX_SEARCH_ROWS))
    frag = name.strip()
    lines = wh.source("box_players").select("season_code", "person_code", "team_code")
    if season is not None:
        lines = lines.where(F.col("season_code") == season)
    p = wh.players.where(contains_ci("name", F.lit(frag))).select("person_code", "name")
    if season is not None:
        p = p.join(lines.select("person_code").distinct(), "person_code", "left_semi")
    teams = lines.join(p.select("person_code"), "person_code", "left_semi").groupBy("person_code").agg(
        F.array_join(F.array_sort(F.collect_set("team_code")), ", ").alias("teams")
    )
    out = p.join(teams, "person_code", "left").select(
        "person_code", "name", F.coalesce("teams", F.lit("")).alias("teams")
    )
    return out.orderBy("name", "person_code").limit(limit)


def search_teams(wh: Warehouse, name: str, season: str | None = None, limit: int = MAX_SEARCH_ROWS) -> DataFrame:
    """Clubs by seasonal or permanent name fragment, or by exact code; newest season first."""
    t = wh.source("teams")
    if season is not None:
        t = t.where(F.col("season_code") == season)
    frag = F.lit(name)
    t = t.where(
        contains_ci("team_name", frag)
        | contains_ci("club_permanent_name", frag)
        | (F.lower(F.col("team_code")) == F.lower(frag))
    )
    out = t.select("season_code", "team_code", "team_name", "club_permanent_name", "country_name").distinct()
    return out.orderBy(F.col("season_code").desc(), F.col("team_code").asc()).limit(min(limit, MAX_SEARCH_ROWS))


def player_stats_lookup(
    wh: Warehouse, person_code: str, season: str | None = None, per_mode: str = "total"
) -> DataFrame:
    """One player's seasons, newest first, in total, per-game or per-36 figures."""
    if per_mode not in PER_MODES:
        raise QueryError(f"per_mode must be one of {PER_MODES}, not {per_mode!r}")
    s = wh.player_season_stats.where(F.col("person_code") == person_code)
    if season is not None:
        s = s.where(F.col("season_code") == season)
    if per_mode == "total":
        figures = [F.col("points"), F.col("rebounds_total"), F.col("assists")]
    elif per_mode == "per_game":
        figures = [F.col("points_per_game"), F.col("rebounds_per_game"), F.col("assists_per_game")]
    else:
        figures = [F.col("points_per_36"), F.col("rebounds_per_36"), F.col("assists_per_36")]
    return s.select(
        "season_code",
        "team_code",
        "games_played",
        "minutes",
        figures[0].alias("points"),
        figures[1].alias("rebounds"),
        figures[2].alias("assists"),
        "true_shooting_pct",
        "efg_pct",
        "fg_pct",
        "fg3_pct",
        "ft_pct",
        "usage_pct",
    ).orderBy(F.col("season_code").desc())


def team_stats_lookup(wh: Warehouse, team_code: str, season: str | None = None) -> DataFrame:
    """One club's season ratings, newest first; the code matches case-insensitively."""
    t = wh.team_season_stats.where(F.lower(F.col("team_code")) == team_code.lower())
    if season is not None:
        t = t.where(F.col("season_code") == season)
    return t.select(
        "season_code",
        "team_code",
        "team_name",
        "games",
        "possessions",
        "offensive_rating",
        "defensive_rating",
        "points_per_game",
        "opp_points_per_game",
    ).orderBy(F.col("season_code").desc())


def game_boxscore(wh: Warehouse, season: str, game_code: int) -> dict[str, DataFrame]:
    """Header, team totals, player lines (home first, then minutes) and completeness of one game."""
    key = (F.col("season_code") == season) & (F.col("game_code") == int(game_code))
    header = wh.games.where(key)
    teams = wh.sides.where(key).orderBy(F.col("is_home").desc())
    lines = (
        wh.lines.where(key)
        .join(wh.players.select("person_code", F.col("name").alias("player_name")), "person_code", "left")
        .withColumn("minutes", rnd(F.col("seconds_played") / 60.0, 1))
        .orderBy(F.col("is_home").desc(), F.col("seconds_played").desc(), F.col("person_code"))
    )
    completeness = wh.game_completeness.where(key)
    return {"header": header, "teams": teams, "players": lines, "completeness": completeness}


def shot_chart(
    wh: Warehouse,
    season: str | None = None,
    person_code: str | None = None,
    team_code: str | None = None,
    include_raw: bool = False,
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Zones re-summed over the matching groups, by attempts; optionally the raw shots too."""
    if person_code is None and team_code is None:
        raise QueryError("give person_code, team_code or both")
    z = wh.shot_zones
    raw = wh.shots
    for c, v in (("season_code", season), ("person_code", person_code), ("team_code", team_code)):
        if v is not None:
            z = z.where(F.col(c) == v)
            raw = raw.where(F.col(c) == v)
    chart = (
        z.groupBy("zone", "zone_name")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("makes").alias("makes"),
            F.sum("points").alias("points"),
        )
        .select("zone", "zone_name", "attempts", "makes", rnd(div("makes", "attempts"), 4).alias("fg_pct"), "points")
        .orderBy(F.col("attempts").desc(), F.col("zone").asc_nulls_last())
    )
    if include_raw:
        return chart, raw.orderBy("season_code", "game_code", "sequence")
    return chart


def run_sql(wh: Warehouse, sql: str, limit: int = MAX_SQL_ROWS, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """One ad hoc read-only query over the warehouse tables, at most 500 rows.

    The text is wrapped as a subquery, so Spark's parser itself rejects
    statements that are not a single SELECT or WITH query. This limits the
    query's shape; it is not a security sandbox.
    """
    text = sql.strip().rstrip(";").strip()
    if not text:
        raise QueryError("empty query")
    for name, df in (tables or warehouse_tables(wh)).items():
        df.createOrReplaceTempView(name)
    limit = max(1, min(int(limit), MAX_SQL_ROWS))
    return wh.spark.sql(f"SELECT * FROM ({text}) AS q LIMIT {limit}")


def player_fantasy_log(wh: Warehouse, person_code: str, season: str, last_n: int = 0) -> DataFrame:
    """A player's games with minutes, newest first; ``last_n`` 0 means all."""
    f = wh.fantasy_points_game.where(
        (F.col("person_code") == person_code) & (F.col("season_code") == season) & (F.col("minutes") > 0)
    )
    out = f.select(
        "game_code",
        "utc_date",
        "round",
        "team_code",
        "minutes",
        "points",
        "rebounds_total",
        "assists",
        "fantasy_modern",
        "fantasy_classic",
        "team_won",
    ).orderBy(F.col("utc_date").desc(), F.col("game_code").desc())
    return out.limit(int(last_n)) if last_n and last_n > 0 else out


def compare_draft_candidates(
    wh: Warehouse, person_codes: list[str], season: str, teams: int = 8, scoring: str = "classic"
) -> DataFrame:
    """Board rows of the chosen players, ranked over the whole pool first."""
    if len(set(person_codes)) < 2:
        raise QueryError("compare at least two players")
    board = wh.draft_board(teams=teams, roster_size=13, scoring=scoring).where(F.col("season_code") == season)
    return (
        board.where(F.col("person_code").isin(list(person_codes)))
        .select("person_code", "overall_rank", "pos_rank", "player_name", "position", "vorp_per_game", "vorp_total")
        .orderBy(F.col("vorp_per_game").desc_nulls_last(), F.col("person_code"))
    )


def snake_draft_picks(
    wh: Warehouse,
    teams: int = 8,
    rounds: int = 13,
    reverse_snake: bool = False,
    scoring: str = "classic",
    roster_size: int = 13,
) -> DataFrame:
    """For every season, slot and round: the pick numbers and the player at that pick.

    The player at overall pick k is the season's k-th board row by VORP.
    Standard snakes reverse every other round; the reverse snake goes
    forward, forward, back, back and repeats.
    """
    board = wh.draft_board(teams=teams, roster_size=roster_size, scoring=scoring)
    w = Window.partitionBy("season_code").orderBy(F.col("vorp_per_game").desc_nulls_last(), F.col("person_code"))
    by_vorp = board.select(
        "season_code", "person_code", "vorp_per_game", F.row_number().over(w).cast("int").alias("overall_pick")
    )
    grid = (
        board.select("season_code")
        .distinct()
        .withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(teams))))
        .withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(rounds))))
    )
    r = F.col("round")
    forward = ((r - 1) % 4 < 2) if reverse_snake else (r % 2 == 1)
    grid = grid.withColumn(
        "pick_in_round", F.when(forward, F.col("slot")).otherwise(F.lit(teams) - F.col("slot") + 1).cast("int")
    ).withColumn("overall_pick", ((r - 1) * teams + F.col("pick_in_round")).cast("int"))
    out = grid.join(by_vorp, ["season_code", "overall_pick"], "left")
    nxt = Window.partitionBy("season_code", "slot").orderBy("round")
    return out.select(
        "season_code",
        F.col("slot").cast("int").alias("slot"),
        F.col("round").cast("int").alias("round"),
        "pick_in_round",
        "overall_pick",
        "person_code",
        "vorp_per_game",
        (F.lead("overall_pick").over(nxt) - F.col("overall_pick")).cast("int").alias("gap_to_next"),
    )


def coach_rotation_lookup(
    wh: Warehouse, season: str | None = None, team_code: str | None = None, coach_name: str | None = None
) -> DataFrame:
    """Rotation profiles by season, club or coach name fragment; deepest rotation first."""
    p = wh.coach_rotation_profile
    if season is not None:
        p = p.where(F.col("season_code") == season)
    if team_code is not None:
        p = p.where(F.col("team_code") == team_code)
    if coach_name is not None:
        p = p.where(contains_ci("coach_name", F.lit(coach_name.strip())))
    return p.select(
        "season_code", "coach_code", "coach_name", "team_code", "games_coached", "avg_players_15plus", "rotation_style"
    ).orderBy(F.col("avg_players_15plus").desc_nulls_last(), F.col("coach_code"))


def role_outlook(wh: Warehouse, team_code: str, season: str) -> dict[str, DataFrame]:
    """Vacated roles, roster stability with the latest spell at the club, and coaches.

    ``vacated_available`` is false when the season has no previous season or
    the club has no rows, which the vacated section alone cannot tell apart
    from a club that lost nobody.
    """
    vac = wh.vacated_role.where((F.col("season_code") == season) & (F.col("team_code") == team_code))
    spell_w = Window.partitionBy("person_code").orderBy(F.col("start_date").desc_nulls_last())
    spells = (
        wh.spells.where((F.col("season_code") == season) & (F.col("team_code") == team_code))
        .withColumn("_rn", F.row_number().over(spell_w))
        .where(F.col("_rn") == 1)
        .select("person_code", "start_date", "end_date", "dorsal", "is_active")
    )
    stability = (
        wh.player_role_stability.where((F.col("season_code") == season) & (F.col("team_code") == team_code))
        .join(spells, "person_code", "left")
        .orderBy(F.col("minutes_per_game").desc_nulls_last(), "person_code")
    )
    coaches = wh.coach_rotation_profile.where((F.col("season_code") == season) & (F.col("team_code") == team_code))
    from courtbase.operators.roles import previous_seasons

    prev = (
        previous_seasons(wh.games)
        .where(F.col("season_code") == season)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select((F.col("_n") > 0).alias("vacated_available"))
    )
    return {"vacated": vac, "stability": stability, "coaches": coaches, "status": prev}


TRANSFER_STATUSES = {"new_to_competition", "moved", "stayed", "unsigned"}


def require_rosters(wh: Warehouse, next_season: str) -> None:
    """Raise when no squad is announced for ``next_season`` (one bounded probe)."""
    if not wh.rosters.where(F.col("season_code") == next_season).limit(1).collect():
        raise QueryError(f"no announced rosters for {next_season}")


def as_one_table(sections: dict[str, DataFrame]) -> DataFrame:
    """The rows of all sections of an answer, named in ``section``; columns that a section lacks are missing there."""
    tables = [df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()]
    whole = tables[0]
    for part in tables[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole


def transfer_report(
    wh: Warehouse,
    next_season: str,
    prev: str,
    status: str = "moved",
    team_code: str | None = None,
    min_classic: float | None = None,
    limit: int = 60,
) -> DataFrame:
    """Transfers with one status, optionally involving one club, above a form floor.

    The status ``unsigned`` lists last season's players on no announced squad
    instead, by their last club.
    """
    if status not in TRANSFER_STATUSES:
        raise QueryError(f"status must be one of {sorted(TRANSFER_STATUSES)}, not {status!r}")
    require_rosters(wh, next_season)
    if status == "unsigned":
        left = R.unsigned_players(wh.rosters, wh.spells, wh.fantasy_points_game, wh.players, prev, next_season)
        t = left.withColumnRenamed("last_team_code", "previous_team_code").withColumns(
            {"team_code": F.lit(None).cast("string"), "status": F.lit(status)}
        )
    else:
        t = R.transfers(wh.rosters, wh.spells, wh.fantasy_points_game, prev, next_season).where(F.col("status") == status)
    if team_code is not None:
        t = t.where((F.col("team_code") == team_code) | (F.col("previous_team_code") == team_code))
    if min_classic is not None:
        t = t.where(F.col("form_classic") >= float(min_classic))
    return (
        t.select("person_code", "player_name", "team_code", "previous_team_code", "status", "form_classic", "form_games")
        .orderBy(F.col("form_classic").desc_nulls_last(), F.col("person_code"))
        .limit(int(limit))
    )


def unsigned_report(wh: Warehouse, next_season: str, prev: str) -> DataFrame:
    """Players of last season on no announced squad, with the status and note of each correction recorded for them.

    Raises when no squad is announced: not loaded does not mean unsigned.
    """
    require_rosters(wh, next_season)
    u = R.unsigned_players(wh.rosters, wh.spells, wh.fantasy_points_game, wh.players, prev, next_season)
    notes = wh.resolved_overrides.select("person_code", F.col("status").alias("known_status"), F.col("note").alias("known_note"))
    return u.join(notes, "person_code", "left").orderBy(F.col("form_classic").desc_nulls_last(), "person_code")


def squad_outlook(wh: Warehouse, team_code: str, season: str, previous_season: str) -> dict[str, DataFrame]:
    """Departures, squad status, minute budget, last season's coaches and players without history."""
    require_rosters(wh, season)
    dep = R.departures(wh.rosters, wh.spells, wh.player_season_stats, wh.fantasy_points_game, previous_season, season, team_code)
    squad = R.squad_status(wh.rosters, wh.spells, wh.player_season_stats, wh.fantasy_points_game, previous_season, season, team_code)
    budget = R.minute_budget(dep, squad)
    coaches = wh.coach_rotation_profile.where(
        (F.col("season_code") == previous_season) & (F.col("team_code") == team_code)
    )
    unknown = squad.where(F.col("status").isin("new_to_competition", "no_history_in_warehouse"))
    return {
        "departures": dep.orderBy(F.col("minutes_per_game").desc_nulls_last(), "person_code"),
        "squad": squad.orderBy("status", "person_code"),
        "minute_budget": budget.orderBy("position"),
        "coaches": coaches,
        "without_history": unknown,
    }


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The tables a warehouse build writes, by name (side tables included)."""
    from courtbase.sources import feeds

    return {
        "games": wh.games,
        "teams": wh.teams,
        "players": wh.people,
        "boxscores_player": feeds.extract_player_lines(wh.feeds),
        "boxscores_team": feeds.extract_team_lines(wh.feeds),
        "coaches": feeds.extract_coaches(wh.feeds),
        "shots": wh.shots,
        "play_by_play": wh.plays,
        "player_team_spells": wh.spells,
        "player_season_stats": wh.player_season_stats,
        "team_season_stats": wh.team_season_stats,
        "shot_zones": wh.shot_zones,
        "game_completeness": wh.game_completeness,
        "fantasy_points_game": wh.fantasy_points_game,
        "fantasy_player_season": wh.fantasy_player_season,
        "draft_board": wh.draft_board(),
        "coach_rotation_profile": wh.coach_rotation_profile,
        "player_role_stability": wh.player_role_stability,
        "vacated_role": wh.vacated_role,
    }


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Every table's columns and Spark types, with the table's row count on each row."""
    spark = next(iter(tables.values())).sparkSession
    cols = spark.createDataFrame(
        [(t, f.name, f.dataType.simpleString()) for t, df in tables.items() for f in df.schema.fields],
        "table_name string, column_name string, data_type string",
    )
    counts = None
    for t, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return cols.join(counts, "table_name", "left")


def coverage(wh: Warehouse) -> DataFrame:
    """Per season with played games: how many have each detail feed and a safe play order."""
    c = wh.game_completeness.where(F.col("played"))
    return c.groupBy("season_code").agg(
        F.count(F.lit(1)).alias("played_games"),
        F.count_if("has_boxscore").alias("with_boxscore"),
        F.count_if("has_shots").alias("with_shots"),
        F.count_if("has_play_by_play").alias("with_play_by_play"),
        F.count_if("lineup_safe").alias("lineup_safe"),
    )


def season_game_counts(wh: Warehouse) -> DataFrame:
    """Scheduled games per season."""
    return wh.source("games").groupBy("season_code").agg(F.count_distinct("game_code").alias("games"))


# Minute-pressure adjustment of the draft board.
HIGH_PRESSURE_PENALTY = 2.8


def adjusted_draft_board(
    wh: Warehouse,
    season: str = "E2025",
    next_season: str | None = "E2026",
    position: str | None = None,
    teams: int = 8,
    roster_size: int = 13,
    scoring: str = "classic",
    min_games: int = 5,
    adjust: bool = True,
    fallbacks: tuple[str, ...] = ("second_tier", "external"),
) -> DataFrame:
    """The whole board for ``season`` adjusted for next season's minute pressure, with both fallbacks.

    Board players on an announced squad count with their score per game, others
    with the projection from a lower tier or another league, which have no
    rank; ``fallbacks`` names the projections to use. They are in classic
    scoring, so a board in modern scoring has none. High pressure at a player's
    new club and position costs a fixed penalty unless ``adjust`` is off.
    ``position`` keeps one position, whatever the case; ``teams``,
    ``roster_size``, ``scoring`` and ``min_games`` are those of the draft board.

    While no squads are announced, pass ``next_season=None``: everyone on the
    board stays, at last season's club and without pressure.
    """
    unknown = set(fallbacks) - {"second_tier", "external"}
    if unknown:
        raise QueryError(f"no such fallback: {', '.join(sorted(unknown))}")
    last = (
        wh.draft_board(teams, roster_size, scoring, min_games)
        .where(F.col("season_code") == season)
        .withColumns({"overall_rank": F.col("overall_rank").cast("int"), "value_per_game": F.col(SCORING_METRICS[scoring]), "source": F.lit("board")})
    )
    if next_season is None:
        return _with_pressure(last, None, position, adjust)
    squad = R.roster_players(wh.next_squads, next_season).select("person_code", "player_name", "team_code", "position").distinct()
    pressure = R.minute_pressure(wh.rosters, wh.spells, wh.player_season_stats, wh.games, season, next_season)
    excluded = R.excluded_persons(wh.resolved_overrides)
    own = ["person_code", "team_code"]
    board = (
        last.select("source", "person_code", "overall_rank", "vorp_per_game", "value_per_game")
        .join(pressure.select(*own).distinct(), "person_code")
        .join(excluded, "person_code", "left_anti")
        .join(squad, own)
    )
    lower = R.second_tier_fallback(wh.next_squads, wh.fantasy_points_game, wh.resolved_overrides, season, next_season)
    lower = lower.select(*own, F.col("projected_classic").alias("value_per_game")).join(squad, own)
    other = R.external_fallback(wh.rosters, wh.fantasy_points_game, wh.overrides, wh.external, next_season)
    other = other.select("person_code", "player_name", "team_code", F.col("projected").alias("value_per_game"))
    other = other.join(squad, ["person_code", "player_name", "team_code"])
    rows = board
    for source, part in (("second_tier", lower), ("external", other)):
        if source in fallbacks and scoring == "classic":
            rows = rows.unionByName(part.withColumn("source", F.lit(source)), allowMissingColumns=True)
    rows = rows.dropDuplicates(["source", "person_code", "player_name", "team_code"])
    return _with_pressure(rows, pressure, position, adjust)


def _with_pressure(rows: DataFrame, pressure: DataFrame | None, position: str | None, adjust: bool) -> DataFrame:
    """Board rows with the pressure at their club and position, if known, and the value it leaves."""
    if position is not None:
        rows = rows.where(F.lower("position") == position.lower())
    if pressure is None:
        rows = rows.withColumn("pressure", F.lit(None).cast("double"))
    else:
        at_club = pressure.select(
            F.col("team_code").alias("_club"), F.col("position").alias("_position"), "pressure"
        ).distinct()
        same = (F.col("team_code") == F.col("_club")) & F.col("position").eqNullSafe(F.col("_position"))
        rows = rows.join(at_club, same, "left")
    band = R.pressure_band()
    penalty = F.when(band == "high", HIGH_PRESSURE_PENALTY if adjust else 0.0).otherwise(0.0)
    return rows.select(
        "source", "person_code", "player_name", "team_code", "position", "overall_rank", "vorp_per_game",
        "value_per_game", "pressure", band.alias("pressure_band"), rnd(F.col("value_per_game") - penalty, 2).alias("adjusted_per_game"),
    ).orderBy(F.col("adjusted_per_game").desc_nulls_last(), "person_code", "player_name")
