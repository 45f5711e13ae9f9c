"""Data-quality checks over the warehouse and their summary report.

Every check returns its violating rows. Comparisons are null-safe (a NULL
differs from any number) and joins are inner, so a wholly missing side is not
flagged by the reconciliation checks; ``played_games_have_detail`` reports
those gaps instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtbase.operators.season import overlapping_periods
from courtbase.sources.live import FIELD_GOAL_ACTIONS, play_points

ERROR = "error"
WARNING = "warning"


def differs(a: str, b: str) -> F.Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def team_total_vs_final_score(sides: DataFrame, games: DataFrame) -> DataFrame:
    """Sides whose box-score points differ from that side's final score."""
    g = games.select("season_code", "game_code", "home_score", "away_score")
    j = sides.select("season_code", "game_code", "team_code", "is_home", F.col("points").alias("team_points")).join(
        g, ["season_code", "game_code"], "inner"
    )
    j = j.withColumn("final_score", F.when(F.col("is_home"), F.col("home_score")).otherwise(F.col("away_score")))
    return j.where(differs("team_points", "final_score")).select(
        "season_code", "game_code", "team_code", "is_home", "team_points", "final_score"
    )


def player_sum_vs_team_total(lines: DataFrame, sides: DataFrame) -> DataFrame:
    """Sides whose players' points do not add up to the team total."""
    keys = ["season_code", "game_code", "is_home"]
    ps = lines.groupBy(*keys).agg(F.sum("points").alias("player_points"))
    t = sides.select(*keys, F.col("points").alias("team_points"))
    return ps.join(t, keys, "inner").where(differs("player_points", "team_points")).select(
        *keys, "player_points", "team_points"
    )


def pbp_points_vs_boxscore(plays: DataFrame, sides: DataFrame) -> DataFrame:
    """Sides whose scoring plays do not add up to the box-score points.

    Only games with plays are compared; a side with plays in the game but no
    scoring play counts 0.
    """
    keys = ["season_code", "game_code"]
    per_team = (
        plays.where(F.col("team_code").isNotNull())
        .groupBy(*keys, "team_code")
        .agg(F.sum(play_points()).cast("bigint").alias("pbp_points"))
    )
    games_with_plays = plays.select(*keys).distinct()
    t = sides.select(*keys, "team_code", F.col("points").alias("team_points")).join(games_with_plays, keys, "left_semi")
    j = t.join(per_team, [*keys, "team_code"], "left").withColumn(
        "pbp_points", F.coalesce("pbp_points", F.lit(0).cast("bigint"))
    )
    return j.where(differs("pbp_points", "team_points")).select(*keys, "team_code", "pbp_points", "team_points")


def shots_vs_boxscore_fga(shots: DataFrame, sides: DataFrame) -> DataFrame:
    """Games whose field-goal shot rows differ from the box-score field-goal attempts."""
    keys = ["season_code", "game_code"]
    s = shots.groupBy(*keys).agg(F.count_if(F.col("action_id").isin(FIELD_GOAL_ACTIONS)).alias("shot_fga"))
    b = sides.groupBy(*keys).agg(F.sum("fga").alias("box_fga"))
    return s.join(b, keys, "inner").where(differs("shot_fga", "box_fga")).select(*keys, "shot_fga", "box_fga")


def period_ranges_disjoint(plays: DataFrame) -> DataFrame:
    """Periods whose first play number is not after the previous present period's last."""
    return overlapping_periods(plays)


def play_number_unique(plays: DataFrame) -> DataFrame:
    """Play numbers that occur more than once in a game."""
    return (
        plays.groupBy("season_code", "game_code", F.col("play_number"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


COACH_MARKERS = ["CO_A", "CO_B"]


def crosswalk_resolves(shots: DataFrame, plays: DataFrame, people: DataFrame) -> DataFrame:
    """Shot and play actors that are missing from the person dimension."""
    actors = shots.select(F.lit("shots").alias("feed"), "person_code").unionByName(
        plays.select(F.lit("plays").alias("feed"), "person_code")
    )
    actors = actors.where(F.col("person_code").isNotNull() & ~F.col("person_code").isin(COACH_MARKERS))
    missing = actors.join(people.select("person_code"), "person_code", "left_anti")
    return missing.groupBy("feed", "person_code").agg(F.count(F.lit(1)).alias("rows"))


def played_games_have_detail(completeness: DataFrame) -> DataFrame:
    """Played games lacking a box score, shots or plays."""
    return completeness.where(
        F.col("played") & ~(F.col("has_boxscore") & F.col("has_shots") & F.col("has_play_by_play"))
    ).select("season_code", "game_code", "has_boxscore", "has_shots", "has_play_by_play")


@dataclass(frozen=True)
class Check:
    """One check: its name, severity, what it counts as checked and its violations."""

    name: str
    severity: str
    checked: Callable[[], DataFrame]
    violations: Callable[[], DataFrame]
    key: list[str]


def check_row(check: Check, max_examples: int = 5) -> DataFrame:
    """One report row: checked and violation counts plus up to ``max_examples`` keys.

    Counts are plain aggregates; examples are the smallest violating keys, a
    top-k that each task cuts to ``max_examples`` before merging, so no check
    ever collects its violations into one group and a rerun reports the same
    examples.
    """
    v = check.violations()
    key_text = F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in check.key])
    examples = (
        v.select(key_text.alias("k"))
        .orderBy("k")
        .limit(max_examples)
        .agg(F.collect_list("k").alias("examples"))
        .withColumn("check_name", F.lit(check.name))
    )
    counts = v.agg(F.count(F.lit(1)).alias("violations")).withColumn("check_name", F.lit(check.name))
    checked = check.checked().agg(F.count(F.lit(1)).alias("checked")).withColumn("check_name", F.lit(check.name))
    return (
        checked.join(counts, "check_name")
        .join(examples, "check_name")
        .select(
            "check_name",
            F.lit(check.severity).alias("severity"),
            "checked",
            "violations",
            (F.col("violations") == 0).alias("passed"),
            F.array_sort("examples").alias("examples"),
        )
    )


def quality_report(checks: list[Check], max_examples: int = 5) -> DataFrame:
    """All checks with severity, counts, pass flag; ``overall`` is FAIL if an error check fails."""
    rows = None
    for c in checks:
        r = check_row(c, max_examples)
        rows = r if rows is None else rows.unionByName(r)
    # One row per check, so the status window over all rows sees eight rows; an
    # aggregate joined back would plan every check a second time.
    failing = F.max((~F.col("passed") & (F.col("severity") == ERROR)).cast("int")).over(Window.partitionBy())
    return rows.select(
        "check_name",
        "severity",
        "checked",
        "violations",
        "passed",
        "examples",
        F.when(failing == 1, "FAIL").otherwise("PASS").alias("overall"),
    )
