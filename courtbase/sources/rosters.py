"""Roster inputs: season spells from the people listing and next-season announced squads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbase.functions import blank_to_null

SPELL_COLUMNS = [
    "season_code",
    "person_code",
    "player_name",
    "team_code",
    "team_name",
    "start_date",
    "end_date",
    "previous_team",
    "is_active",
    "dorsal",
    "position_name",
]

ANNOUNCED_COLUMNS = [
    "season_code",
    "team_code",
    "team_name",
    "person_code",
    "player_name",
    "position",
    "dorsal",
    "contract_until",
    "has_person_code",
]


def player_spells(spells: DataFrame) -> DataFrame:
    """Player spells (type J) with a person code; copies once, staff dropped.

    A player who moved mid-season keeps both spells.
    """
    return (
        spells.dropDuplicates()
        .where((F.col("type") == "J") & blank_to_null("person_code").isNotNull())
        .withColumnRenamed("person_name", "player_name")
        .select(*SPELL_COLUMNS)
    )


def announced_rosters(announced: DataFrame) -> DataFrame:
    """Announced players normalised for joins.

    A player new to the competition has no code; the code is then the empty
    string, never NULL, and ``has_person_code`` is false.
    """
    code = F.coalesce(F.trim("person_code"), F.lit(""))
    until = F.when(F.coalesce(F.col("end_date"), F.lit("")) == "", F.lit(None)).otherwise(F.substring("end_date", 1, 10))
    return announced.where(F.col("type") == "J").select(
        "season_code",
        "team_code",
        "team_name",
        code.alias("person_code"),
        "player_name",
        F.col("position_name").alias("position"),
        blank_to_null("dorsal").alias("dorsal"),
        until.alias("contract_until"),
        (code != "").alias("has_person_code"),
    )
