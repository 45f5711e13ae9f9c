"""Players of one league found in another's statistics although their names are spelled differently.

Names that differ in at most k letters share all but 3k of their trigrams. If
every name's trigrams are put in one common order, rarest first, two such names
therefore share one of their first 3k + 1; only those are indexed, so frequent
trigrams bring few names together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtbase.functions import name_key

#: Letters of the shorter name for each letter that may differ.
LETTERS_PER_EDIT = 10


def letters_key(name: str) -> Column:
    """A name's letters A to Z, accents folded, with the forename first."""
    turned = F.regexp_replace(name, r"(?s)^([^,]*),(.*)$", "$2 $1")
    return F.replace(name_key(turned), F.lit(" "), F.lit(""))


def _indexed(names: DataFrame) -> DataFrame:
    """Each ``key`` under itself and the first of its trigrams in order of rarity over all names."""
    places = F.sequence(F.lit(1), F.length("key") - 2)
    trigrams = names.where(F.length("key") >= LETTERS_PER_EDIT).select(
        "side", "key", F.explode(F.array_distinct(F.transform(places, lambda i: F.substr("key", i, F.lit(3))))).alias("term")
    )
    rarity = trigrams.groupBy("term").agg(F.count(F.lit(1)).alias("names"))
    order = Window.partitionBy("side", "key").orderBy("names", "term")
    needed = 3 * F.floor(F.length("key") / LETTERS_PER_EDIT) + 1
    first = trigrams.join(rarity, "term").withColumn("place", F.row_number().over(order)).where(F.col("place") <= needed)
    return first.select("side", "key", "term").union(names.select("side", "key", F.concat(F.lit("="), "key")))


def near_keys(names: DataFrame) -> DataFrame:
    """Pairs of keys from side ``a`` and side ``b`` that differ in at most a tenth of the shorter one's letters."""
    terms = _indexed(names.where("key <> ''").distinct())
    side = lambda s: terms.where(F.col("side") == s).select("term", F.col("key").alias(s))
    allowed = F.floor(F.least(F.length("a"), F.length("b")) / LETTERS_PER_EDIT)
    met = side("a").join(side("b"), "term").where(F.abs(F.length("a") - F.length("b")) <= allowed).select("a", "b").distinct()
    return met.withColumn("distance", F.levenshtein("a", "b")).where(F.col("distance") <= allowed)


def link_external_players(rosters: DataFrame, external: DataFrame) -> DataFrame:
    """Announced players with a near name among the other league's lines, linked where the match is the only one.

    A player is linked when one line alone is nearest and no other announced
    player is as near to that line; otherwise the match is ambiguous.
    """
    players = rosters.withColumn("a", letters_key("player_name"))
    lines = external.distinct().withColumn("b", letters_key("player_name"))
    counted = lambda df, key: df.groupBy(key).agg(F.count(F.lit(1)).alias(f"{key}_rows"))
    named = counted(players, "a"), counted(lines, "b")
    pairs = near_keys(named[0].select(F.lit("a").alias("side"), F.col("a").alias("key")).union(named[1].select(F.lit("b"), "b")))
    pairs = pairs.join(named[0], "a").join(named[1], "b")
    as_near = Window.partitionBy("b").orderBy("distance").rangeBetween(Window.unboundedPreceding, 0)
    nearest = pairs.withColumn("rivals", F.sum("a_rows").over(as_near)).groupBy("a", "distance").agg(
        F.sum("b_rows").alias("lines"), F.max("rivals").alias("rivals"), F.min("b").alias("b")
    )
    best = nearest.groupBy("a").agg(F.min_by(F.struct("distance", "lines", "rivals", "b"), "distance").alias("m")).select("a", "m.*")
    linked = (F.col("lines") == 1) & (F.col("rivals") == 1)
    best = best.select("a", "distance", F.when(linked, "linked").otherwise("ambiguous").alias("status"), F.when(linked, F.col("b")).alias("b"))
    line = lines.select("b", F.col("player_name").alias("external_name"), F.col("team_abbreviation").alias("external_team"))
    return players.join(best, "a").join(line, "b", "left").select(
        "season_code", "team_code", "person_code", "player_name", "status", "distance", "external_name", "external_team"
    )
