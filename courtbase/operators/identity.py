"""Identity resolution: name match keys and availability corrections attached to players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbase.functions import first_token, name_key
from courtbase.sources.overrides import EXCLUDING_STATUSES, OverrideError


def name_keys(players: DataFrame) -> DataFrame:
    """Accent- and case-free keys of each player's name.

    For ``SURNAME, FORENAME`` the parts before and after the first comma give
    the surname and forename keys, each reduced to its first token.
    """
    has_comma = F.instr(F.col("name"), ",") > 0
    before = F.substring_index(F.col("name"), ",", 1)
    after = F.expr("substring(name, instr(name, ',') + 1)")
    return players.select(
        "person_code",
        "name",
        name_key("name").alias("name_key"),
        F.when(has_comma, first_token(name_key(before))).alias("surname_key"),
        F.when(has_comma, first_token(name_key(after))).alias("forename_key"),
    )


def _substring_of(text, n: int):
    """The function ``start -> substring of text at start with n characters``, for ``transform``."""
    return lambda start: F.substr(text, start, F.lit(n))


def fragment_matches(texts: DataFrame, text_col: str, fragments: DataFrame, fragment_col: str) -> DataFrame:
    """Every (text row, fragment row) pair where the text contains the fragment, ignoring case.

    A substring test is a theta join, which Spark can only run as a nested
    loop. Instead each text is expanded into its lower-cased substrings of the
    lengths the fragments actually have, and the pairs come from an equi-join
    of those substrings with the lower-cased fragments, so both sides can be
    shuffled or broadcast by size like any other join. The distinct fragment
    lengths are the only values read to the driver; there are at most as many
    as the longest fragment has characters. ``%`` and ``_`` are plain characters.
    Empty fragments match nothing.
    """
    frag_low = F.lower(F.col(fragment_col))
    lengths = sorted(
        r.n for r in fragments.select(F.length(frag_low).alias("n")).distinct().collect() if r.n is not None and r.n > 0
    )
    low = F.lower(F.col(text_col))
    pieces = [
        F.when(F.length(low) >= n, F.transform(F.sequence(F.lit(1), F.length(low) - F.lit(n - 1)), _substring_of(low, n)))
        .otherwise(F.array().cast("array<string>"))
        for n in lengths
    ]
    keyed = texts.withColumn(
        "_sub", F.explode(F.array_distinct(F.flatten(F.array(*pieces)) if pieces else F.array().cast("array<string>")))
    )
    frags = fragments.withColumn("_sub", frag_low)
    return keyed.join(frags, "_sub", "inner").drop("_sub")


def resolve_overrides(overrides: DataFrame, players: DataFrame) -> DataFrame:
    """Attach each correction to the one player whose name contains its fragment.

    Matching ignores case and treats ``%`` and ``_`` literally. A fragment
    matching no player or several raises :class:`OverrideError`; the check is
    one aggregate over the matches, joined back to the corrections so that
    fragments without any match are reported too.
    """
    o = overrides.select(F.col("player").alias("fragment"), "status", "note")
    p = players.select("person_code", F.col("name").alias("player_name"))
    matched = fragment_matches(p, "player_name", o, "fragment")
    counts = matched.groupBy("fragment").agg(F.count_distinct("person_code").alias("_n"))
    bad = (
        o.select("fragment")
        .distinct()
        .join(counts, "fragment", "left")
        .select("fragment", F.coalesce("_n", F.lit(0)).alias("_n"))
        .where(F.col("_n") != 1)
        .orderBy("fragment")
        .collect()
    )
    if bad:
        parts = [
            f"{r.fragment!r} matches no player" if r._n == 0 else f"{r.fragment!r} is ambiguous ({r._n} players)"
            for r in bad
        ]
        raise OverrideError("; ".join(parts))
    return matched.select(
        "person_code",
        "player_name",
        "status",
        "note",
        F.col("status").isin(EXCLUDING_STATUSES).alias("excluded"),
    )
