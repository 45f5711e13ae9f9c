"""Removing runs of lines that occur earlier in the corpus.

Lines become integer ranks, and the ranks of runs of lines are doubled: a run
of twice the length is ranked by the ranks of its two halves in one global
sort. Doubling goes on until no run occurs twice, so the ranks of all lengths
together are the suffix array of the corpus, cut where suffixes become unique.
Places with the same rank share a prefix of that length.

From the longest length down, the exact common prefix of every place with an
earlier one is then found by halving: is there still an earlier copy if the run
grows by half the length just tried? Only the first place of each run has to
stay in as what later ones are held against, so every step works on a number of
rows in proportion to the repeated lines, whatever the size of a group.

A run is deleted where it repeats an earlier one of enough lines or words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtbase.llm.common import saved

#: Lines that must be repeated in a row to count as a copy, whatever they hold.
MIN_LINES = 3
#: Words that make a copy of fewer lines.
MIN_WORDS = 20
#: Scripts written without spaces: each character counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _filled(lines: str) -> Column:
    """The numbers of the lines that hold more than white space."""
    numbered = F.transform(F.col(lines), lambda x, i: F.when(x.rlike(r"[^\s]"), i))
    return F.filter(numbered, lambda i: i.isNotNull())


#: Parts that the rows of one run are dealt to, so that a very common line does not gather in one task.
PARTS = 32


def _join_in_parts(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with one row per group, sent only to the ``parts`` (a bit each) that hold rows of the group."""
    held = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.getbit("parts", i) == 1)
    dealt = groups.withColumn("part", F.explode(held)).drop("parts")
    return rows.withColumn("part", _part()).join(dealt, [*keys, "part"], how).drop("part")


def _part() -> Column:
    return F.pmod(F.xxhash64("at"), F.lit(PARTS)).cast("int")


def _parts() -> Column:
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _part())).alias("parts")


def _with_ends(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add the ``first`` and ``last`` place among the rows that agree in ``keys``; null where a key is."""
    known = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys))
    ends = rows.where(known).groupBy(*keys).agg(F.min("at").alias("first"), F.max("at").alias("last"), _parts())
    return _join_in_parts(rows, ends, keys, "left")


def _is_later(length: Column | int) -> Column:
    """Whether the run of ``length`` lines at ``at`` is a copy of the one at ``first`` that does not overlap it."""
    at, first = F.col("at"), F.col("first")
    same_document = (at["id"] == first["id"]) & (at["hash"] == first["hash"])
    return ~same_document | (at["seq"] >= first["seq"] + length)


def _ranked(runs: DataFrame, halves: list[str], length: int) -> DataFrame:
    """The runs that occur at least twice, with their place in the sort of all runs as ``rank``."""
    places = saved(
        runs.groupBy(*halves)
        .agg(F.count(F.lit(1)).alias("n"), _parts())
        .where("n > 1")
        .orderBy(*halves)
        .select(*halves, "parts", F.monotonically_increasing_id().alias("rank")),
        "run-ranks",
    )
    ranked = _join_in_parts(runs, places, halves).select("at", "rank").distinct()  # rows can repeat a document
    return saved(_with_ends(ranked, ["rank"]).select("at", "rank", "first", _is_later(length).alias("later")), "line-runs")


def _doubled(lines: DataFrame) -> list[DataFrame]:
    """Ranks of the repeated runs of 1, 2, 4, ... lines, up to the last length at which any run repeats."""
    levels = [_ranked(lines, ["line"], 1)]
    while not levels[-1].isEmpty():
        length = 2 ** (len(levels) - 1)
        ahead = Window.partitionBy("at.id", "at.hash").orderBy("at.seq").rangeBetween(length, length)
        pairs = levels[-1].select("at", F.col("rank").alias("half"), F.first("rank").over(ahead).alias("next")).where("next IS NOT NULL")
        levels.append(_ranked(pairs, ["half", "next"], 2 * length))
    return levels


def _entering(level: DataFrame, longer: DataFrame, length: int) -> DataFrame:
    """Places whose longest earlier copy has at least ``length`` lines but not twice as many, and what to hold them against.

    A row is a place ``at`` with the ``length`` known so far and the ``head``,
    the first place of that run. It is ``sought`` if its longest copy is, else
    it stands for all places that go on like it for twice the length.
    """
    above = longer.select("at", F.col("first").alias("above"), F.col("later").alias("later_above"))
    row = lambda sought: F.struct("at", F.lit(length).alias("length"), F.col("first").alias("head"), F.lit(sought).alias("sought"))
    seeks = F.col("later") & ~F.coalesce("later_above", F.lit(False))
    stands = F.col("above").isNull() | (F.col("above") == F.col("at"))
    rows = F.array_compact(F.array(F.when(seeks, row(True)), F.when(stands, row(False))))
    return level.join(above, "at", "left").select(F.inline(rows))


def _extended(rows: DataFrame, level: DataFrame, step: int) -> DataFrame:
    """Make runs longer by ``step`` lines, whose ranks ``level`` holds, where an earlier copy goes on as long."""
    at, length = F.col("at"), F.col("length")
    beyond = F.struct(at["id"].alias("id"), at["hash"].alias("hash"), (at["seq"] + length).alias("seq"))
    ranks = level.select(F.col("at").alias("beyond"), "rank")
    grown = _with_ends(rows.withColumn("beyond", beyond).join(ranks, "beyond", "left").drop("beyond"), ["head", "length", "rank"])
    stay = F.struct("at", "length", "head", "sought")
    grow = F.struct("at", (length + step).alias("length"), F.col("first").alias("head"), "sought")
    alone = F.col("first").isNull()
    after = (
        F.when(alone, F.array(stay))
        .when(F.col("sought"), F.array(F.when(_is_later(length + step), grow).otherwise(stay)))
        .otherwise(
            F.array_compact(F.array(F.when(at == F.col("first"), stay), F.when(F.col("first") != F.col("last"), grow)))
        )
    )
    return grown.select(F.inline(after))


def later_copies(docs: DataFrame) -> DataFrame:
    """The longest run at every line that repeats an earlier run, as ``copies`` per ``doc`` (``doc_id`` and a hash of the text).

    A copy is given by its first line ``seq`` and its ``length``. Lines are
    numbered from 0 without the blank ones. Earlier is what has the smaller
    ``doc_id``, then the smaller line number. A run that overlaps an earlier
    one is not a copy of it.
    """
    lines = (
        docs.select(_document().alias("doc"), _lines("text").alias("lines"))
        .withColumn("filled", _filled("lines"))
        .where((F.size("filled") > 0) & F.col("doc.id").isNotNull())
        .select(
            "doc",
            F.posexplode(F.transform("filled", lambda i: F.unhex(F.md5(F.get("lines", i))))).alias("seq", "line"),
        )
        .select(F.struct("doc.id", "doc.hash", "seq").alias("at"), "line")
    )
    *levels, none = _doubled(saved(lines, "lines"))
    if not levels:
        levels = [none]
    rows = None
    for k in reversed(range(len(levels))):
        entering = _entering(levels[k], levels[k + 1] if k + 1 < len(levels) else none, 2**k)
        rows = entering if rows is None else rows.union(entering)
        if k:
            rows = saved(_extended(rows, levels[k - 1], 2 ** (k - 1)), "common-prefixes")
    return (
        rows.where("sought")
        .groupBy(F.struct("at.id", "at.hash").alias("doc"))
        .agg(F.array_sort(F.collect_list(F.struct("at.seq", "length"))).alias("copies"))
    )


def _document() -> Column:
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of line runs: ``doc_id``, the cleaned ``text`` and what went.

    Runs of at least ``min_lines`` lines are deleted, and shorter ones of at
    least ``min_words`` words, so a short document that is a whole copy is left
    empty.

    ``n_lines`` counts all lines of the given text, ``n_removed`` those
    deleted, and ``removed_runs`` lists the repeated runs by first line (from 0,
    blank lines not counted) and length. Each occurs whole at an earlier place
    and is no part of a longer one; two may overlap where they repeat different
    places. Blank lines never match and stay.

    A missing text stays missing, with one (empty) line. Rows that repeat a
    ``doc_id`` and its text are one document, so they are not copies of each
    other; rows without a ``doc_id`` stay as they are and are not searched. An
    empty table gives no rows.
    """
    found = later_copies(docs).select(F.col("doc").alias("found"), F.col("copies").alias("all_copies"))
    none = F.array().cast("array<int>")
    run = lambda first, length: F.struct(first.alias("seq"), length.alias("length"))
    within_longer = F.transform("all_copies", lambda c: run(c["seq"] + 1, c["length"] - 1))
    words = lambda c: F.regexp_count(
        F.array_join(F.transform(F.slice("filled", c["seq"] + 1, c["length"]), lambda i: F.get("lines", i)), "\n"), F.lit(WORD)
    )
    counted = F.filter("longest", lambda c: (c["length"] >= min_lines) | (words(c) >= min_words))
    end = lambda c: c["seq"] + c["length"]
    ends_before = F.concat(F.array(F.lit(0)), F.transform("copies", end))  # runs that start later also end later
    covered = F.flatten(
        F.transform("copies", lambda c, i: F.sequence(F.greatest(c["seq"], F.get("ends_before", i)), end(c) - 1))
    )
    return (
        docs.select("doc_id", "text", _document().alias("doc"))
        .join(found, F.col("doc") == F.col("found"), "left")
        .withColumn("lines", _lines("text"))
        .withColumn("filled", F.when(F.col("all_copies").isNotNull(), _filled("lines")))
        .withColumn("longest", F.array_except("all_copies", within_longer))
        .withColumn("copies", counted)
        .withColumn("ends_before", ends_before)
        .withColumn("removed", F.coalesce(F.transform(covered, lambda s: F.get("filled", s)), none))
        .select(
            "doc_id",
            F.when(F.size("removed") == 0, F.col("text"))
            .otherwise(
                F.array_join(
                    F.transform(
                        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed"),
                        lambda i: F.get("lines", i),
                    ),
                    "\n",
                )
            )
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size("removed").cast("long").alias("n_removed"),
            F.coalesce(
                F.transform("copies", lambda c: F.struct(c["seq"].alias("first_line"), c["length"].alias("length"))),
                F.array().cast("array<struct<first_line:int,length:int>>"),
            ).alias("removed_runs"),
        )
    )
