"""Repair of conversations whose turns do not alternate, by generalised LR parsing with edits.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn. The parser reads a conversation from its end, and besides
shifting a turn as it is, may delete it, give it another role, or insert an
empty turn, each at a cost. All ways are followed at once: their stacks form
one graph, in which stacks with the same top are merged, the cheapest way to it
being kept. Of equally cheap ways the one whose edits, written as initials, come
first in ASCII order is kept. Reading from the end makes that choice final: what
is still to come is written in front of either way's edits.

A conversation's turns pass through a task as a sorted stream, and the parser
keeps a few bytes for each. They are not spread over tasks, as the digest of a
conversation has to read them one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtbase.llm.common import saved

WHITE_SPACE = " \t\n\v\f\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Costs of the edits; a truncated turn costs ``TRUNCATED`` more unless it is deleted.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Rows in an Arrow batch made here.
BATCH = 10_000

# The LR automaton of the grammar read from the end: conversation = nothing | pairs | pairs s; pairs = a u | pairs a u.
# States on the stack: 0 start, 1 after "a", 2 after "pairs", 3 after "pairs a", 4 after "pairs s".
# Reading "u" completes a pair: its states are taken off the stack, and "pairs" follows the start.
SHIFT = {(0, "a"): 1, (2, "a"): 3, (2, "s"): 4}
COMPLETE = {1, 3}
GOTO = 2
ACCEPTED = (0, 2, 4)
STATES = range(5)


def _after(top: int, role: str) -> int | None:
    """The top of the stack after reading ``role``."""
    return GOTO if role == "u" and top in COMPLETE else SHIFT.get((top, role))


_READ = {role: [(top, after) for top in STATES if (after := _after(top, role)) is not None] for role in ROLES}
_ROLE = {(top, after): role for role, ways in _READ.items() for top, after in ways}


def repair(turns: bytes) -> list[tuple[str, str, int]]:
    """The cheapest edits of a conversation in order: initial of the edit, of the role it leaves ("" if deleted), and cost.

    Each turn is the initial of its role; in upper case it is truncated, and
    ``-`` has to be deleted. Edits are K(eep), R(erole), D(elete) and I(nsert).
    """
    # Of each top: its cost, its edits' place in ASCII order, and the edit and top it came from.
    tops: dict[int, tuple] = {0: (0, ("",), None, 0)}
    history: list[bytes] = []

    def insert() -> None:
        """Let empty turns be read in front of all others, as long as that makes a top cheaper."""
        waiting = list(tops)
        while waiting:
            top = waiting.pop()
            cost, order = tops[top][:2]
            for role in "ua":
                after = _after(top, role)
                way = cost + INSERT, ("I", *order), "I", top
                if after is not None and (after not in tops or way[:2] < tops[after][:2]):
                    tops[after] = way
                    waiting.append(after)

    def remember() -> None:
        """Note each top's edit and origin in a byte, and replace the order of edits by its rank."""
        history.append(bytes("KRDI".find(tops[t][2]) << 3 | tops[t][3] if t in tops and tops[t][2] else 255 for t in STATES))
        ranks = {order: rank for rank, order in enumerate(sorted({x[1] for x in tops.values()}))}
        for top, (cost, order, *_) in tops.items():
            tops[top] = cost, ranks[order], None, top

    insert()
    remember()
    for code in reversed(turns.decode("ascii")):
        role, extra = code.lower(), TRUNCATED * code.isupper()
        before, tops = tops, {t: (cost + DELETE, ("D", rank), "D", t) for t, (cost, rank, *_) in tops.items()}
        for new in "sua" if code != "-" else "":
            if new != role and new == "s":
                continue
            edit, price = ("K", KEEP) if new == role else ("R", REROLE)
            for top, after in _READ[new]:
                if top in before:
                    cost, rank = before[top][:2]
                    way = cost + price + extra, (edit, rank), edit, top
                    if after not in tops or way[:2] < tops[after][:2]:
                        tops[after] = way
        insert()
        remember()

    top = min((t for t in ACCEPTED if t in tops), key=lambda t: tops[t][:2])
    edits, at = [], len(turns)
    while history[at][top] != 255:
        edit, origin = "KRDI"[history[at][top] >> 3], history[at][top] & 7
        truncated = TRUNCATED if edit in "KR" and turns[len(turns) - at : len(turns) - at + 1].isupper() else 0
        price = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + truncated
        edits.append((edit, "" if edit == "D" else _ROLE[origin, top], price))
        top, at = origin, at - (edit != "I")
    return edits


def _streamed(df: DataFrame, order: str, work: Callable[[Iterator[dict]], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``work`` makes of each conversation's rows, which come to it one by one in ``order``."""
    columns = [x.split() for x in f"conv_id long, {schema}".split(", ")]
    kinds = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in columns])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found = ((key, *made) for key, turns in groupby(rows, itemgetter("conv_id")) for made in work(turns))
        while part := list(islice(found, BATCH)):
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row, strict=True)) for row in part], kinds)

    return df.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(run, f"conv_id long, {schema}")


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns numbered by ``place`` in their conversation, each with its first ``fault``.

    A turn is blank without any character but white space, a duplicate if the
    conversation has its role and text before, and truncated if its last such
    character is no full stop, exclamation or question mark. ``illegal`` marks
    turns whose role cannot follow the one before.
    """
    role, text = (F.coalesce(x, F.lit(" ")) for x in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    order = (F.asc_nulls_first("turn"), "role", "text")
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial, end = F.substring("role", 1, 1), F.rtrim("text", F.lit(WHITE_SPACE))
    before = F.lag(initial).over(conversation)
    return rows.select(
        "*",
        F.row_number().over(same).alias("copy"),
        F.row_number().over(conversation).alias("place"),
        F.coalesce(~F.concat(before, initial).isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn") != F.lag("turn").over(conversation)).alias("later"),
    ).select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.col("place").cast("long").alias("place"),
        "illegal",
        F.when(F.col("turn").isNotNull(), F.coalesce("later", F.lit(True))).alias("new_turn"),
        F.when(end == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
        .alias("fault"),
    )


def repaired_turns(marked: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order (``position``), with the turn each leaves.

    ``marked`` is what ``marked_turns`` returns. ``edit`` is K(eep), R(erole),
    D(elete) or I(nsert) and ``cost`` what it costs. Deleted turns have neither
    role nor text, inserted ones an empty text.
    """

    def edits(turns: Iterator[dict]) -> Iterator[tuple]:
        place = 0
        for position, (edit, role, cost) in enumerate(repair("".join(t["code"] for t in turns).encode())):
            place += edit != "I"
            yield position, edit, cost, ROLES.get(role), None if edit == "I" else place

    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin(*ROLES), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    codes = marked.select("conv_id", "place", code.alias("code"))
    found = _streamed(codes, "place", edits, "position long, edit string, cost long, new_role string, place long")
    made = found.join(
        marked.select(F.col("conv_id").alias("conversation"), F.col("place").alias("at"), "role", "text"),
        F.col("conv_id").eqNullSafe(F.col("conversation")) & (F.col("place") == F.col("at")),
        "left",
    )
    left = F.col("edit") != "D"
    return made.select(
        "conv_id",
        "position",
        "edit",
        "cost",
        F.when(left, F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))).alias("role"),
        F.when(left, F.coalesce("text", F.lit(""))).alias("text"),
    )


def _digests(repaired: DataFrame) -> DataFrame:
    """Per conversation the cost of its edits, their initials in order, and the SHA-256 of its ``role:text`` lines."""

    def digest(turns: Iterator[dict]) -> Iterator[tuple]:
        cost, audit, found, between = 0, [], hashlib.sha256(), ""
        for turn in turns:
            cost += turn["cost"]
            audit.append(turn["edit"])
            if turn["edit"] != "D":
                found.update(f"{between}{turn['role']}:{turn['text']}".encode())
                between = "\n"
        yield cost, "".join(audit), found.hexdigest()

    return _streamed(repaired, "position", digest, "cost long, audit string, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and how it is repaired, one row per ``conv_id``.

    ``turns`` has the columns ``conv_id``, ``turn`` (its order; missing ones
    come first), ``role`` and ``text``; turns with equal numbers follow each
    other by role and text. Missing roles and texts count as one space.

    ``gaps`` counts the numbers missing between the first and the last turn;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, ``illegal`` neighbouring turns whose roles cannot follow each other.
    ``cost``, ``audit`` and ``repaired_sha256`` describe the edits and their
    result. Turns without a ``conv_id`` are one conversation. An empty table
    gives no rows.
    """
    marked = saved(marked_turns(turns), "marked-turns")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).alias("gaps"), *map(count, ("blank", "duplicate", "truncated")), F.count_if("illegal").alias("illegal")
    )
    repaired = _digests(repaired_turns(marked)).withColumnRenamed("conv_id", "conversation")
    return faults.join(repaired, F.col("conv_id").eqNullSafe(F.col("conversation"))).drop("conversation")
