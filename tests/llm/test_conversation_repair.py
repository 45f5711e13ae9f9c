"""Conversation repair against a search over all edits; the chat turns are made up for the tests."""

import hashlib
import random
import re
from heapq import heappop, heappush

from courtbase.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault string"


def cheapest(turns):
    """The least (cost, audit) that leaves (s?(ua)+)?, by trying ways in order of cost; and the repaired turns."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, left = heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, left
        if (audit, at, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((audit, at, roles))
        if at < len(turns):
            role, text, fault = turns[at]
            heappush(heap, (cost + 2, audit + "D", at + 1, roles, left))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                heappush(heap, (cost + extra, audit + "K", at + 1, roles + (role[:1] or "-"), (*left, (role, text))))
                for new in ("user", "assistant"):
                    heappush(heap, (cost + extra + 1, audit + "R", at + 1, roles + new[0], (*left, (new, text))))
        for new in ("user", "assistant"):
            heappush(heap, (cost + 5, audit + "I", at, roles + new[0], (*left, (new, ""))))


def expected(rows):
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, before = [], set()
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in before else None if words[-1] in ".!?" else "truncated"
        faults.append(fault)
        before.add((role, text))
    numbers = [t for t, *_ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, left = cheapest([(r, x, f) for (_, r, x), f in zip(rows, faults, strict=True)])
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{r}:{x}" for r, x in left).encode()).hexdigest(),
    )


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(3)
    texts = ["Hello.", "Why?", "Well then! \n", "cut off", "", " \t", None, "Fine.\x0b", "é. è"]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", None]
    conversations = {i: [(draw.choice([*range(7), None]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 6))] for i in range(300)}
    conversations[None] = [(1, "user", "No number."), (2, "assistant", "None.")]
    rows = [(i, *row, "p", "f") for i, turns in conversations.items() for row in turns]
    found = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: expected(turns) for i, turns in conversations.items()}
    assert len(found) == len(conversations)


def test_long_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "", "") for i in range(20_000) if i != 10_001]
    (found,) = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (found.gaps, found.illegal, found.cost) == (1, 1, 2)
    assert found.audit == "K" * 10_000 + "D" + "K" * 9_998


def test_empty_table(spark):
    assert conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
