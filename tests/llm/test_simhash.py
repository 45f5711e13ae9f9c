"""SimHash fingerprints and their groups, against brute force."""

import random
import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from courtbase.llm import simhash
from tests.llm.rows import ODD, prose, table


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """Label per position of ``prints`` (pairs of id and fingerprint)."""
    label = [i for i, _ in prints]
    changed = True
    while changed:
        changed = False
        for p, q in combinations(range(len(prints)), 2):
            if (prints[p][1] ^ prints[q][1]).bit_count() <= 2 and label[p] != label[q]:
                label[p] = label[q] = min(label[p], label[q])
                changed = True
    return label


def test_groups_equal_brute_force(spark):
    long = prose(1, 400)
    texts = [None, "", " \t", "one", "One", "two words", "ÀB àb \x0b c d", "a b c d e", prose(2), prose(2).upper()]
    texts += [long] + [long + " " + prose(i, 5) for i in range(10, 30)] + [prose(i) for i in range(40, 60)]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.similar_fingerprint_groups(table(spark, texts)).collect()}
    prints = [(i, fingerprint(t)) for i, t in enumerate(texts)]
    labels = smallest_reachable(prints)
    assert found == {i: (f"{p:016x}", label) for (i, p), label in zip(prints, labels, strict=True)}
    assert len(set(labels)) < len(set(p for _, p in prints))


def test_links_in_crowded_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TOGETHER", 4)
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    near = {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for _ in range(150)}
    near = [n - (1 << 64) if n >> 63 else n for n in near | {draw.getrandbits(64) for _ in range(50)}]
    nodes = spark.createDataFrame([(n,) for n in near], "node long")
    found = {tuple(r) for r in simhash.links(nodes).collect()}
    differing = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert found == {(a, b) for a in near for b in near if a < b and differing(a, b) <= 2}


def test_odd_rows(spark):
    rows = simhash.similar_fingerprint_groups(table(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert [r.component_id for r in rows if r.doc_id == 4] == [4, 4]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert simhash.similar_fingerprint_groups(table(spark, []).where(F.lit(False))).count() == 0
