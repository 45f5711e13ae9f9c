import random
import re
from itertools import combinations

import pytest

from courtbase.llm import exact_copies, line_runs, near_copies, repeated_passages
from courtbase.llm.components import components
from tests.llm.rows import ODD, prose, table


@pytest.mark.parametrize("together", [2, 1000])
def test_exact_copies_against_brute_force(spark, together):
    texts = [*ODD, *((10 + i, f"a b{' ' * (i % 5)}c") for i in range(40)), (60, "abc\t"), (61, "ABC"), (62, "a bc")]
    marked = exact_copies.mark_copies(table(spark, texts), together=together).collect()
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    expected = sorted((i or 0, min(g)[2] or 0, len(g)) for g in groups.values() for _, _, i in g)
    assert sorted((r.row.doc_id or 0, r.keep_id or 0, r.group_size) for r in marked) == expected
    assert sum(r.kept for r in marked) == len(groups)
    assert all(r.row.doc_id == r.keep_id for r in marked if r.kept)
    kept = exact_copies.drop_copies(table(spark, texts))
    assert kept.columns == table(spark, []).columns and kept.count() == len(groups)


@pytest.mark.parametrize("block", [near_copies.BLOCK, 200])
def test_near_copies_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    texts = list(ODD)
    for base in range(4):
        words = prose(base, 60).split()
        for i in range(12):  # copies that differ in more and more places, some beyond the limit
            changed = [f"new{i}" if j % 30 == i and j < i * 8 else w for j, w in enumerate(words)]
            texts.append((100 * (base + 1) + i, " ".join(changed)))
    texts += [(900, "One two"), (901, "one TWO"), (902, "solo"), (903, "solo")]
    for width in (2, 5):
        got = near_copies.near_copy_groups(table(spark, texts), width, 80).collect()
        sets = {i: set(near_copies.shingles((t or "").encode(), width).tolist()) for i, t in texts if i is not None}
        label = {i: i for i in sets}
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
        assert len(got) == len(texts)
        for r in got:
            assert r.component_id == label.get(r.doc_id)
            assert r.kept == (r.doc_id is None or r.doc_id == r.component_id)
            if r.doc_id is not None:
                assert r.n_shingles == len(sets[r.doc_id])
    left = near_copies.drop_near_copies(table(spark, texts))
    assert left.columns == table(spark, []).columns


def test_estimate_is_near_the_truth():
    words = [f"w{i}" for i in range(2000)]
    a = near_copies.shingles(" ".join(words).encode(), 1)
    b = near_copies.shingles(" ".join(words[400:]).encode(), 1)
    equal = (near_copies.registers(a) == near_copies.registers(b)).mean()
    assert abs(near_copies.estimate(equal, 2000.0, 1600.0) - 0.8) < near_copies.MARGIN


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(50)] + [(101, 100), (102, 101), (7, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.label for r in found} == {**{i: 0 for i in range(51)}, 100: 100, 101: 100, 102: 100}
    assert len(found) == 54


def test_passages_pasted_into_other_texts(spark):
    passage = prose(1, 55)
    own = {i: prose(10 + i, 60) for i in range(4)}
    texts = [*ODD[:-1], *((10 + i, f"{own[i][:-1]} {passage} {prose(20 + i).lower()}") for i in range(4)), (30, prose(50)), (31, f"{passage}\n{prose(51)}\n{passage}")]
    got = {r.row.doc_id: r for r in repeated_passages.mark_passages(table(spark, texts)).collect()}
    assert passage in got[10].text and got[10].n_removed == 0
    for i in (11, 12, 13, 31):
        assert not set(re.findall(r"\w+ \w+ \w+ \w+", passage)) & set(re.findall(r"\w+ \w+ \w+ \w+", got[i].text))
        assert own.get(i - 10, prose(51))[:-1] in got[i].text
    assert all(got[i].text == dict(texts)[i] for i in (1, 2, 3, 4, 30, None))
    cleaned = repeated_passages.drop_passages(table(spark, texts))
    assert cleaned.columns == table(spark, []).columns and cleaned.count() == len(texts)


def test_passage_repeated_inside_one_text(spark):
    passage = prose(1, 55)
    text = f"{passage}\n{prose(2)}\n{passage}\n{prose(3)}"
    row = repeated_passages.mark_passages(table(spark, [text])).first()
    assert row.text == f"{passage}\n{prose(2)}\n{prose(3)}"


def test_passage_pasted_into_the_middle_of_long_sentences(spark):
    words = lambda seed, n: " ".join(re.findall(r"\w+", prose(seed, 400).lower())[:n])
    passage = words(1, 90)
    texts = [(i, f"{words(10 + i, 3 + 7 * i)} {passage} {words(20 + i, 11)}") for i in range(4)]
    got = {r.row.doc_id: r.text for r in repeated_passages.mark_passages(table(spark, texts)).collect()}
    assert got[0] == texts[0][1]
    for i in (1, 2, 3):
        assert len(texts[i][1].split()) - len(got[i].split()) >= 45
        assert got[i].startswith(words(10 + i, 3))


def test_line_runs_against_brute_force(spark):
    texts = [*ODD, (10, "a\nb\nc\nd"), (11, "x\na\nb\n\nc\ny"), (12, "b\nc\nd\nz\na\nb"), (13, "p\np\np\np\np\np\np"), (14, "a\nb\nc\nd"), (15, "c\na\nb")]
    got = {r.doc_id: r for r in line_runs.drop_repeated_lines(table(spark, texts)).collect()}
    first, gone = {}, {}
    for i, t in sorted((i, t or "") for i, t in set(texts) if i is not None):
        lines = [(n, x) for n, x in enumerate(t.split("\n")) if x.strip()]
        for s in range(len(lines) - 2):
            at = first.setdefault(tuple(x for _, x in lines[s : s + 3]), (i, s))
            if at[0] != i or s >= at[1] + 3:
                gone.setdefault(i, set()).update(n for n, _ in lines[s : s + 3])
    for i, t in texts:
        expected = t
        if i in gone:
            expected = "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i])
        assert got[i].text == expected and got[i].n_removed == len(gone.get(i, ()))
    assert [tuple(r) for r in got[14].removed_runs] == [(0, 4)]


def test_short_line_runs_of_many_words(spark):
    long, other, half, rest = prose(1, 25), prose(2, 30), "one two three four five six seven eight nine ten", prose(3, 10)
    texts = [
        (1, long),
        (2, long),
        (3, f"x\n{long}\n\ny"),
        (4, f"{half}\n{rest}\nz"),
        (5, f"{half}\n\n{rest}"),
        (6, half),
        (7, f"{other}\n{other}"),
        (8, "中文字" * 10),
        (9, "中文字" * 10 + "\nw"),
        (10, f"{rest}\n{half}"),
    ]
    got = {r.doc_id: r for r in line_runs.drop_repeated_lines(table(spark, texts)).collect()}
    left = {2: "", 3: "x\n\ny", 5: "", 7: other, 9: "w"}
    assert {i: got[i].text for i, _ in texts} == dict(texts) | left
    runs = {i: [tuple(x) for x in got[i].removed_runs] for i, _ in texts if got[i].removed_runs}
    assert runs == {2: [(0, 1)], 3: [(1, 1)], 5: [(0, 2)], 7: [(1, 1)], 9: [(0, 1)]}


def longest_earlier(docs, i, s):
    """How many lines from line ``s`` of document ``i`` also stand at an earlier place, without overlap."""
    best = 0
    for j in range(i + 1):
        for q in range(len(docs[j]) if j < i else s):
            n = 0
            while s + n < len(docs[i]) and q + n < (len(docs[j]) if j < i else s) and docs[i][s + n] == docs[j][q + n]:
                n += 1
            best = max(best, n)
    return best


def test_line_runs_of_all_lengths_against_brute_force(spark):
    draw = random.Random(5)
    docs = [[draw.choice("abc") for _ in range(draw.randint(0, 9))] for _ in range(12)]
    docs += [["p"] * 21, ["q", "r"] * 8, docs[3] + docs[5] + docs[4], ["p"] * 9 + ["a"] + ["q", "r"] * 5]
    long = [str(i) for i in range(40)]
    docs += [long[:25], long[10:], ["x", *long, "y"], long[3:33] + long[:7]]
    got = {r.doc_id: r for r in line_runs.drop_repeated_lines(table(spark, ["\n\n".join(d) for d in docs])).collect()}
    for i, lines in enumerate(docs):
        reach = [(s, longest_earlier(docs, i, s)) for s in range(len(lines))]
        runs = [(s, n) for s, n in reach if n >= 3 and (s == 0 or reach[s - 1][1] <= n)]
        gone = {x for s, n in runs for x in range(s, s + n)}
        assert [tuple(r) for r in got[i].removed_runs] == runs
        assert got[i].n_removed == len(gone)
        assert [x for x in got[i].text.split("\n") if x] == [x for s, x in enumerate(lines) if s not in gone]


@pytest.mark.parametrize(
    "operator",
    [exact_copies.mark_copies, near_copies.near_copy_groups, repeated_passages.mark_passages, line_runs.drop_repeated_lines],
)
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0
