"""Spelling variants against brute force; the words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from courtbase.llm import spelling_variants
from tests.llm.rows import ODD, table


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = form if form and counts[form] >= 10 * n else None
        rows[word] = n, len(near)
    for word in rows:
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows[word] = (form, root, *rows[word], counts[form] if form else None)
    return rows


def made_up_words(seed, letters, number):
    draw = random.Random(seed)
    words = {"".join(draw.choice(letters) for _ in range(draw.randint(7, 9))) for _ in range(number)}
    for word in sorted(words)[: number // 3]:
        i = draw.randrange(len(word) + 1)
        words |= {word[:i] + draw.choice(letters) + word[i:], word[:i] + draw.choice(letters) + word[i + 1 :]}
    return {w: draw.choice([2, 3, 25, 30, 400]) for w in sorted(words) if len(w) >= 7}


def test_near_pairs_each_once():
    words = sorted(w[3:] for w in made_up_words(1, "ab", 300)) + ["", "a", "aa", "aaa", "b"]
    words = sorted(set(words))
    found = list(spelling_variants.near_pairs(words))
    assert sorted(map(sorted, found)) == sorted([a, b] for a in words for b in words if a < b and one_apart(a, b))


@pytest.mark.parametrize("together", [3, 20_000])
def test_variants_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(spelling_variants, "TOGETHER", together)
    counts = made_up_words(2, "abé", 250) | {"a" * 7: 5, "a" * 8: 60, "a" * 9: 700, "longwords": 9, "longword": 8000}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling_variants.variants(words).collect()}
    assert found == expected(counts)


def test_words_of_texts(spark):
    texts = ["Colourful colourful, COLOURFUL×x", "straße-straßenname ÉTAGÈRE étagère Étagère", None, "", "naïveté_naïveté 1234567890", "abcdefg𝒳abcdefg"]
    found = {r.word: r.n for r in spelling_variants.word_counts(table(spark, texts * 2)).collect()}
    plain = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts * 2 for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert found == {w: n for w, n in Counter(plain).items() if len(w) >= 7 and n >= 2}


def test_odd_rows(spark):
    long = "é" * 50_000
    rows = spelling_variants.spelling_variants(table(spark, [*ODD, *ODD, (6, long + "é"), (7, long + "é")])).collect()
    assert sorted((len(r.word), r.n, r.n_near) for r in rows) == [(50_000, 2, 1), (50_001, 2, 1)]
    assert spelling_variants.spelling_variants(table(spark, [None])).count() == 0
