"""Spelling variants: words of a corpus that are one letter away from a far more frequent word.

The vocabulary is dealt to tasks by its words' first letters, that is by the
state in which an acceptor of the whole vocabulary is after reading them. Each
task builds the minimal acceptor of the words that go on from there and
composes it with a transducer that makes one edit and with the acceptor again;
the accepted pairs are the near words. Before the edit both sides are in the
same state, so only states that leave room for an edit are looked at, each once
however many words pass through it.

Edits among the letters that the words were dealt by lead to other tasks. After
such an edit both words must read the same rest, so they are found by a join on
what is left of a word without the edited letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbase.llm.common import raw_bytes, saved, slices

#: Words shorter or rarer than this are left out.
LETTERS, OCCURRENCES = 7, 2
#: How many times as frequent as a variant its form is.
RATIO = 10
#: Words that one task composes; more are dealt by a further letter.
TOGETHER = 20_000
#: Words counted in a task before their counts are handed on.
COUNTED = 200_000
NEAR = "word string, n_near long, near_n long, near string"

_LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
#: Latin-1 bytes to lower-case letters (accented ones stay as they are), everything else to a space.
_LOWER = bytes(b if b in _LETTERS else b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 32 for b in range(256))

State = dict  # letter -> next state; the empty string is a key where a word may end


def runs(text: bytes) -> list[bytes]:
    """The runs of letters in a UTF-8 text, in Latin-1 and with A to Z in lower case."""
    return text.decode("utf-8", "replace").encode("latin-1", "replace").translate(_LOWER).split()


def word_counts(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """Every ``word`` with at least so many letters and occurrences, and its occurrences ``n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def handed_on() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches, "text"):
            for text in raw_bytes(batch.column("text")):
                counts.update(w for w in runs(text) if len(w) >= letters)
            if len(counts) > COUNTED:
                yield handed_on()
                counts.clear()
        yield handed_on()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def acceptor(words: Iterable[str]) -> State:
    """The minimal deterministic acceptor of sorted words."""
    register: dict[tuple, State] = {}
    path, last = [{}], ""

    def close(depth: int) -> None:
        """Replace the states of ``last`` below ``depth`` by equal ones built before."""
        while len(path) > depth + 1:
            state = path.pop()
            key = tuple((letter, id(after)) for letter, after in state.items())
            path[-1][last[len(path) - 1]] = register.setdefault(key, state)

    for word in words:
        close(len(commonprefix((last, word))))
        path.extend({} for _ in range(len(word) + 1 - len(path)))
        path[-1][""] = None
        last = word
    close(0)
    return path[0]


def _shared(s: State, t: State) -> Iterator[str]:
    """What both states accept."""
    waiting = [("", s, t)]
    while waiting:
        read, s, t = waiting.pop()
        for letter in s.keys() & t.keys():
            if letter:
                waiting.append((read + letter, s[letter], t[letter]))
            else:
                yield read


def _edited(state: State) -> list[tuple[str, str]]:
    """Pairs that ``state`` accepts whose first letter is replaced, or is missing in the second.

    Of a run of equal letters, only the last counts as missing, so each pair has one edit.
    """
    found = []
    letters = [letter for letter in state if letter]
    for i, letter in enumerate(letters):
        after = state[letter]
        for other in letters[:i]:
            found += [(letter + rest, other + rest) for rest in _shared(after, state[other])]
        for following in (after.keys() & state.keys()) - {letter}:
            rests = _shared(after[following], state[following]) if following else [""]
            found += [(letter + following + rest, following + rest) for rest in rests]
    return found


def near_pairs(words: Iterable[str]) -> Iterator[tuple[str, str]]:
    """All pairs of sorted, distinct words that are one letter apart, each once."""
    edited: dict[int, list[tuple[str, str]]] = {}
    start = acceptor(words)
    read: list[str] = []
    waiting = [(0, "", start)]
    while waiting:
        depth, letter, state = waiting.pop()
        read[max(0, depth - 1) :] = [letter]
        if id(state) not in edited:
            edited[id(state)] = _edited(state)
        if edited[id(state)]:
            before = "".join(read)
            yield from ((before + a, before + b) for a, b in edited[id(state)])
        waiting += [(depth + 1, following, after) for following, after in state.items() if following]


def _dealt(words: DataFrame) -> DataFrame:
    """``words`` with the first letters they are dealt by (``start``), so many that at most ``TOGETHER`` words share them."""
    placed, waiting, letters = [], words, 2
    while True:
        keyed = waiting.select("word", "n", F.substring("word", 1, letters).alias("start"))
        sizes = keyed.groupBy("start").agg(F.count(F.lit(1)).alias("size"))
        sized = saved(keyed.join(sizes, "start"), "dealt-words")
        placed.append(sized.where(F.col("size") <= TOGETHER).drop("size"))
        waiting, letters = sized.where(F.col("size") > TOGETHER), letters + 1
        if waiting.isEmpty():
            return reduce(DataFrame.union, placed)


def _near_within(dealt: DataFrame) -> DataFrame:
    """Near words among those that share their ``start``, edited after it."""

    def compose(group: pa.Table) -> pa.Table:
        start = len(group.column("start")[0].as_py())
        counts = dict(zip(group.column("word").to_pylist(), group.column("n").to_pylist(), strict=True))
        near: dict[str, tuple[int, int, str]] = {}
        head = next(iter(counts))[:start]
        for pair in near_pairs(sorted(word[start:] for word in counts)):
            a, b = (head + x for x in pair)
            for word, other in ((a, b), (b, a)):
                number, least, best = near.get(word, (0, 0, ""))
                negative, best = min((least, best), (-counts[other], other))
                near[word] = number + 1, negative, best
        rows = [(word, number, -negative, best) for word, (number, negative, best) in near.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = pa.string(), pa.int64(), pa.int64(), pa.string()
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in NEAR.split(", ")])

    return dealt.groupBy("start").applyInArrow(compose, NEAR)


def _near_across(dealt: DataFrame) -> DataFrame:
    """Near words edited among the letters they were dealt by."""
    at = F.col("at")
    without = dealt.select("word", "n", F.explode(F.sequence(F.lit(1), F.char_length("start"))).alias("at")).select(
        "word",
        "n",
        "at",
        F.concat(F.substring("word", F.lit(1), at - 1), F.substring("word", at + 1, F.char_length("word"))).alias("rest"),
        (F.substring("word", at, F.lit(1)) != F.substring("word", at + 1, F.lit(1))).alias("last_of_run"),
    )
    without = saved(without, "shortened-words")
    side = lambda name: without.select("at", "rest", F.col("word").alias(name), F.col("n").alias(f"{name}_n"))
    replaced = side("a").join(side("b"), ["at", "rest"]).where("a <> b").select("a", "b", "b_n")
    whole = dealt.select(F.col("word").alias("rest"), F.col("n").alias("rest_n"))
    missing = saved(without.where("last_of_run").join(whole, "rest").select("word", "n", "rest", "rest_n"), "missing-letters")
    pairs = replaced.union(missing.select("word", "rest", "rest_n")).union(missing.select("rest", "word", "n"))
    return pairs.select(F.col("a").alias("word"), F.lit(1).cast("long").alias("n_near"), F.col("b_n").alias("near_n"), F.col("b").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where following ``form`` from each ``word`` ends; the way followed doubles with every round."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = saved(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """For every ``word`` with ``n`` occurrences its form: the most frequent word one letter away.

    Words are near if exactly one letter inserted, deleted or replaced makes
    one of the other. ``n_near`` counts a word's near words. Of the most
    frequent ones the first in code-point order is the ``form``, if it occurs
    ``ratio`` times as often as the word; ``form_n`` is how often. ``root`` is
    where following the forms ends, the word itself if it has none.

    ``words`` holds each word once; an empty table gives no rows.
    """
    dealt = saved(_dealt(words), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("negative"), F.col("near").alias("form")))
    near = _near_within(dealt).union(_near_across(dealt)).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.negative") >= ratio * F.col("n")
    found = saved(
        dealt.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.negative")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``variants`` of all words of at least seven letters that occur twice or more in the texts of ``docs``.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are
    lower-cased. Missing and empty texts have none; repeated rows count again.
    """
    return variants(saved(word_counts(docs), "word-counts"))
