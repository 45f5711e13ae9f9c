"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, row string, kept string"


def prose(seed: int, words: int = 80) -> str:
    """Sentences of invented words."""
    draw = random.Random(seed)
    out, left = [], words
    while left > 0:
        n = min(left, draw.randint(4, 12))
        sentence = ["".join(draw.choice("aeioumnrstl") for _ in range(draw.randint(2, 8))) for _ in range(n)]
        out.append(" ".join(sentence).capitalize() + ".")
        left -= n
    return " ".join(out)


def table(spark, texts, lang="en"):
    """Documents numbered from 0, or given as (doc_id, text), with extra columns whose names clash with internal ones."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, "web", "r", "k") for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n "), (None, "no id at all"), (4, "same row"), (4, "same row"), (5, "é" * 50_000 + " x")]
