"""Removing passages that repeat across documents, by sliding spans of sentences.

From every sentence on, the shortest run of several sentences with enough
words is hashed. Runs that occur in more than one document are joined by
their hash, and the sentences under any run that is not the first copy go.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from courtbase.llm.common import raw_bytes, saved, slices

#: A span has at least so many sentences and words.
SENTENCES, SPAN_WORDS = 2, 20
#: Bytes of a span's digest: even among 10^12 spans, two different ones that share theirs are next to impossible.
SPAN_BYTES = 12
#: A sentence of more words is cut after every word whose checksum this many divide, and at the latest after so many words.
#: The words decide, not their place, so a passage is cut alike wherever in a sentence it was pasted.
LONG_SENTENCE, CUT, LONGEST_PART = 20, 10, 64
#: Where sentences end: after a stop, at a line break, and before a capital without a stop, as where text was pasted in.
BREAK = re.compile(r"(?<=[.!?…])[ \t]+|\s*\n\s*|(?<=[a-zß-öø-ÿ,;])[ \t]+(?=[A-ZÀ-ÖØ-Þ])")
WORD = re.compile(r"(\S+)\s*")


def sentences(text: str) -> list[tuple[int, int, int, bytes]]:
    """Start, end, number of words and digest of each sentence; the white space after it belongs to it."""
    found, start = [], 0
    ends = [m.end() for m in BREAK.finditer(text)]
    for end in [*ends, len(text)]:
        words = text[start:end].split()
        if len(words) <= LONG_SENTENCE:
            if words:
                found.append((start, end, len(words), xxh3_128_digest(" ".join(words).lower())))
        else:
            part = []
            for m in WORD.finditer(text, start, end):
                part.append(m[1].lower())
                if crc32(part[-1].encode()) % CUT == 0 or len(part) == LONGEST_PART or m.end() == end:
                    found.append((start, m.end(), len(part), xxh3_128_digest(" ".join(part))))
                    start, part = m.end(), []
        start = end
    return found


def spans(found: list[tuple[int, int, int, bytes]], count: int, words: int) -> Iterator[tuple[int, int, bytes]]:
    """First sentence, sentence after the last, and digest of each span."""
    last, total = 0, 0
    for first in range(len(found)):
        while last < len(found) and (last - first < count or total < words):
            total += found[last][2]
            last += 1
        if last - first < count or total < words:
            return
        yield first, last, xxh3_128_digest(b"".join(x[3] for x in found[first:last]))[:SPAN_BYTES]
        total -= found[first][2]


def without(text: str, gone: set[bytes], once: set[bytes], count: int, words: int) -> tuple[str, int]:
    """The text less the sentences under spans in ``gone``, and under all but the first of each in ``once``."""
    found = sentences(text)
    drop, kept_until = set(), {}
    for first, last, digest in spans(found, count, words):
        if digest in gone or digest in once and first >= kept_until.setdefault(digest, last):
            drop.update(range(first, last))
    if not drop:
        return text, 0
    pieces, at = [], 0
    for i in sorted(drop):
        pieces.append(text[at : found[i][0]])
        at = found[i][1]
    return "".join([*pieces, text[at:]]), len(drop)


def mark_passages(docs: DataFrame, count: int = SENTENCES, words: int = SPAN_WORDS) -> DataFrame:
    """``docs`` as ``row``, with the cleaned ``text`` and the number of sentences that went, ``n_removed``.

    Of equal spans the one in the document with the smallest ``doc_id`` stays,
    there the first. Words count in lower case and whatever the white space.

    Missing texts stay missing, and texts shorter than a span stay as they
    are. Rows that repeat a ``doc_id`` are one document and not copies of each
    other; rows without a ``doc_id`` are not compared. An empty table gives no
    rows.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, digests, repeats = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), raw_bytes(batch.column("text")), strict=True):
                times = Counter(digest for _, _, digest in spans(sentences(text.decode("utf-8", "replace")), count, words))
                ids += [doc_id] * len(times)
                digests += times
                repeats += [n > 1 for n in times.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(repeats, pa.bool_())], ["id", "span", "again"]
            )

    @F.pandas_udf("text string, n_removed long")
    def clean(texts: pd.Series, gone: pd.Series, once: pd.Series) -> pd.DataFrame:
        rows = [
            (t, 0) if g is None else without(t, set(g), set(o), count, words)
            for t, g, o in zip(texts, gone, once, strict=True)
        ]
        return pd.DataFrame(rows, columns=["text", "n_removed"])

    some = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = saved(some.mapInArrow(search, "id long, span binary, again boolean"), "spans")
    shared = found.groupBy("span").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    shared = saved(shared.select("span", "first"), "shared-spans")
    later = found.join(shared, "span").where("id <> first").select("id", "span", F.lit(True).alias("all"))
    inner = found.where("again").select("id", "span", F.lit(False).alias("all"))
    marked = saved(
        later.union(inner)
        .groupBy(F.col("id").alias("found_id"))
        .agg(
            F.collect_set(F.when(F.col("all"), F.col("span"))).alias("gone"),
            F.collect_set(F.when(~F.col("all"), F.col("span"))).alias("once"),
        ),
        "passages",
    )
    return (
        docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
        .join(marked, F.col("id") == F.col("found_id"), "left")
        .select("row", clean("row.text", "gone", "once").alias("clean"))
        .select("row", "clean.text", "clean.n_removed")
    )


def drop_passages(docs: DataFrame, count: int = SENTENCES, words: int = SPAN_WORDS) -> DataFrame:
    """``docs`` with the cleaned texts of ``mark_passages``."""
    marked = mark_passages(docs, count, words)
    return marked.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
