"""Choosing documents that resemble a target text, by importance resampling.

Two generative models over hashed words and word pairs, one of the target and
one of all documents, give each document a weight: the logarithm of how much
likelier the target model makes its text. Adding Gumbel noise to the weights
and taking the largest sums draws documents without replacement in proportion
to their likelihood ratios.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from courtbase.llm.common import raw_bytes, saved, slices

#: Hash buckets of the models. Their size does not grow with the corpus.
BUCKETS = 1 << 18
#: Target documents that the target model is fitted on, at most.
TARGET_ROWS = 20_000
#: Standard deviations by which a bucket's count in the target must differ from what the corpus lets expect.
#: The target model takes all other buckets' frequencies from the corpus, else chance adds up over long texts.
SIGNIFICANCE = 6.0
#: Added to a bucket's counts.
SMOOTHING = 0.5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def features(text: bytes) -> np.ndarray:
    """Buckets of the words and word pairs of a text, lower-cased in ASCII."""
    words = text.lower().split()
    one = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    two = (one[:-1] ^ (one[:-1] >> np.uint64(31))) * _FACTOR + one[1:]
    return (np.concatenate([one, two]) * _FACTOR >> np.uint64(64 - 18)).astype(np.int64)


def fit(docs: DataFrame, target: DataFrame, rows: int = TARGET_ROWS) -> np.ndarray:
    """Log ratio of target to corpus frequency for each bucket.

    Counts cover every document of ``docs``; the target's are those of up to
    ``rows`` documents whose ``doc_id`` is in ``target``, the same on every run.
    """
    chosen = target.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(rows)
    ids = np.array([r[0] for r in chosen.collect()], np.int64)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counts = set(ids.tolist()), np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), raw_bytes(batch.column("text")), strict=True):
                found, times = np.unique(features(text), return_counts=True)
                counts[0, found] += times
                if doc_id in wanted:
                    counts[1, found] += times
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *counts[:, used])], ["bucket", "all", "target"])

    by_task = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "bucket long, all long, target long")
    sums = by_task.groupBy("bucket").agg(F.sum("all"), F.sum("target")).toArrow()  # at most BUCKETS rows
    counts = np.zeros((2, BUCKETS))
    counts[:, sums.column(0).to_numpy()] = [sums.column(i).to_numpy() for i in (1, 2)]
    expected = counts[0] * counts[1].sum() / max(1.0, counts[0].sum())
    ratios = np.log(counts[1] + SMOOTHING) - np.log(expected + SMOOTHING)
    return np.where(abs(counts[1] - expected) < SIGNIFICANCE * np.sqrt(expected + 1), 0, ratios).astype(np.float32)


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)  # 1 MB, whatever the corpus

    def weight(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            weights = [float(shared.value[features(t)].sum(dtype=np.float64)) for t in raw_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weight, "doc_id long, log_weight double")


def largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of ``column``, from counts in ever finer bins; no sort and no rows on the driver."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / bins
        if low + width in (low, high):
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = dict(rows.where(F.col(column).between(low, high)).groupBy(place).count().collect())
        for i in sorted(counts, reverse=True):
            if above + counts[i] >= k:
                break
            above += counts[i]
        inside = rows.where(F.col(column).between(low, high)).where(place == i)
        low, high = inside.agg(F.min(column), F.max(column)).first()
    return low


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the documents towards ``target`` (a table of ``doc_id``).

    Returns ``doc_id``, ``log_weight``, ``sort_key`` (the weight with noise)
    and ``kept`` for every row of ``docs``. The noise depends only on ``seed``
    and ``doc_id``, so a repeated run draws the same documents; rows that
    repeat a ``doc_id`` and text are drawn together, and ties at the limit all
    stay. Missing and empty texts have weight 0. Without any target document
    all weights say how common a text's words are, rarest first. An empty table gives no rows.
    """
    unit = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = saved(
        weigh(docs, fit(docs, target)).withColumn("sort_key", F.col("log_weight") - F.log(-F.log(unit))), "weights"
    )
    k = round(share * scored.count())
    limit = largest(scored, "sort_key", k) if k else float("inf")
    return scored.withColumn("kept", F.col("sort_key") >= F.lit(limit))
