"""Quality rules: fixed limits, then multivariate outliers per language and source.

Each document has a vector of transformed text statistics. For every language
and source a minimum-covariance-determinant estimate, the mean and covariance
of the half of the documents that lie closest together, describes ordinary
text whatever share of the rest is junk; documents too far from it by
Mahalanobis distance are rejected.

Large sources are estimated in random blocks of bounded size, all of whose
estimates are averaged, so every document counts and no task holds a source.
What few documents say of their source is blended with the estimate for their
language, and that with one for the whole corpus, the less the more there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbase.llm.common import raw_bytes, saved, slices

MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "doc_id long, lang string, source string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long"
)
#: Documents of one source in a block, about.
BLOCK_ROWS = 4000
#: Documents that a group needs for its own estimate to weigh as much as the wider group's.
EVEN_ROWS = 50
#: Standard deviation that every dimension has at least, so that a statistic that never varies rejects nothing small.
FLOOR = np.array([0.25, 0.5, 0.5, 0.5])
DIMENSIONS = ["word_length", "symbols", "dup_lines", "repeats"]
#: Standard deviations assumed before any document is seen.
UNSEEN = 4 * FLOOR
#: The covariance of the closest half of normal points in four dimensions, times this, is that of all of them.
CONSISTENCY = 2.11
#: Squared distance at which a document is rejected: one in 2,000 normal points in four dimensions lies further out.
CUTOFF = 20.0


def statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated runs of three."""
    words = text.split()
    chars = sum(map(len, words)) - (len(text.translate(None, bytes(range(128)) + bytes(range(0xC0, 0x100)))))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [x for x in text.split(b"\n") if x.strip()]
    runs = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(runs)
    repeated = 0
    if len(times) < len(runs):
        covered = bytearray(len(words))
        for i, run in enumerate(runs):
            if times[run] > 1:
                covered[i : i + 3] = b"\1\1\1"
        repeated = sum(covered)
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def measure(docs: DataFrame) -> DataFrame:
    """The statistics of every document's whole text; a missing text has no words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [statistics(text) for text in raw_bytes(batch.column("text"))]
            if found:
                columns = [pa.array(x, pa.int64()) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["doc_id", "lang", "source", "text_hash"]).columns, *columns], [x.split()[0] for x in STATISTICS.split(", ")]
                )

    text_hash = F.xxhash64("text").alias("text_hash")
    return docs.select(F.col("doc_id").cast("long"), "lang", "source", text_hash, "text").mapInArrow(count, STATISTICS)


def vector() -> dict[str, Column]:
    """The statistics as dimensions whose ordinary values are roughly normal, whatever a text's length."""
    per_word = lambda c: F.log((F.col(c) + 1.0) / (F.col("n_words") + 100.0))
    return {
        "word_length": F.log(F.col("word_chars") / F.col("n_words")) * 4,
        "symbols": per_word("n_symbols"),
        "dup_lines": F.log1p(F.col("n_dup_lines").cast("double")),
        "repeats": F.sqrt(F.col("n_repeat_words") / F.col("n_words")) * 5,
    }


def least_determinant(points: np.ndarray, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the half of the points with the smallest covariance determinant.

    Starts from the points nearest to the median and from fixed random draws;
    each step keeps the half that is closest to the last estimate, which never
    raises the determinant.
    """
    n, d = points.shape
    half = (n + d + 1) // 2
    spread = np.maximum(1.4826 * np.median(abs(points - np.median(points, axis=0)), axis=0), FLOOR)
    starts = [np.argsort((((points - np.median(points, axis=0)) / spread) ** 2).sum(axis=1), kind="stable")[:half]]
    draw = np.random.default_rng(0)
    starts += [draw.permutation(n)[: max(d + 1, half // 4)] for _ in range(4)]
    best = None
    for chosen in starts:
        for _ in range(steps):
            mean, cov = points[chosen].mean(axis=0), np.cov(points[chosen].T, bias=True) + np.diag(FLOOR**2)
            away = points - mean
            nearest = np.argsort(np.einsum("ij,ij->i", away @ np.linalg.inv(cov), away), kind="stable")[:half]
            if set(nearest) == set(chosen):
                break
            chosen = nearest
        determinant = np.linalg.det(cov)
        if best is None or determinant < best[0]:
            best = determinant, mean, cov
    return best[1], best[2]


_MEANS = [f"m{i}" for i in range(4)]
_COVS = [f"c{i}{j}" for i in range(4) for j in range(i, 4)]


def estimates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Number, mean and covariance (``e``) for each group of ``keys``; groups are estimated in blocks and averaged."""

    def block(frame: pd.DataFrame) -> pd.DataFrame:
        mean, cov = least_determinant(frame[DIMENSIONS].to_numpy(float))
        upper = CONSISTENCY * cov[np.triu_indices(4)]
        return pd.DataFrame([[*frame.loc[0, keys], len(frame), *mean, *upper]], columns=[*keys, "n", *_MEANS, *_COVS])

    doubles = ", ".join(f"{c} double" for c in (*_MEANS, *_COVS))
    schema = ", ".join(f"{k} string" for k in keys) + f", n long, {doubles}"
    sizes = rows.groupBy(*(F.col(k).alias(f"s_{k}") for k in keys)).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    same = [F.col(k).eqNullSafe(F.col(f"s_{k}")) for k in keys]
    dealt = rows.join(sizes, same).withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"), "blocks"))
    blocks = dealt.select(*keys, "block", *DIMENSIONS).groupBy(*keys, "block").applyInPandas(block, schema)
    mean = lambda c: (F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c)
    found = blocks.groupBy(*keys).agg(F.sum("n").alias("n"), *map(mean, (*_MEANS, *_COVS)))
    return found.select(*keys, F.struct("n", *_MEANS, *_COVS).alias("e"))


def _blended(own: Column, wider: Column | None) -> Column:
    """An estimate mixed with that of a wider group, or with what is assumed of unseen text, by the number of documents."""
    weight = own["n"] / (own["n"] + EVEN_ROWS)
    mix = lambda c, unseen: weight * own[c] + (1 - weight) * (F.lit(float(unseen)) if wider is None else wider[c])
    apart = [F.lit(0.0) if wider is None else own[m] - wider[m] for m in _MEANS]
    means = [own[m] if wider is None else mix(m, 0) for m in _MEANS]
    covs = [
        mix(f"c{i}{j}", UNSEEN[i] ** 2 if i == j else 0) + weight * (1 - weight) * apart[i] * apart[j]
        for i in range(4)
        for j in range(i, 4)
    ]
    return F.struct(own["n"].alias("n"), *(v.alias(c) for c, v in zip((*_MEANS, *_COVS), (*means, *covs), strict=True)))


def ordinary_text(usable: DataFrame) -> DataFrame:
    """Mean and inverse covariance of the ordinary text of every ``lang`` and ``source``."""

    def invert(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            full = np.zeros((len(frame), 4, 4))
            i, j = np.triu_indices(4)
            full[:, i, j] = full[:, j, i] = frame[_COVS].to_numpy()
            frame[_COVS] = np.linalg.inv(full)[:, i, j]
            yield frame

    usable = usable.withColumn("corpus", F.lit("all"))
    level = lambda *keys: saved(estimates(usable, list(keys)), "estimates")
    corpus = level("corpus").select("corpus", _blended(F.col("e"), None).alias("wider"))
    languages = level("corpus", "lang").join(corpus, "corpus").select(F.col("lang").alias("of"), _blended(F.col("e"), F.col("wider")).alias("wider"))
    sources = level("lang", "source").join(languages, F.col("lang").eqNullSafe(F.col("of")))
    blended = sources.select("lang", "source", _blended(F.col("e"), F.col("wider")).alias("e")).select("lang", "source", "e.*").drop("n")
    return blended.mapInPandas(invert, blended.schema)


def judge(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """The statistics of every document and whether it is kept, one row per row of ``docs``.

    ``base_failed`` marks texts of under 50 words and texts most of whose
    words stand in runs of three that occur twice or more. Of the others,
    those at a squared Mahalanobis ``distance`` above ``cutoff`` from the
    ordinary text of their ``lang`` and ``source`` are not ``kept``.

    A missing language or source is a group of its own. Missing and empty texts
    fail; an empty table gives no rows.
    """
    counted = saved(measure(docs), "text-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usable = counted.where(~failed).select("doc_id", "text_hash", "lang", "source", *(v.alias(k) for k, v in vector().items()))
    ordinary = saved(ordinary_text(usable), "ordinary-text").select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*_MEANS, *_COVS).alias("e")
    )
    away = {i: v - F.col("e")[f"m{i}"] for i, v in enumerate(vector().values())}
    terms = [(1 if i == j else 2) * away[i] * away[j] * F.col("e")[f"c{i}{j}"] for i in range(4) for j in range(i, 4)]
    distance = F.when(~F.col("base_failed"), sum(terms[1:], terms[0]))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return (
        counted.withColumn("base_failed", failed)
        .join(ordinary, same, "left")
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True)))
        .select(*(x.split()[0] for x in STATISTICS.split(", ")), "base_failed", "distance", "kept")
    )


def drop_outliers(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``docs`` without the rows that ``judge`` rejects; others with the same ``doc_id``, or also without one, stay."""
    keys = ["doc_id", "lang", "source", "text_hash"]
    gone = judge(docs, cutoff).where("NOT kept").select(*(F.col(k).alias(f"gone_{k}") for k in keys)).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    own = {k: F.col("text_hash") if k == "text_hash" else F.col("row")[k] for k in keys}
    same = [v.eqNullSafe(F.col(f"gone_{k}")) for k, v in own.items()]
    return rows.join(saved(gone, "rejected"), same, "left_anti").select("row.*")
