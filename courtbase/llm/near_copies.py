"""Near copies by HyperMinHash sketches.

A document's words in a row form shingles. Each of a sketch's buckets hashes
all shingles and stores of the smallest hash only the count of leading zeros
and a few bits after them. Documents that agree in all registers of a band
meet in a bucket; the share of equal registers, corrected for registers that
agree by chance, sorts out pairs that cannot be similar enough, and the rest
is confirmed on the full shingle sets.

Documents with the same shingles are one node. In each bucket every node is
held against the one that meets most others, likely the original of the
copies there. Nodes that met the same one form a group, and only those that this
left outside the group's largest component are held against the rest of it, block
by block inside a task that returns links alone. So a large group of copies costs
a few comparisons per copy, and documents just below the limit make no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from courtbase.llm.common import raw_bytes, saved, slices
from courtbase.llm.components import components

WORDS, PERCENT = 5, 80
#: A pair at the least similarity shares one of 48 bands of 7 registers but for 1 in 80,000.
BANDS, ROWS = 48, 7
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Pairs are confirmed on full sets unless their estimate is this far below the least similarity (five deviations).
MARGIN = 0.11
#: Shingles on each side of a cell, in which a task compares members of a group: 16 MB.
BLOCK = 2 << 20
SKETCH = "doc_id long, n_shingles long, shingle_key binary, registers binary, bands array<long>"

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _random.integers(0, 2**63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_STARTS = _random.integers(0, 2**63, BANDS, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, width: int) -> np.ndarray:
    """Distinct hashes of ``width`` words in a row, sorted; of the whole text if it has fewer."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < width:
        return np.array([xxh3_64_intdigest(hashes.tobytes())], np.uint64)
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        joined = (joined ^ (joined >> np.uint64(29))) * _MIX + hashes[i : len(hashes) - width + 1 + i]
    return np.unique((joined ^ (joined >> np.uint64(32))) * _MIX)


def registers(items: np.ndarray) -> np.ndarray:
    """For each bucket the leading zeros and next bits of the smallest hash, packed into 16 bits."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(items), 1024):
        least = np.minimum(least, (items[start : start + 1024, None] * _FACTORS).min(axis=0))
    exponent_and_mantissa = np.maximum(least, 1).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    leading_zeros = 1023 + 63 - (exponent_and_mantissa >> np.uint64(MANTISSA_BITS)).astype(np.int64)
    mantissa = exponent_and_mantissa.astype(np.int64) & (1 << MANTISSA_BITS) - 1
    return (np.maximum(leading_zeros, 0) << MANTISSA_BITS | mantissa).astype(np.uint16)


def estimate(equal: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less what sets of these sizes share by chance."""
    chance = 0.17 * 4 * n_a * n_b / (n_a + n_b) ** 2 / 2**MANTISSA_BITS
    return (equal - chance) / (1 - chance)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Size, identity, registers and band keys of each document's shingle set."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text in raw_bytes(batch.column("text")):
                items = shingles(text, width)
                found = registers(items)
                bands = (found.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1) + _BAND_STARTS if len(items) else items
                rows.append((len(items), xxh3_128_digest(items.tobytes()), found.tobytes(), bands.view(np.int64)))
            if rows:
                sizes, keys, packed, bands = zip(*rows, strict=True)
                columns = [pa.array(sizes, pa.int64()), pa.array(keys), pa.array(packed), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], [x.split()[0] for x in SKETCH.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH)


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and registers do not rule out the similarity."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in ("ra", "rb"))
                sizes = (batch.column(x).to_numpy().astype(float) for x in ("na", "nb"))
                likely = estimate((a == b).mean(axis=1), *sizes) >= percent / 100 - MARGIN
                yield batch.select(["a", "b"]).filter(pa.array(likely))

    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n{x}"), F.col("registers").alias(f"r{x}"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
        .select("a", "b", "na", "nb", "ra", "rb")
        .mapInArrow(compare, "a long, b long")
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, items = None, None
        for batch in batches:
            links = []
            for a, text_a, text_b in zip(
                batch.column("a").to_pylist(), raw_bytes(batch.column("ta")), raw_bytes(batch.column("tb")), strict=True
            ):
                if last != (a, text_a):
                    last, items = (a, text_a), shingles(text_a, width)
                others = shingles(text_b, width)
                both = len(np.intersect1d(items, others, assume_unique=True))
                links.append(both > 0 and 100 * both >= percent * (len(items) + len(others) - both))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    pairs = saved(pairs, "likely-pairs")
    wanted = saved(pairs.select("a").union(pairs.select("b")).distinct(), "compared")
    texts = saved(docs.select(F.col("doc_id").cast("long").alias("a"), "text").join(wanted, "a", "left_semi"), "texts")
    return (
        pairs.join(texts.select("a", F.col("text").alias("ta")), "a")
        .join(texts.select(F.col("a").alias("b"), F.col("text").alias("tb")), "b")
        .select("a", "b", "ta", "tb")
        .mapInArrow(compare, "a long, b long")
    )


def _blocks(member: DataFrame) -> DataFrame:
    """Cells in which the members of a group that lie outside its largest component meet all others.

    Both sides of a group are cut into blocks of about ``BLOCK`` shingles by a
    hash of the node; a cell (``head``, ``p``, ``q``) holds one block of each.
    """
    labels = member.groupBy("head", "label").agg(F.count(F.lit(1)).alias("nodes"), F.sum("n").alias("n"))
    open_groups = (
        labels.groupBy("head")
        .agg(F.max(F.struct("nodes", "label", "n")).alias("main"), F.count(F.lit(1)).alias("labels"), F.sum("n").alias("n_all"))
        .where("labels > 1")
        .select(
            "head",
            "main.label",
            F.ceil((F.col("n_all") - F.col("main.n")) / BLOCK).alias("loose_blocks"),
            F.ceil(F.col("n_all") / BLOCK).alias("blocks"),
        )
        .withColumnRenamed("label", "main")
    )
    placed = saved(member.join(open_groups, "head"), "open-groups")
    block = lambda n: F.pmod(F.xxhash64("node"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    loose = placed.where("label <> main").withColumn("p", block("loose_blocks")).withColumn("q", every("blocks"))
    others = placed.withColumn("q", block("blocks")).withColumn("p", every("loose_blocks"))
    columns = ["head", "p", "q", "node", "label"]
    return loose.select(*columns, F.lit(True).alias("loose")).union(others.select(*columns, F.lit(False)))


def _links_in_blocks(member: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between members of a group in different components; pairs are made and judged inside a cell's task."""

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        sets = [shingles(text, width) for text in raw_bytes(cell.column("text").combine_chunks())]
        sizes = np.array([len(x) for x in sets])
        words, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(codes, np.cumsum(sizes)[:-1])
        node, label = (cell.column(x).to_numpy() for x in ("node", "label"))
        packed = np.frombuffer(b"".join(cell.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        loose = cell.column("loose").to_numpy()
        others = np.flatnonzero(~loose)
        others = others[np.argsort(sizes[others], kind="stable")]
        found, held = [], np.zeros(len(words), bool)
        for i in np.flatnonzero(loose):
            low = np.searchsorted(100 * sizes[others], percent * sizes[i])
            high = np.searchsorted(percent * sizes[others], 100 * sizes[i], "right")
            near = others[low:high]
            near = near[label[near] != label[i]]
            equal = (packed[near] == packed[i]).mean(axis=1)
            held[sets[i]] = True
            for j in near[estimate(equal, float(sizes[i]), sizes[near].astype(float)) >= percent / 100 - MARGIN]:
                both = np.count_nonzero(held[sets[j]])
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    found.append((node[i], node[j]))
            held[sets[i]] = False
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    cells = saved(_blocks(member), "cells")
    wanted = saved(cells.select("node").distinct().join(nodes.select("node", "registers"), "node"), "compared")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(wanted, "node").distinct()
    return cells.join(texts, "node").groupBy("head", "p", "q").applyInArrow(compare, "a long, b long")


def near_copy_groups(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by similar shingle sets, one row per row of ``docs``.

    Two documents are linked when their sets of ``width`` words in a row,
    lower-cased in ASCII, share at least ``percent`` of all their shingles.
    ``component_id`` is the smallest ``doc_id`` that links lead to and
    ``kept`` marks the document that has it.

    Documents without words have no shingles and no links, and stay. Rows that
    repeat a ``doc_id`` count as one document. Rows without a ``doc_id`` are
    not linked, have no ``component_id`` and stay. An empty table gives no rows.
    """
    sketched = saved(sketches(docs, width), "sketches")
    nodes = saved(
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("shingle_key")
        .agg(
            F.min("doc_id").alias("node"),
            *(F.first(x).alias(x) for x in ("n_shingles", "registers", "bands")),
        ),
        "nodes",
    )
    met = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    sizes = met.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = saved(met.join(sizes, "band"), "buckets")
    company = met.groupBy("node").agg(F.sum("size").alias("company"))
    ranked = met.join(company, "node").withColumn("rank", F.struct("company", (-F.col("node")).alias("node")))
    heads = ranked.groupBy("band").agg((-F.max("rank")["node"]).alias("head"))
    met = saved(met.select("node", "n", "band").join(heads, "band"), "headed-buckets")

    first = met.where("node <> head").select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b")).distinct()
    links = saved(_confirmed(_likely(first, nodes, percent), docs, width, percent), "links")
    found = components(links)

    member = met.where("node <> head").select("head", "node", "n").distinct().join(found, "node", "left")
    member = saved(member.select("head", "node", "n", F.coalesce("label", "node").alias("label")), "members")
    more = saved(_links_in_blocks(member, nodes, docs, width, percent), "links")
    groups = components(links.union(more))

    placed = nodes.join(groups, "node", "left").select("shingle_key", F.coalesce("label", "node").alias("component"))
    own = F.col("doc_id")
    return (
        sketched.select("doc_id", "n_shingles", "shingle_key")
        .join(placed, "shingle_key", "left")
        .withColumn("component_id", F.when(own.isNotNull(), F.coalesce("component", own)))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(own == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_copies(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``."""
    gone = near_copy_groups(docs, width, percent).where("NOT kept").select(F.col("doc_id").alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    return rows.join(saved(gone, "near-copies"), F.col("id") == F.col("gone"), "left_anti").select("row.*")
