"""Near copies by SimHash fingerprints.

A fingerprint's 64 bits are the majority votes of the hashes of a document's
word runs, so similar documents differ in few bits. Cut into blocks, two
fingerprints that differ in at most two bits agree in all blocks but two;
documents therefore meet under every choice of agreeing blocks, and only those
are compared.

Equal fingerprints are one node. A choice of blocks under which too many nodes
meet is refined: the bits it leaves open are cut into blocks again. After two
refinements eight bits are open, so at most 256 different fingerprints can
meet, however many copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtbase.llm.common import raw_bytes, saved, slices
from courtbase.llm.components import components

WIDTH = 3
SEED = 42
#: Fingerprints are linked when at most this many bits differ.
DISTANCE = 2
#: Blocks that the open bits are cut into; all but ``DISTANCE`` of them agree in a linked pair.
BLOCKS = 4
#: Fingerprints that may meet under one choice of blocks before it is refined.
TOGETHER = 256
#: With so few open bits no more than ``TOGETHER`` different fingerprints can meet.
SETTLED_BITS = 8
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: bytes, width: int = WIDTH) -> int:
    """Majority vote of the hashes of all runs of ``width`` words; of all words if there are fewer, 0 without any."""
    words = text.lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - width + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", runs)
    votes = np.zeros(64, np.int64)
    for at in range(0, runs, COUNTED):
        part = np.unpackbits(hashes[at : at + COUNTED].view(np.uint8), bitorder="little")
        votes += part.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > runs, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(text, width) for text in raw_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, fingerprint long")


def _masks(open_bits: tuple[int, ...]) -> list[tuple[int, tuple[int, ...]]]:
    """Every choice of agreeing blocks: its number, and the bits it leaves open."""
    size = len(open_bits) // BLOCKS
    blocks = [open_bits[i * size : (i + 1) * size] for i in range(BLOCKS)]
    return list(enumerate((sum(left, ()) for left in combinations(blocks, DISTANCE)), 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _refined(choices: dict[int, tuple[int, ...]]) -> Column:
    """Where a ``node`` waiting under a ``choice`` of blocks goes: each finer choice, and the bits that must agree there."""
    cases = F
    for number, open_bits in choices.items():
        keys = [
            F.struct(
                F.lit(10 * number + i).alias("choice"),
                F.col("node").bitwiseAND(F.lit(_signed(~sum(1 << bit for bit in left) & (1 << 64) - 1))).alias("agreed"),
            )
            for i, left in _masks(open_bits)
        ]
        cases = cases.when(F.col("choice") == number, F.array(*keys))
    return cases


def links(nodes: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints (column ``node``) that differ in at most ``DISTANCE`` bits."""
    choices = {0: tuple(range(64))}
    waiting, found = nodes.select("node", F.lit(0).alias("choice")), []
    while choices:
        met = saved(waiting.select("node", F.explode(_refined(choices)).alias("key")).select("node", "key.*"), "blocks")
        choices = {10 * n + i: left for n, bits in choices.items() for i, left in _masks(bits) if len(left) > SETTLED_BITS}
        sizes = met.groupBy("choice", "agreed").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = met.join(sizes, ["choice", "agreed"])
        near = sized.where(F.col("size") <= TOGETHER) if choices else sized
        side = lambda name: near.select("choice", "agreed", F.col("node").alias(name))
        differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
        pairs = side("a").join(side("b"), ["choice", "agreed"]).where((F.col("a") < F.col("b")) & (differing <= DISTANCE))
        found.append(saved(pairs.select("a", "b").distinct(), "links"))
        waiting = saved(sized.where(F.col("size") > TOGETHER).select("node", "choice"), "crowded")
        if waiting.isEmpty():
            break
    return reduce(DataFrame.union, found)


def similar_fingerprint_groups(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most two bits, one row per row of ``docs``.

    ``fingerprint`` is written in 16 hexadecimal digits; ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document itself included.

    Documents without words, missing and empty texts among them, have the
    fingerprint 0 and are linked like any other. Repeated rows give repeated
    results. Rows without a ``doc_id`` take part and have the smallest one of
    their group, or none. An empty table gives no rows.
    """
    marked = saved(fingerprints(docs, width), "fingerprints")
    nodes = saved(marked.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("least")), "nodes")
    placed = nodes.join(components(links(nodes)), "node", "left").withColumn("label", F.coalesce("label", "node"))
    placed = saved(placed, "placed")
    least = placed.groupBy("label").agg(F.min("least").alias("component_id"))
    found = placed.join(least, "label").select(F.col("node").alias("fingerprint"), "component_id")
    return marked.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
