"""Exact copies by sorting content.

Normalised texts are dealt to tasks by sampled splitters and sorted there, so
equal texts lie side by side, and neighbours are compared in full. The
splitters use a short head of the text and a hash of all of it rather than
the text itself, because Spark keeps samples of them on the driver.

A text with very many copies is spread over several tasks; each keeps its
best copy, and a second, small sort compares those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtbase.llm.common import saved

SPACE = r"[\x20\x09-\x0D]"
#: Copies of one text that may lie in one task before it is spread.
TOGETHER = 1000


def content(text: str) -> Column:
    """A text without its ASCII white space; missing texts count as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, "")


def mark_copies(docs: DataFrame, columns: Sequence[str] | None = None, together: int = TOGETHER) -> DataFrame:
    """Which copy of each text stays: ``columns`` of ``docs`` (default all) in ``row``, and the decision.

    Texts are equal when they are identical without ASCII white space. Of
    equal texts the one with the most characters stays, then the one with the
    smallest ``doc_id``. Added: ``keep_id`` (the ``doc_id`` that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Exactly one row of each group is kept, also among rows that repeat a
    ``doc_id``; rows without a ``doc_id`` come last. Missing and empty texts
    are one group. An empty table gives no rows.
    """
    keyed = docs.select(
        F.struct(*(columns or docs.columns)).alias("row"), F.col("doc_id").alias("id"), F.col("text").alias("body")
    ).withColumn("hash", F.xxhash64(content("body")))
    many = saved(
        keyed.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > together), "many-copies"
    )
    parts = F.ceil(F.sqrt("copies"))
    dealt = (
        keyed.join(many, "hash", "left")
        .withColumn("head", F.substring(content("body"), 1, 8))
        .withColumn("part", F.when(F.col("copies").isNull(), -1).otherwise(F.pmod(F.xxhash64("id"), parts)))
        .drop("copies")
        .repartitionByRange("head", "hash", "part")
        .withColumn("content", content("body"))
        .withColumn("chars", F.char_length(F.coalesce("body", F.lit(""))))
    )
    best_first = (F.desc("chars"), F.asc_nulls_last("id"))
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    equal = Window.partitionBy("head", "hash", "part", "content").orderBy(*best_first)
    here = dealt.select(
        "row",
        "id",
        "hash",
        "part",
        "content",
        "chars",
        F.row_number().over(equal).alias("place"),
        F.first("id").over(equal.rowsBetween(*whole)).alias("keep_id"),
        F.count(F.lit(1)).over(equal.rowsBetween(*whole)).alias("group_size"),
    )
    spread_best = (F.col("part") >= 0) & (F.col("place") == 1)
    here = saved(
        here.withColumn("text_sha256", F.sha2("content", 256)).withColumn("content", F.when(spread_best, F.col("content"))),
        "copies",
    )
    across = Window.partitionBy("hash", "content").orderBy(*best_first)
    merged = here.where(spread_best).select(
        F.col("text_sha256").alias("m_sha"),
        F.col("part").alias("m_part"),
        (F.row_number().over(across) == 1).alias("m_best"),
        F.first("id").over(across.rowsBetween(*whole)).alias("m_keep"),
        F.sum("group_size").over(across.rowsBetween(*whole)).alias("m_size"),
    )
    spread = F.col("m_sha").isNotNull()
    return here.join(
        merged, (F.col("text_sha256") == F.col("m_sha")) & (F.col("part") == F.col("m_part")), "left"
    ).select(
        "row",
        F.when(spread, F.col("m_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(spread, F.col("m_size")).otherwise(F.col("group_size")).alias("group_size"),
        ((F.col("place") == 1) & F.coalesce("m_best", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, by the rules of ``mark_copies``."""
    return mark_copies(docs).where("kept").select("row.*")
