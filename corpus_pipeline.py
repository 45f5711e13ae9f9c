"""Preparing a training corpus: quality rules, three kinds of deduplication, then packing into sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's ``docs``. All but the
last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbase.llm import exact_copies, near_copies, outliers, packing, repeated_passages
from courtbase.llm.common import saved
from courtbase.llm.queries import WORD_VOCABULARY, table, vocabulary


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long and varied enough and ordinary for their language and source."""
    return outliers.drop_outliers(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_copies.drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds; ``n_chars``, if there is one, follows the text."""
    cleaned = repeated_passages.drop_passages(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(kind))
    return cleaned


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences, one row per piece of a document."""
    return packing.pack_documents(docs, vocabulary(WORD_VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("substring dedup", substring_dedup),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
