"""The corpus operators over whole tables: ``query(spark, folder) -> DataFrame``.

``folder`` holds one ``<table>.parquet`` per table. Tokeniser files come from
the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbase.llm import (
    archives,
    exact_copies,
    licenses,
    line_runs,
    near_copies,
    outliers,
    packing,
    piece_offsets,
    repeated_passages,
    resampling,
    simhash,
)
from courtbase.llm.common import working_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4,096 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_copies_marked(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the texts equal to it stays."""
    marked = exact_copies.mark_copies(table(spark, folder, "documents"), ["doc_id"])
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier one holds."""
    return line_runs.drop_repeated_lines(table(spark, folder, "documents"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def pieces_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's piece ids and of the text they decode to."""
    encoded = piece_offsets.encode_documents(table(spark, folder, "documents"), vocabulary(PIECE_VOCABULARY), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_copies_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near copies it belongs to, by pairs of words."""
    return near_copies.near_copy_groups(table(spark, folder, "documents"), width=2, percent=80)


def similar_fingerprints_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its fingerprint and the group that fingerprints differing in at most two bits link it to."""
    return simhash.similar_fingerprint_groups(table(spark, folder, "documents"))


def repeated_passages_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.mark_passages(docs).select("row.doc_id", "text", "n_removed")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from archives it was written to."""
    path = working_path(spark, "archives")
    archives.write_archives(table(spark, folder, "pages"), path)
    page = lambda c: F.regexp_extract(c, "^<urn:page:(.+)>$", 1).try_cast("long")
    return archives.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def ordinary_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = outliers.judge(table(spark, folder, "documents"))
    return judged.drop("lang", "source", "text_hash")


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn towards those labelled good and not toxic, as many as their share among the labelled."""
    labels = table(spark, folder, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(F.coalesce(good, F.lit(False)).cast("int"))).first()[0] or 0.0
    return resampling.resample(table(spark, folder, "documents"), labels.where(good), share)
