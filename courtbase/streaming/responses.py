"""Taking in raw responses as they arrive.

A response is a row (url, fetched_at, body). Readable ones are written below
``<store>/responses`` by kind and season, damaged ones are set aside below
``<store>/unreadable``, and each batch leaves its counts in ``<store>/log``.
The stream's checkpoint remembers which files were read, and its state which
responses, so a rerun takes in only new files and a response delivered again
adds nothing. A batch replayed after a failure overwrites what it had written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbase.sources import feeds, fs

#: Kinds of responses and the URLs that have them, the first that fits.
KINDS = {
    "plays": r"/api/PlayByPlay\?",
    "shots": r"/api/Points\?",
    "stats": r"/games/[^/]+/stats$",
    "squad": r"/clubs/[^/]+/people$",
    "seasons": r"/seasons$",
    "clubs": r"/seasons/[^/?]+/clubs(\?|$)",
    "games": r"/seasons/[^/?]+/games(\?|$)",
    "people": r"/seasons/[^/?]+/people(\?|$)",
}
STORED = "url string, fetched_at timestamp, body string, kind string, season_code string, batch bigint"


def response_kind(url: str = "url") -> Column:
    kinds = [F.when(F.col(url).rlike(pattern), kind) for kind, pattern in KINDS.items()]
    return F.coalesce(*kinds, F.lit("other"))


def response_season(url: str = "url") -> Column:
    """The season in a URL's path or its ``seasoncode`` parameter; NULL without one."""
    found = [F.regexp_extract(url, pattern, 1) for pattern in (r"/seasons/([^/?#]+)", r"[?&]seasoncode=([^&#]+)")]
    return F.coalesce(*(F.when(x != "", x) for x in found))


def table_stream(spark: SparkSession, path: str, bytes_per_batch: int = 256 << 20) -> DataFrame:
    """Responses from the Parquet files of a table that is still being added to.

    Batches are cut by size, not by number of files: every batch costs a round
    of tasks that report to the driver, however little it holds.
    """
    schema = spark.read.parquet(path).schema
    pattern = f"{path[:-1]}[{path[-1]}]"  # a stream reads a folder or a pattern; the pattern also finds a table in one file
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern).select("url", "fetched_at", "body")


def envelope_stream(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Responses from a folder with one JSON file ``{url, fetched_at, body}`` for each; ``fetched_at`` is in Unix seconds.

    A file that was cut off becomes a response with the file's own path as URL,
    its age as time and the text as body, which is then unreadable.
    """
    files = (
        spark.readStream.option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .text(folder)
        .select("value", "_metadata.file_path", "_metadata.file_modification_time")
    )
    e = F.when(feeds.readable("value"), F.from_json("value", "url string, fetched_at double, body string"))
    return files.select(e.alias("e"), "*").select(
        F.coalesce("e.url", "file_path").alias("url"),
        F.coalesce(F.timestamp_micros((F.col("e.fetched_at") * 1_000_000).cast("bigint")), "file_modification_time").alias("fetched_at"),
        F.when(F.col("e.url").isNull(), F.col("value")).otherwise(F.col("e.body")).alias("body"),
    )


def _write(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "url", "fetched_at", "body", response_kind().alias("kind"), response_season().alias("season_code"),
            F.lit(batch_id).cast("bigint").alias("batch"), feeds.readable("body", feeds.OBJECT, feeds.LIST).alias("readable"),
        ).persist()
        try:
            writer = lambda df, *parts: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
            whole, damaged = (rows.where(c).drop("readable") for c in ("readable", "NOT readable"))
            writer(whole.hint("rebalance", "kind", "season_code"), "kind", "season_code", "batch").parquet(f"{store}/responses")
            writer(damaged, "batch").parquet(f"{store}/unreadable")
            counts = rows.groupBy("batch", "kind", "season_code").agg(
                F.count(F.lit(1)).alias("responses"), F.count_if(~F.col("readable")).alias("unreadable"), F.max("fetched_at").alias("newest")
            )
            writer(counts.repartition(1), "batch").parquet(f"{store}/log")
        finally:
            rows.unpersist()

    return write


def stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The ``responses`` or ``unreadable`` responses taken in so far."""
    path = f"{store}/{name}"
    has_rows = any("=" in folder for folder in fs.child_dirs(spark, path))
    return spark.read.schema(STORED).parquet(path) if has_rows else spark.createDataFrame([], STORED)


def response_states(spark: SparkSession, store: str) -> DataFrame:
    """Every response with its status: unreadable, current (the newest readable one of its URL) or superseded."""
    columns = ["url", "fetched_at", "kind", "season_code"]
    whole = stored(spark, store, "responses").select(*columns)
    newest = whole.groupBy("url").agg(F.max("fetched_at").alias("newest"))
    status = F.when(F.col("fetched_at") == F.col("newest"), "current").otherwise("superseded")
    return whole.join(newest, "url").select(*columns, status.alias("status")).union(
        stored(spark, store, "unreadable").select(*columns, F.lit("unreadable"))
    )


def ingest_responses(spark: SparkSession, sources: list[DataFrame], store: str, checkpoint: str) -> DataFrame:
    """Take in what has arrived since the last call; return every response so far with its status.

    ``sources`` are streams of responses, always the same ones in the same
    order, such as :func:`table_stream` and :func:`envelope_stream` make.
    """
    arriving = reduce(DataFrame.union, sources).dropDuplicates(["url", "fetched_at"])
    query = (
        arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_write(store.rstrip("/"))).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return response_states(spark, store.rstrip("/"))
