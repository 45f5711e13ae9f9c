"""Streaming upsert of box-score fetches into the player-line table.

Fetches arrive in batches of any split. Each micro-batch keeps, per URL, its
newest readable body, flattens it to player lines and appends both the lines
and a version record ``(season_code, game_code, fetched_at)`` to the store,
under a folder named after the batch id (overwritten when a batch is
replayed). The current table is merge-on-read: for each game, the lines of
its newest version. A later readable body therefore replaces a game's lines
as a whole, an unreadable one changes nothing, and the order in which batches
arrive does not matter. Compaction snapshots each game's newest version and
its lines, so reads start from the snapshot (see :mod:`courtbase.streaming.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbase.sources.feeds import box_score_responses, extract_player_lines, raw_feed_scan
from courtbase.streaming import store as store_mod
from courtbase.streaming.plays import read_landing

LINE_COLUMNS = ["season_code", "game_code", "person_code", "team_code", "is_home", "points", "seconds_played"]
GAME = ["season_code", "game_code"]
VERSIONS = "versions"
LINES = "lines"
TABLES = [VERSIONS, LINES]


def _upsert_batch(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the batch's chosen bodies; keeping them for the batch's lifetime saves
        # choosing and parsing them three times (a lost block is recomputed from the batch's files).
        chosen = box_score_responses(raw_feed_scan(batch)).persist()
        try:
            versions = chosen.select(
                F.regexp_extract("url", r"/seasons/([^/]+)/", 1).alias("season_code"),
                F.regexp_extract("url", r"/games/(\d+)", 1).cast("bigint").alias("game_code"),
                "fetched_at",
            )
            lines = extract_player_lines(chosen.select("url", "body")).join(
                versions, ["season_code", "game_code"], "inner"
            )
            store_mod.write_batch(versions, store, VERSIONS, batch_id)
            store_mod.write_batch(lines, store, LINES, batch_id)
        finally:
            chosen.unpersist()

    return write


def _resolve(read) -> dict[str, DataFrame]:
    """Each game's newest version and that version's lines, from a reader of the store's tables.

    The newest version per game is a plain ``max`` aggregate (partial per task,
    so a game fetched in every batch does not gather in one task); the lines
    are kept by a semi-join on it. A version redelivered in two batches repeats
    its lines, which the final de-duplication drops.
    """
    newest = read(VERSIONS).groupBy(*GAME).agg(F.max("fetched_at").alias("fetched_at"))
    lines = (
        read(LINES)
        .drop(store_mod.BATCH)
        .join(newest, [*GAME, "fetched_at"], "left_semi")
        .dropDuplicates(["season_code", "game_code", "is_home", "person_code", "fetched_at"])
    )
    return {VERSIONS: newest, LINES: lines}


def current_lines(spark: SparkSession, store: str) -> DataFrame:
    """Player lines of each game's newest readable fetch."""
    snap = store_mod.newest_snapshot(spark, store, TABLES)
    return _resolve(lambda t: store_mod.read_table(spark, store, t, snap))[LINES].select(*LINE_COLUMNS)


def compact(spark: SparkSession, store: str, every: int = store_mod.COMPACT_EVERY) -> int | None:
    """Snapshot the current versions and lines once ``every`` batches have landed since the last one."""
    return store_mod.compact(spark, store, TABLES, _resolve, every)


def feed_upsert(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    files_per_batch: int = 1,
    compact_every: int = store_mod.COMPACT_EVERY,
) -> DataFrame:
    """Process every fetch file in the landing folder into the store; return the current lines."""
    stream = read_landing(spark, landing, files_per_batch)
    q = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batch(store))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    compact(spark, store, compact_every)
    return current_lines(spark, store)
