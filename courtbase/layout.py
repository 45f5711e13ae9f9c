"""How seasonal tables are laid out when they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def laid_out_by_season(df: DataFrame) -> DataFrame:
    """A seasonal table arranged for a season-partitioned write.

    The rebalance hint gathers each season's rows into tasks of about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each: without it every
    task of the upstream shuffle writes its own file into every season folder,
    which at thousands of tasks is a small-file problem for every later read.
    Adaptive execution splits a season that holds an outsized share of the rows
    across several tasks, so the rebalance does not gather it into one. Tables
    with a game are then sorted by game inside each task, which gives every
    Parquet row group a narrow game range, so a lookup of one game skips the
    rest of its season's files.
    """
    if "season_code" not in df.columns:
        return df
    out = df.hint("rebalance", F.col("season_code"))
    if "game_code" in df.columns:
        return out.sortWithinPartitions("season_code", "game_code")
    return out.sortWithinPartitions("season_code")
